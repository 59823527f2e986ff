"""Idempotent sinks that let micro-batches be retried without duplicating rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from roadpace.functions.clock import utc_date
from roadpace.schemas import DATE, LONG, struct
from roadpace.sources.location import Location
from roadpace.sources.tables import (
    MICRO_BATCH_COLUMN,
    Table,
    cached,
    create_empty_df,
    filter_new_rows,
    get_dates_and_time_filter,
)


class BatchLog:
    """A log table partitioned by micro-batch id. A retry overwrites the batch's own partitions."""

    def __init__(
        self,
        spark: SparkSession,
        place: Location,
        schema: StructType,
        *partition_by: str
    ):
        self.columns = schema.names
        table_schema = struct(schema, **{MICRO_BATCH_COLUMN: LONG})
        self.table = Table(
            spark, place, table_schema, *partition_by, MICRO_BATCH_COLUMN
        )

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the micro-batch's partitions with ``rows``."""
        self.table.replace_partitions(
            rows.withColumn(MICRO_BATCH_COLUMN, lit(batch_id))
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the rows of all micro-batches, optionally limited to ``partitions``."""
        return self.table.read(partitions).select(*self.columns)

    def written_before(
        self, batch_id: int, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the rows of earlier micro-batches. The result is the same on every retry."""
        is_earlier_batch = col(MICRO_BATCH_COLUMN) < batch_id
        return (
            self.table.read(partitions).filter(is_earlier_batch).select(*self.columns)
        )

    def written_by(
        self, batch_id: int, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the rows written by the given micro-batch."""
        in_batch = col(MICRO_BATCH_COLUMN) == batch_id
        return self.table.read(partitions).filter(in_batch).select(*self.columns)


class DeduplicatedLog(BatchLog):
    """An event log deduplicated by key, regardless of how often or how late a row is delivered.

    Watermarked state would expire keys, and state without a watermark would grow unbounded, so rows
    are deduplicated against the table itself. Because the key includes ``event_time``, a
    micro-batch only scans its own time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        place: Location,
        schema: StructType,
        key: Sequence[str],
    ):
        super().__init__(spark, place, struct(schema, event_date=DATE), "event_date")
        self.key = key

    def add(self, distinct_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the rows whose key is not in any earlier micro-batch."""
        with cached(
            distinct_df.withColumn("event_date", utc_date("event_time"))
        ) as incoming_df:
            dates, time_filter = get_dates_and_time_filter(incoming_df, "event_time")
            existing_df = self.written_before(batch_id, dates).filter(time_filter)
            self.write(filter_new_rows(incoming_df, existing_df, self.key), batch_id)
        return self.written_by(batch_id, dates)


class BatchStateStore:
    """Double-buffered state passed from one micro-batch to the next.

    Even and odd micro-batches alternate between two directories. A batch never overwrites the one
    it reads from, so a retry starts from the same state and old snapshots do not accumulate.
    """

    def __init__(self, spark: SparkSession, place: Location, schema: StructType):
        self._nothing = create_empty_df(spark, schema)
        self._turns = [
            Table(spark, place / parity, schema) for parity in ("even", "odd")
        ]

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Save ``rows`` as the state for the next micro-batch."""
        self._turns[batch_id % 2].replace(rows)

    def saved_by(self, batch_id: int) -> DataFrame:
        """Return the state saved by ``batch_id``. Only the last two micro-batches are retained."""
        return self._turns[batch_id % 2].read() if batch_id >= 0 else self._nothing
