"""Streaming upserts into the violation store, with a per-message change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from roadpace.functions.clock import MINUTE, time_bucket_index
from roadpace.operators.detection import normalize_instant
from roadpace.operators.ordered import (
    first_per_group,
    sum_before,
    with_running_aggregates,
)
from roadpace.operators.road import Road
from roadpace.schemas import LONG, RECORD_KEY_SCHEMA, STRING, VIOLATION_SCHEMA, struct
from roadpace.sources.location import Place
from roadpace.sources.tables import cached
from roadpace.sources.violation_store import ViolationStore
from roadpace.streaming.sinks import BatchLog
from roadpace.streaming.speeding import SpeedingJob

_CHANGE_SCHEMA = struct(
    struct(message_id=LONG),
    RECORD_KEY_SCHEMA,
    outcome=STRING,
    added_count=LONG,
    record_size=LONG,
)
_MESSAGE_KEY_COLUMNS = ["received_at", "message_id", "topic"]


class StoreUpsertJob(SpeedingJob):
    """Upserts instantaneous violations into the plate-day records of ``store``.

    The output has one row per message and target record, with the outcome (``inserted``,
    ``updated`` or ``unchanged``), the number of entries added and the resulting record size.
    """

    name = "store_upserts"

    def __init__(self, spark: SparkSession, output: Place, road: Road):
        super().__init__(output, road)
        self.store = ViolationStore(spark, self.folder / "store")
        self.changes = BatchLog(spark, self.folder / "changes", _CHANGE_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        return normalize_instant(super().prepare(source), *_MESSAGE_KEY_COLUMNS)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as incoming_df:
            # Write the change log first and keep it on retry, as the merge may already be applied.
            if str(batch_id) not in self.changes.table.partitions():
                self._log_changes(incoming_df, batch_id)
            self.store.merge(incoming_df.select(*VIOLATION_SCHEMA.names).distinct())

    def read(self) -> DataFrame:
        return self.changes.read()

    def _log_changes(self, incoming_df: DataFrame, batch_id: int) -> None:
        """Write the change log for a micro-batch.

        Each new entry is attributed to the first message containing it, so there is no need to loop
        over messages.
        """
        key_cols = RECORD_KEY_SCHEMA.names
        added_count = col("added_count")
        missing_entries, dates = self.store.lacking(incoming_df)
        new_entries = first_per_group(
            missing_entries, VIOLATION_SCHEMA.names, _MESSAGE_KEY_COLUMNS
        )
        counts_per_message = (
            incoming_df.withColumn("added_count", lit(0))
            .unionByName(new_entries.withColumn("added_count", lit(1)))
            .groupBy(*key_cols, *_MESSAGE_KEY_COLUMNS)
            .agg(F.sum(added_count).alias("added_count"))
        )
        stored_sizes = (
            self.store.entries(dates)
            .join(incoming_df.select(*key_cols).distinct(), key_cols, "left_semi")
            .groupBy(*key_cols)
            .agg(count("*").alias("stored"))
        )
        size_before = zeroifnull("stored") + col("added_before")
        outcome = when(size_before == 0, "inserted").when(added_count > 0, "updated")
        with cached(counts_per_message):
            time_bucket = time_bucket_index("received_at", MINUTE)
            changes = (
                with_running_aggregates(
                    counts_per_message,
                    key_cols,
                    _MESSAGE_KEY_COLUMNS,
                    time_bucket,
                    added_before=sum_before(added_count),
                )
                .join(stored_sizes, key_cols, "left")
                .withColumn("outcome", outcome.otherwise("unchanged"))
                .withColumn("record_size", size_before + added_count)
            )
            self.changes.write(changes, batch_id)
