"""Audit table for rejected detections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadpace.operators.ordered import first_per_group
from roadpace.operators.validation import EVENT_KEY, with_event_key
from roadpace.schemas import LONG, REJECT_SCHEMA, struct
from roadpace.sources.location import Place
from roadpace.sources.tables import MICRO_BATCH_COLUMN, Table, cached, filter_new_rows

# Partition value reserved for rejects written by batch jobs.
_BACKFILL_BATCH_ID = -1


class Quarantine:
    """Rejected rows and their reasons, deduplicated by event ID, or by content if it is missing."""

    def __init__(self, spark: SparkSession, place: Place):
        self.table = Table(
            spark,
            place,
            struct(REJECT_SCHEMA, **{MICRO_BATCH_COLUMN: LONG}),
            MICRO_BATCH_COLUMN,
        )

    def read(self) -> DataFrame:
        """Return all rejected rows."""
        return self.table.read().select(*REJECT_SCHEMA.names)

    def add(self, rejects_df: DataFrame) -> None:
        """Append a batch job's new rejects, keeping the first row per event key in sort order."""
        with cached(
            first_per_group(
                _with_reject_key(rejects_df), EVENT_KEY, REJECT_SCHEMA.names
            )
        ) as deduped_df:
            if deduped_df.count():
                new_df = filter_new_rows(
                    deduped_df, _with_reject_key(self.read()), EVENT_KEY
                )
                self.table.append(
                    new_df.withColumn(MICRO_BATCH_COLUMN, lit(_BACKFILL_BATCH_ID))
                )

    def write_first_arrivals(self, rejects_df: DataFrame, batch_id: int) -> None:
        """Write rejects already deduplicated by the stream, skipping any that were backfilled."""
        backfilled_df = _with_reject_key(self.table.read([str(_BACKFILL_BATCH_ID)]))
        with cached(_with_reject_key(rejects_df)) as incoming_df:
            new_df = filter_new_rows(incoming_df, backfilled_df, EVENT_KEY)
            self.table.replace_partitions(
                new_df.withColumn(MICRO_BATCH_COLUMN, lit(batch_id))
            )


def _with_reject_key(rejects_df: DataFrame) -> DataFrame:
    return with_event_key(rejects_df, REJECT_SCHEMA.names)
