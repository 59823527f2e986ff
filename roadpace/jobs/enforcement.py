"""Batch enforcement over complete datasets, with no late-arriving events."""

from pyspark.sql import DataFrame

from roadpace.operators.detection import detect_all_violations
from roadpace.operators.envelopes import decode_events
from roadpace.operators.records import to_entries
from roadpace.operators.road import Road
from roadpace.operators.validation import (
    INVALID_REASONS,
    split_valid_invalid,
    tag_invalid,
)
from roadpace.schemas import DETECTION_SCHEMA, VIOLATION_SCHEMA
from roadpace.session import session_setting
from roadpace.sources.location import Location, Place
from roadpace.sources.quarantine import Quarantine
from roadpace.sources.scratch import ScratchSpace
from roadpace.sources.tables import Table, write_tables
from roadpace.sources.violation_store import ViolationStore

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def validate(
    detections: DataFrame, road: Road, output: Place
) -> tuple[DataFrame, DataFrame]:
    """Split detections into ``valid`` and ``rejects`` tables under ``output``, and return both."""
    valid_df, rejected_df = split_valid_invalid(detections, road)
    tables = write_tables({"valid": valid_df, "rejects": rejected_df}, output)
    return tables["valid"], tables["rejects"]


def backfill(detections: DataFrame, road: Road, output: Place) -> ViolationStore:
    """Quarantine invalid detections and merge violations from the valid ones into the store.

    Writes to ``quarantine`` and ``violations`` under ``output``, as live enforcement does.
    """
    spark = detections.sparkSession
    output = Location.of(output)
    valid_df, rejected_df = split_valid_invalid(detections, road)
    Quarantine(spark, output / "quarantine").add(rejected_df)
    store = ViolationStore(spark, output / "violations")
    store.merge(detect_all_violations(valid_df, road))
    return store


def backfill_from_feed(
    messages: DataFrame, road: Road, output: Place
) -> ViolationStore:
    """Run :func:`backfill` on feed messages, decoding and validating them only once.

    Detections are partitioned by ``invalid_reason``, so the quarantine and violation detection
    steps each scan only the partitions they need.
    """
    spark = messages.sparkSession
    num_partition_values = len(INVALID_REASONS) + 1
    with ScratchSpace(spark) as scratch:
        detections = decode_events(messages).select(*DETECTION_SCHEMA.names)
        tagged_df = tag_invalid(detections, road)
        # Tasks that stay below the concurrent writer limit avoid sorting by the partition column.
        with session_setting(spark, _OPEN_FILES, str(num_partition_values + 1)):
            materialized_df = scratch.materialize(
                tagged_df, "detections", partition_by="invalid_reason"
            )
        return backfill(materialized_df, road, output)


def export_violations(violations: DataFrame, output: Place) -> DataFrame:
    """Overwrite ``flat_violations`` under ``output``, partitioned by date, and return it."""
    location = Location.of(output) / "flat_violations"
    export_table = Table(
        violations.sparkSession, location, VIOLATION_SCHEMA, "violation_date"
    )
    export_table.replace(to_entries(violations))
    return export_table.read()
