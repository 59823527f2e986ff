"""Date-partitioned storage for speed violations."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpace.operators.records import build_daily_records, flatten_records
from roadpace.schemas import VIOLATION_SCHEMA, VIOLATION_RECORD_SCHEMA
from roadpace.sources.location import Location, Place
from roadpace.sources.tables import (
    Table,
    cached,
    filter_new_rows,
    get_dates_and_time_filter,
)


class ViolationStore:
    """The full violation history, exposed as one record per plate and date.

    The ``entries`` table has one row per violation and is partitioned by date. Merges are
    insert-only, so their cost scales with the input rather than the date partition, and record
    size is unbounded. A failed merge loses no data and can be completed by retrying it.

    The ``records`` table is a nested snapshot for downstream systems, refreshed by
    ``write_records``.

    File storage is not transactional, so only one job may write to a store at a time.
    """

    def __init__(self, spark: SparkSession, place: Place):
        root = Location.of(place)
        self.entry_table = Table(
            spark, root / "entries", VIOLATION_SCHEMA, "violation_date"
        )
        self.record_table = Table(
            spark, root / "records", VIOLATION_RECORD_SCHEMA, "violation_date"
        )

    def entries(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Return the violations for the given ISO dates (default: all dates)."""
        return self.entry_table.read(dates)

    def records(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Return one row per plate and date, with its nested ``violations``."""
        return build_daily_records(self.entries(dates)).select(
            *VIOLATION_RECORD_SCHEMA.names
        )

    def record(self, car_plate: str, violation_date: date) -> DataFrame:
        """Return the record for a plate and date, if any, reading only that date's partition."""
        return self.records([violation_date.isoformat()]).filter(
            col("car_plate") == car_plate
        )

    def restore(self, records_df: DataFrame) -> None:
        """Overwrite all entries from the given records, which must already be deduplicated."""
        self.entry_table.replace(flatten_records(records_df))

    def lacking(self, violations_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the violations not yet stored and all input dates. Expects a cached DataFrame."""
        dates, time_filter = get_dates_and_time_filter(violations_df, "timestamp_start")
        return (
            filter_new_rows(
                violations_df,
                self.entries(dates).filter(time_filter),
                VIOLATION_SCHEMA.names,
            ),
            dates,
        )

    def merge(self, violations_df: DataFrame) -> list[str]:
        """Insert new violations and return all input dates. Expects deduplicated input."""
        with cached(violations_df):
            new_df, dates = self.lacking(violations_df)
            if dates:
                self.entry_table.append(new_df)
        return dates

    def write_records(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Refresh and return the nested snapshot for the given dates (default: all dates)."""
        dates = dates and list(dates)
        combined_df = self.entries(dates).unionByName(
            flatten_records(self.record_table.read(dates))
        )
        self.record_table.replace_partitions(build_daily_records(combined_df))
        return self.record_table.read(dates)

    def compact(self, dates: Iterable[str] | None = None) -> None:
        """Compact the small files written by micro-batches.

        The nested snapshot is written first. If entries are lost during the partition overwrite,
        rerunning compaction restores them from the snapshot.
        """
        self.entry_table.replace_partitions(flatten_records(self.write_records(dates)))
