"""End-to-end batch pipeline, from CSV exports to the daily report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadpace.jobs.enforcement import backfill_from_feed
from roadpace.jobs.master_data import load_master_data
from roadpace.jobs.publishing import publish_camera_files
from roadpace.jobs.reports import Report, daily_report
from roadpace.operators.road import Road
from roadpace.sources.feed import FolderFeed
from roadpace.sources.location import Location, Place


def run_from_files(
    spark: SparkSession,
    camera_file: str,
    registry_file: str,
    event_files: str | Mapping[int, str],
    output: Place,
    overrides: DataFrame | None = None,
    single_line: bool = False,
) -> Report:
    """Load master data, publish the camera files, store violations and write the daily report.

    Each stage reads the previous stage's results from ``output``.
    """
    output = Location.of(output)
    master_tables = load_master_data(
        spark, camera_file, registry_file, output / "master"
    )

    feed = FolderFeed((output / "topics").path)
    publish_camera_files(spark, event_files, feed, output, single_line=single_line)

    road = Road.from_tables(master_tables.cameras(), overrides)
    store = backfill_from_feed(feed.read(spark), road, output)

    return daily_report(
        store.entries(), master_tables.vehicles(), output / "daily_report"
    )
