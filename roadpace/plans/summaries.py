"""Aggregations of stored violations by date, camera, segment and vehicle type."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.jobs.reports import map_report
from roadpace.operators import summaries
from roadpace.plans.inputs import Inputs
from roadpace.sources.scratch import new_scratch_path


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates for which a daily report can be generated."""
    return summaries.available_dates(Inputs(spark, data_dir).records())


def daily_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the violation count and mean speed per date and violation type."""
    return summaries.compute_daily_type_stats(Inputs(spark, data_dir).violations())


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily violation totals, with the count and mean speed for both violation types."""
    return summaries.build_daily_summary(Inputs(spark, data_dir).violations())


def camera_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the violation count, mean speed and time range per end camera and violation type."""
    return summaries.compute_camera_type_stats(Inputs(spark, data_dir).violations())


def violation_map_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full map report and return its cameras table."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "map-report")
    return map_report(inputs.records(), inputs.road, output_dir)["cameras"]


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build heatmap points from cameras, weighted by their instantaneous violations."""
    return summaries.build_heatmap_points(
        camera_type_stats(spark, data_dir), Inputs(spark, data_dir).road
    )


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every segment by the mean speed of its average-speed violations."""
    return summaries.build_route_summary(
        camera_type_stats(spark, data_dir), Inputs(spark, data_dir).road
    )


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation totals, mean speeds and tracking window for the entire road."""
    return summaries.build_network_summary(camera_type_stats(spark, data_dir))


def tracking_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest violation start times."""
    return summaries.compute_tracking_window(camera_type_stats(spark, data_dir))


def violation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate violations into a cube over date, camera and vehicle type, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    return summaries.violation_cube(inputs.violations(), inputs.vehicles())


def violation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cameras by speeding within 5 km for each hour of the day."""
    inputs = Inputs(spark, data_dir)
    return summaries.violation_hotspots(inputs.violations(), inputs.road)
