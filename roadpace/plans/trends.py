"""Trend queries over stored instantaneous violations, in ten-minute buckets."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.jobs.reports import trend_report
from roadpace.operators import trends
from roadpace.plans.inputs import Inputs
from roadpace.settings import TrendSettings
from roadpace.sources.scratch import new_scratch_path

_SETTINGS = TrendSettings()


def _load_violation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.get_violation_points(Inputs(spark, data_dir).violations())


def _build_speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.fill_empty_intervals(
        interval_speed_stats(spark, data_dir), _SETTINGS.interval
    )


def violation_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full trend report and return its time series with spike flags and severity."""
    output_path = new_scratch_path(spark, "trend-report")
    return trend_report(Inputs(spark, data_dir).records(), output_path, _SETTINGS)[
        "series"
    ]


def interval_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the violation count and speed statistics for each non-empty bucket."""
    return trends.compute_interval_speed_stats(
        _load_violation_points(spark, data_dir), _SETTINGS.interval
    )


def trailing_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 11 buckets, as shown on the live chart."""
    return trends.get_trailing_frame(_build_speed_series(spark, data_dir), _SETTINGS)


def latest_frame_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual violations in the latest 11 buckets."""
    return trends.get_latest_frame_points(
        Inputs(spark, data_dir).violations(), _SETTINGS
    )


def trend_frame_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest and lowest bucket mean speed in each 11-bucket sliding window."""
    return trends.frame_extremes(_build_speed_series(spark, data_dir), _SETTINGS)


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of all violation speeds."""
    return trends.compute_speed_percentiles(_load_violation_points(spark, data_dir))


def running_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact cumulative percentiles of violation speeds at the end of each bucket."""
    counts = trends.speed_counts(
        _load_violation_points(spark, data_dir), _SETTINGS.interval
    )
    return trends.compute_running_speed_percentiles(counts, _SETTINGS.interval)
