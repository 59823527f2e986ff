"""Time series of instantaneous violations, aggregated across all cameras."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from roadpace.functions.clock import bucket_end, shift_time, time_bucket_index, utc_date
from roadpace.functions.labels import count_severity
from roadpace.operators.ordered import with_lookback
from roadpace.operators.percentiles import (
    compute_exact_percentiles,
    compute_running_percentiles_from_counts,
)
from roadpace.schemas import INSTANTANEOUS
from roadpace.settings import TrendSettings
from roadpace.sources.scratch import materialize

# Percentiles plotted on the trend chart.
SPEED_PERCENTILE_LEVELS = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
}

_BUCKETS_PER_CHUNK = 1024


def get_violation_points(
    violations: DataFrame, after: Column | None = None, until: Column | None = None
) -> DataFrame:
    """Return instantaneous violations, optionally filtered to ``after < time <= until``.

    Each bound is also applied to the date to enable partition pruning on date-partitioned stores.
    """
    time = col("timestamp_start")
    date = col("violation_date")
    points = violations.filter(col("violation_type") == INSTANTANEOUS)
    if after is not None:
        points = points.filter((date >= utc_date(after)) & (time > after))
    if until is not None:
        points = points.filter((date <= utc_date(until)) & (time <= until))
    return points.select(
        "car_plate", col("camera_id_end").alias("camera_id"), time, "speed_reading"
    )


def _with_bucket_end(points: DataFrame, interval: timedelta) -> DataFrame:
    return points.select(
        bucket_end("timestamp_start", interval).alias("bucket_end"), "*"
    )


def speed_aggregates() -> list[Column]:
    """Return aggregate expressions for the violation count and the mean, min and max speed."""
    return [
        count("*").alias("violation_count"),
        avg("speed_reading").alias("avg_speed"),
        F.min("speed_reading").alias("min_speed"),
        F.max("speed_reading").alias("max_speed"),
    ]


def compute_interval_speed_stats(points: DataFrame, interval: timedelta) -> DataFrame:
    """Compute :func:`speed_aggregates` for each non-empty bucket."""
    return (
        _with_bucket_end(points, interval)
        .groupBy("bucket_end")
        .agg(*speed_aggregates())
    )


def speed_counts(points: DataFrame, interval: timedelta) -> DataFrame:
    """Materialize the frequency (``copies``) of each speed (``value``) per bucket."""
    grouped = _with_bucket_end(points, interval).groupBy(
        "bucket_end", expr("speed_reading AS value")
    )
    return materialize(grouped.agg(count("*").alias("copies")), "speed-counts")


def compute_speed_stats_from_counts(counts: DataFrame) -> DataFrame:
    """Derive the result of :func:`compute_interval_speed_stats` from :func:`speed_counts`."""
    value, frequency = col("value"), col("copies")
    return counts.groupBy("bucket_end").agg(
        F.sum(frequency).alias("violation_count"),
        (F.sum(value * frequency) / F.sum(when(value.isNotNull(), frequency))).alias(
            "avg_speed"
        ),
        F.min(value).alias("min_speed"),
        F.max(value).alias("max_speed"),
    )


def _repeat_per_bucket(
    df: DataFrame, bucket_count: Column, interval: timedelta
) -> DataFrame:
    """Explode each row into ``bucket_count`` consecutive buckets, starting at its ``bucket_end``.

    Chunking bounds the array size even if an outlier timestamp makes the series span centuries.
    """
    chunk_starts = sequence(lit(0), col("last_step"), lit(_BUCKETS_PER_CHUNK))
    steps = sequence("chunk", least(col("chunk") + _BUCKETS_PER_CHUNK - 1, "last_step"))
    return (
        df.filter(bucket_count > 0)
        .withColumn("last_step", bucket_count - 1)
        .withColumn("chunk", explode(chunk_starts))
        .withColumn("step", explode(steps))
        .withColumn("bucket_end", shift_time("bucket_end", interval, col("step")))
        .select(*df.columns)
    )


def fill_empty_intervals(
    stats: DataFrame,
    interval: timedelta,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return every bucket from ``start`` to ``end``, filling empty buckets with 0.

    The bounds default to the first and last bucket in ``stats``.
    """
    first = F.min("bucket_end") if start is None else bucket_end(lit(start), interval)
    last = F.max("bucket_end") if end is None else bucket_end(lit(end), interval)
    bounds = stats.agg(first.alias("bucket_end"), last.alias("last"))
    bucket_count = (
        time_bucket_index("last", interval)
        - time_bucket_index("bucket_end", interval)
        + 1
    )
    buckets = _repeat_per_bucket(bounds, bucket_count, interval).select("bucket_end")
    return buckets.join(stats, "bucket_end", "left").fillna(0)


def flag_spikes(series: DataFrame, settings: TrendSettings) -> DataFrame:
    """Flag spikes in mean speed and count between consecutive buckets of a gap-filled series.

    Percent change from zero is undefined, so a drop to zero is flagged but a rise from zero is not.
    """

    def spike_columns(window: WindowSpec) -> dict[str, Column]:
        def is_spike(col_name: str, threshold_percent: float) -> Column:
            previous = lag(col_name, default=0).over(window)
            change = F.abs(col(col_name) - previous)
            return (previous != 0) & (
                change * 100 > F.abs(previous) * threshold_percent
            )

        return {
            "speed_spike": is_spike("avg_speed", settings.speed_spike_percent),
            "count_spike": is_spike("violation_count", settings.count_spike_percent),
        }

    return with_lookback(
        series, [], time_bucket_index("bucket_end", settings.interval), 1, spike_columns
    )


def classify_severity(series: DataFrame, settings: TrendSettings) -> DataFrame:
    """Add spike flags and ``severity`` to each bucket of a gap-filled series."""
    severity = count_severity(col("violation_count"), settings)
    return flag_spikes(series, settings).withColumn("severity", severity)


def get_trailing_frame(series: DataFrame, settings: TrendSettings) -> DataFrame:
    """Return the latest full frame of a gap-filled series, or no rows if it has too few buckets."""
    cutoff = shift_time(
        F.max("bucket_end"), settings.interval, -settings.frame_intervals
    )
    cutoff_df = series.agg(when(count("*") >= settings.frame_intervals, cutoff))
    return series.filter(col("bucket_end") > cutoff_df.scalar())


def frame_extremes(series: DataFrame, settings: TrendSettings) -> DataFrame:
    """Find the max and min bucket mean speed in each full frame. Ties go to the earliest bucket."""
    lookback = settings.frame_intervals - 1
    bucket_index = time_bucket_index("bucket_end", settings.interval)

    def extrema_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-lookback, Window.currentRow)
        return {
            "frame_start": lag("bucket_end", lookback).over(window),
            "highest": F.max(struct("avg_speed", -bucket_index, "bucket_end")).over(
                frame
            ),
            "lowest": F.min(struct("avg_speed", "bucket_end")).over(frame),
        }

    return (
        with_lookback(series, [], bucket_index, lookback, extrema_columns)
        .filter(col("frame_start").isNotNull())
        .select(
            col("bucket_end").alias("frame_end"),
            "frame_start",
            col("highest.avg_speed").alias("max_avg_speed"),
            col("highest.bucket_end").alias("max_at"),
            col("lowest.avg_speed").alias("min_avg_speed"),
            col("lowest.bucket_end").alias("min_at"),
        )
    )


def get_latest_frame_points(
    violations: DataFrame, settings: TrendSettings
) -> DataFrame:
    """Return the instantaneous violations in the latest frame, each with its ``bucket_end``."""
    last_date = violations.agg(F.max("violation_date")).first()[0]
    # The latest point is almost always on the last date, so try that first to avoid a full scan.
    for candidates in (
        violations.filter(col("violation_date") == last_date),
        violations,
    ):
        latest_micros = (
            get_violation_points(candidates)
            .agg(unix_micros(F.max("timestamp_start")))
            .first()[0]
        )
        if latest_micros is not None:
            break
    until = bucket_end(
        timestamp_micros(lit(latest_micros).cast("long")), settings.interval
    )
    after = shift_time(until, settings.interval, -settings.frame_intervals)
    return _with_bucket_end(
        get_violation_points(violations, after, until), settings.interval
    )


def compute_speed_percentiles(points: DataFrame) -> DataFrame:
    """Compute exact speed percentiles over all points, returned as a single row."""
    percentiles = compute_exact_percentiles(
        points, [], "speed_reading", SPEED_PERCENTILE_LEVELS
    )
    return percentiles.withColumnRenamed("value_count", "reading_count")


def compute_running_speed_percentiles(
    counts: DataFrame, interval: timedelta
) -> DataFrame:
    """Compute exact running percentiles from :func:`speed_counts`, forward-filling empty buckets."""
    percentiles = compute_running_percentiles_from_counts(
        counts, "bucket_end", SPEED_PERCENTILE_LEVELS
    )
    bucket_index = time_bucket_index("bucket_end", interval)
    repeat_count = coalesce(
        lead(bucket_index).over(Window.orderBy("bucket_end")) - bucket_index, lit(1)
    )
    return (
        _repeat_per_bucket(
            percentiles.withColumn("buckets", repeat_count), col("buckets"), interval
        )
        .drop("buckets")
        .withColumnRenamed("value_count", "reading_count")
    )
