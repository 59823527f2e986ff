"""Detect camera faults as hourly anomalies against each camera's own baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    median,
    nullifzero,
    size,
    sqrt,
    struct,
    timestamp_micros,
    trim,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from roadpace.functions.clock import HOUR, to_micros, time_bucket_index
from roadpace.operators.road import Road
from roadpace.schemas import READING_SCHEMA, UNREAD_PLATE
from roadpace.sources.scratch import materialize

_SCORE_COLUMNS = ("volume_score", "speed_score", "quality_score")
# Median absolute difference between two independent standard normal values.
_EXPECTED_MEDIAN_ABS_DIFF = 0.954
# An hour is congested if more than this share of its vehicles pass below half the limit.
_CONGESTED_SHARE = 0.1


def score_camera_hours(
    detections: DataFrame, road: Road, alarm_threshold: float = 4
) -> DataFrame:
    """Score each camera against its own baseline for every hour with traffic on the road.

    Scores are deviations in standard errors, so low-volume hours do not raise false alarms. They
    are scaled down for overdispersed cameras, whose hourly variation exceeds sampling noise.

    * ``volume_score``: detection count vs. the camera's baseline share of that hour's road total.
    * ``speed_score``: mean speed vs. the median of its hourly means. Congested hours are excluded.
    * ``quality_score``: detections without a usable plate or speed vs. its baseline rate.

    ``fault_score`` is the largest adverse deviation, and ``suspected_fault`` gives its type when it
    reaches ``alarm_threshold``. A camera that never reports uses the average camera's traffic
    share as its baseline.
    """
    hourly = materialize(_aggregate_hourly_metrics(detections, road), "camera-hours")
    scored = _normalise_scores(
        _compute_deviation_scores(_fill_missing_hours(hourly, road))
    )
    fault_scores = {
        "low_volume": -col("volume_score"),
        "high_volume": col("volume_score"),
        "reads_low": -col("speed_score"),
        "reads_high": col("speed_score"),
        "bad_reads": col("quality_score"),
    }
    top_fault = greatest(
        *(
            struct(score.alias("score"), lit(name).alias("name"))
            for name, score in fault_scores.items()
        )
    )
    return scored.withColumns(
        {
            "fault_score": top_fault["score"],
            "suspected_fault": when(
                top_fault["score"] >= alarm_threshold, top_fault["name"]
            ),
        }
    )


def _fill_missing_hours(hourly: DataFrame, road: Road) -> DataFrame:
    """Return a row per camera for each hour in which any camera reported, with the road total."""
    all_cameras = road.cameras.agg(collect_list("camera_id")).scalar()
    return (
        hourly.groupBy("hour")
        .agg(F.sum("detection_count").alias("road_count"))
        .withColumn("cameras", all_cameras)
        .withColumn("camera_id", explode("cameras"))
        .select(
            "camera_id", "hour", "road_count", (1 / size("cameras")).alias("even_share")
        )
        .join(hourly, ["camera_id", "hour"], "left")
        .fillna(0, ["detection_count", "bad_reads"])
    )


def _compute_deviation_scores(camera_hours: DataFrame) -> DataFrame:
    """Score each hour against the camera's baseline. Expects one row per camera and hour."""
    camera_window = Window.partitionBy("camera_id")

    def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
        return try_divide(
            F.sum(numerator).over(camera_window), F.sum(denominator).over(camera_window)
        )

    baseline_share = nullifzero(ratio_of_sums("detection_count", "road_count"))
    expected_count = col("road_count") * coalesce(baseline_share, "even_share")
    expected_bad_reads = col("detection_count") * ratio_of_sums(
        "bad_reads", "detection_count"
    )
    baseline_speed = median("avg_speed").over(camera_window)
    degrees_of_freedom = greatest(col("speed_count") - 1, lit(0))
    pooled_variance = ratio_of_sums(
        col("speed_variance") * degrees_of_freedom, degrees_of_freedom
    )
    standard_error = sqrt(try_divide(pooled_variance, "speed_count"))
    speed_score = try_divide(col("avg_speed") - baseline_speed, standard_error)
    return camera_hours.select(
        "camera_id",
        timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start"),
        "detection_count",
        expected_count.alias("expected_count"),
        "avg_speed",
        baseline_speed.alias("usual_speed"),
        "bad_reads",
        _anscombe_residual("detection_count", expected_count).alias("volume_score"),
        zeroifnull(speed_score).alias("speed_score"),
        _anscombe_residual("bad_reads", expected_bad_reads).alias("quality_score"),
    )


def _normalise_scores(scored: DataFrame) -> DataFrame:
    """Divide scores by their spread, estimated from first differences to avoid masking drift."""
    camera_window = Window.partitionBy("camera_id")
    ordered_window = camera_window.orderBy("hour_start")
    abs_diffs = {
        f"{name}_step": F.abs(col(name) - lag(name).over(ordered_window))
        for name in _SCORE_COLUMNS
    }

    def rescale(name: str) -> Column:
        spread = median(f"{name}_step").over(camera_window) / _EXPECTED_MEDIAN_ABS_DIFF
        return col(name) / greatest(spread, lit(1.0))

    rescaled_scores = {name: rescale(name) for name in _SCORE_COLUMNS}
    return scored.withColumns(abs_diffs).withColumns(rescaled_scores).drop(*abs_diffs)


def _aggregate_hourly_metrics(detections: DataFrame, road: Road) -> DataFrame:
    speed = col("speed_reading")
    limit = col("speed_limit")
    free_flow_speed = when(speed.between(limit / 2, limit * 2), speed)
    slow_share = avg(((speed >= 0) & (speed < limit / 2)).cast("int"))
    is_usable = ~trim("car_plate").isin("", UNREAD_PLATE) & speed.between(0, limit * 3)
    readings = (
        detections.select(*READING_SCHEMA.names).dropna(subset="event_time").distinct()
    )
    return (
        road.attach(readings, "speed_limit")
        .groupBy("camera_id", time_bucket_index("event_time", HOUR).alias("hour"))
        .agg(
            count("*").alias("detection_count"),
            (count("*") - count_if(is_usable)).alias("bad_reads"),
            count(free_flow_speed).alias("speed_count"),
            when(slow_share <= _CONGESTED_SHARE, avg(free_flow_speed)).alias(
                "avg_speed"
            ),
            var_samp(free_flow_speed).alias("speed_variance"),
        )
    )


def _anscombe_residual(observed: str, expected: Column) -> Column:
    """Return the standardised residual of a Poisson count, using the Anscombe transform."""
    return zeroifnull(2 * (sqrt(col(observed) + 3 / 8) - sqrt(expected + 3 / 8)))
