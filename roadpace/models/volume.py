"""Forecast traffic volume one day ahead."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from roadpace.functions.clock import HOUR, shift_time, utc_date, utc_hour, utc_midnight
from roadpace.models.fitting import cauchy_weight
from roadpace.operators.road import Road
from roadpace.operators.validation import deduplicate_sightings
from roadpace.sources.scratch import materialize

# Smoothing pseudo-count. Above this many sightings, a camera's hourly profile outweighs the road's.
_PRIOR_SIGHTINGS = 100
_SATURDAY = 5
_CAMERA_HOUR_KEYS = ["camera_id", "hour"]


def forecast_last_day(valid: DataFrame, road: Road) -> DataFrame:
    """Return each camera's hourly traffic on the last date and its forecast from earlier dates.

    The forecast is the road-wide traffic for that hour and day type (weekday or weekend), times
    the camera's share. Pooling cameras removes most of the noise. The share is adjusted by the
    camera's own hourly profile where there is enough traffic to estimate it.
    """
    hourly = materialize(
        deduplicate_sightings(valid)
        .withColumns({"date": utc_date("event_time"), "hour": utc_hour("event_time")})
        .groupBy(*_CAMERA_HOUR_KEYS, "date")
        .agg(count("*").alias("traffic")),
        "hourly-traffic",
    )
    last_day = hourly.agg(unix_date(F.max("date"))).first()[0]
    test_date = date_from_unix_date(lit(last_day).cast("int"))
    history = _with_robust_weights(hourly.filter(col("date") < test_date))

    # From here on there are 24 rows per camera.
    totals = history.groupBy(*_CAMERA_HOUR_KEYS).agg(F.sum("traffic").alias("past"))
    camera_share = try_divide(
        F.sum("past").over(Window.partitionBy("camera_id")),
        history.agg(F.sum("traffic")).scalar(),
    )
    expected_count = camera_share * F.sum("past").over(Window.partitionBy("hour"))
    hourly_adjustment = (col("past") + _PRIOR_SIGHTINGS) / (
        expected_count + _PRIOR_SIGHTINGS
    )
    forecast = zeroifnull(col("road_traffic") * camera_share * hourly_adjustment)
    return (
        road.cameras.select(
            "camera_id", explode(sequence(lit(0), lit(23))).alias("hour")
        )
        .filter(test_date.isNotNull())
        .join(totals, _CAMERA_HOUR_KEYS, "left")
        .join(_compute_hourly_road_profile(history, test_date), "hour", "left")
        .join(hourly.filter(col("date") == test_date), _CAMERA_HOUR_KEYS, "left")
        .fillna(0)
        .select(
            "camera_id",
            shift_time(utc_midnight(test_date), HOUR, col("hour")).alias("hour_start"),
            col("traffic").alias("actual_count"),
            forecast.alias("forecast_count"),
        )
    )


def _with_robust_weights(history: DataFrame) -> DataFrame:
    """Reweight the counts so that their mean per camera and hour is a Cauchy M-estimate.

    Typical days have a weight near 1. Spikes, e.g. from a stuck clock, are downweighted and their
    weight is redistributed to the other days.
    """
    window = Window.partitionBy(*_CAMERA_HOUR_KEYS)
    traffic = col("traffic")
    median = F.median(traffic).over(window)
    weighted = history.withColumn(
        "weight", cauchy_weight(traffic - median, 3 * median + 10)
    )
    normalised_weight = col("weight") / avg("weight").over(window)
    return weighted.withColumn("traffic", traffic * normalised_weight).drop("weight")


def _compute_hourly_road_profile(history: DataFrame, test_date: Column) -> DataFrame:
    """Average road-wide traffic per hour for the test date's day type, falling back to all days."""
    is_same_day_type = (weekday("date") >= _SATURDAY) == (
        weekday(test_date) >= _SATURDAY
    )
    matching_days, total_days = history.agg(
        count_distinct(when(is_same_day_type, col("date"))), count_distinct("date")
    ).first()
    examples = history.filter(is_same_day_type) if matching_days else history
    mean = F.sum("traffic") / (matching_days or total_days)
    return examples.groupBy("hour").agg(mean.alias("road_traffic"))
