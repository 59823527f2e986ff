"""Predict speeding and travel time on a segment from the sighting at its entry camera."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    nullifzero,
    percentile_approx,
    when,
    zeroifnull,
)

from roadpace.functions.clock import DAY, SECONDS_PER_HOUR, time_bucket_index
from roadpace.models.fitting import (
    clip,
    fit_logistic_regression,
    fit_robust_regression,
    hold_out_last_days,
)
from roadpace.operators.detection import detect_average_speed_violations
from roadpace.operators.road import Road
from roadpace.operators.traffic import build_travel_legs
from roadpace.operators.validation import identified, get_sightings_with_max_speed
from roadpace.schemas import SIGHTING_SCHEMA
from roadpace.sources.scratch import materialize

# Piecewise-linear ranges of the speed-to-limit ratio, each with its own coefficient.
_PACE_RANGES = ((0.7, 0.95), (0.95, 1.05), (1.05, 1.3))
# Smoothing pseudo-count. A camera's own violation rate dominates well above this sample size.
_PRIOR_EXAMPLES = 10
# Relative error of the predicted travel time for a leg without stops.
_RESIDUAL_SCALE = 0.1


def _speed_to_limit_ratio() -> Column:
    return col("speed_reading") / col("speed_limit")


def predict_section_speeding(
    valid: DataFrame, road: Road, test_days: int = 2
) -> DataFrame:
    """Predict the average-speed violation ``risk`` of sightings in the last ``test_days`` days.

    The model is a logistic regression trained on the earlier dates. Its features are the vehicle's
    speed-to-limit ratio and the log-odds that speeding at that camera leads to such a violation.
    """
    sightings = materialize(
        get_sightings_with_max_speed(identified(valid)), "sightings"
    )
    violation_starts = (
        detect_average_speed_violations(sightings, road)
        .select("car_plate", "camera_id_start", "timestamp_start", lit(True))
        .toDF(*SIGHTING_SCHEMA.names, "violated")
        .distinct()
    )
    examples = materialize(
        road.attach(sightings, "speed_limit", "next_camera")
        .dropna(subset="next_camera")
        .join(violation_starts, SIGHTING_SCHEMA.names, "left")
        .fillna(False),
        "examples",
    )
    training, test = hold_out_last_days(
        examples, time_bucket_index("event_time", DAY), test_days
    )

    is_speeding = _speed_to_limit_ratio() > 1
    positives = count_if(is_speeding & col("violated")) + _PRIOR_EXAMPLES / 2
    negatives = count_if(is_speeding & ~col("violated")) + _PRIOR_EXAMPLES / 2
    log_odds = training.groupBy("camera_id").agg(
        log(positives / negatives).alias("camera_odds")
    )

    def with_features(df: DataFrame) -> DataFrame:
        speed_ratio = clip(
            _speed_to_limit_ratio(), _PACE_RANGES[0][0], _PACE_RANGES[-1][1]
        )
        return df.join(road.broadcast(log_odds), "camera_id", "left").withColumn(
            "pace", speed_ratio
        )

    speed_ratio = col("pace")
    features = [
        *(clip(zeroifnull(speed_ratio), low, high) for low, high in _PACE_RANGES),
        speed_ratio.isNull(),
        zeroifnull("camera_odds"),
    ]
    # Aggregate identical examples into weighted rows so iteration cost does not grow with the data.
    weighted_examples = (
        with_features(training)
        .groupBy(F.round(speed_ratio, 2).alias("pace"), "camera_odds", "violated")
        .count()
    )
    risk = fit_logistic_regression(
        weighted_examples, features, col("violated"), col("count")
    )
    return with_features(test).select(
        *SIGHTING_SCHEMA.names, "violated", risk.alias("risk")
    )


def predict_travel_times(valid: DataFrame, road: Road, test_days: int = 2) -> DataFrame:
    """Predict leg travel times for the last ``test_days`` days, training on the earlier dates.

    The baseline is the segment's median travel time, adjusted by a regression on the vehicle's
    speed relative to that camera's median. Using a per-camera median cancels the camera's bias.
    """
    legs = materialize(
        build_travel_legs(get_sightings_with_max_speed(identified(valid)), road), "legs"
    )
    training, test = hold_out_last_days(
        legs, time_bucket_index("event_time", DAY), test_days
    )
    baselines = materialize(
        training.groupBy("camera_id").agg(
            percentile_approx("seconds", 0.5).alias("usual_seconds"),
            percentile_approx("speed_reading", 0.5).alias("usual_speed"),
        ),
        "usual-legs",
    )

    def with_baselines(df: DataFrame) -> DataFrame:
        hours_at_limit = col("distance_km") / col("next_limit")
        seconds_at_limit = greatest(hours_at_limit * SECONDS_PER_HOUR, lit(1.0))
        return (
            road.attach(df, "speed_limit", "next_limit")
            .join(road.broadcast(baselines), "camera_id", "left")
            .withColumn("usual_seconds", coalesce("usual_seconds", seconds_at_limit))
            .withColumn(
                "usual_speed", coalesce(nullifzero("usual_speed"), "speed_limit")
            )
        )

    # Treat readings far from the baseline speed as camera faults that carry no signal.
    relative_speed = col("speed_reading") / col("usual_speed")
    log_speed_ratio = when(
        relative_speed.between(0.1, 2), log(relative_speed)
    ).otherwise(0.0)
    log_time_ratio = log(col("seconds") / col("usual_seconds"))
    # Stops en route are unpredictable outliers, so use a robust fit that they cannot bias.
    predicted_log_ratio = fit_robust_regression(
        with_baselines(training),
        [log_speed_ratio],
        log_time_ratio,
        -log_speed_ratio,
        _RESIDUAL_SCALE,
    )
    return with_baselines(test).select(
        "car_plate",
        col("camera_id").alias("camera_id_start"),
        col("event_time").alias("timestamp_start"),
        col("seconds").alias("actual_seconds"),
        (col("usual_seconds") * exp(clip(predicted_log_ratio, -3, 3))).alias(
            "predicted_seconds"
        ),
    )
