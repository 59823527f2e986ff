"""Vehicle, traffic and camera models. Predictive models are scored on the most recent dates."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.models import (
    calibration,
    faults,
    next_segment,
    offender_risk,
    profiles,
    volume,
)
from roadpace.operators.offenders import count_daily_violations_by_plate
from roadpace.plans.inputs import Inputs


def section_speeding_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sighting's risk of an average-speed violation on the next segment."""
    inputs = Inputs(spark, data_dir)
    return next_segment.predict_section_speeding(inputs.valid_detections(), inputs.road)


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted travel time of each leg to the next camera."""
    inputs = Inputs(spark, data_dir)
    return next_segment.predict_travel_times(inputs.valid_detections(), inputs.road)


def traffic_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly traffic volume per camera for the most recent date."""
    inputs = Inputs(spark, data_dir)
    return volume.forecast_last_day(inputs.valid_detections(), inputs.road)


def reoffence_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known offender's risk of speeding again within two days."""
    return offender_risk.predict_reoffence(
        count_daily_violations_by_plate(Inputs(spark, data_dir).records())
    )


def driving_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four profiles by speed, speeding rate and night driving."""
    inputs = Inputs(spark, data_dir)
    features = profiles.driving_traits(inputs.valid_detections(), inputs.road)
    return profiles.cluster_profiles(features)


def camera_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each camera's speed level, controlling for which vehicles pass it."""
    inputs = Inputs(spark, data_dir)
    return calibration.calibrate_cameras(inputs.valid_detections(), inputs.road)


def camera_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each camera-hour against the camera's baseline volume, speeds and read quality."""
    inputs = Inputs(spark, data_dir)
    return faults.score_camera_hours(inputs.detections(), inputs.road)
