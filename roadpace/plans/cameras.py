"""Queries for camera health and suspect plate reads."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.operators import camera_health, plates, sketches
from roadpace.operators.validation import tag_invalid
from roadpace.plans.inputs import Inputs


def camera_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejects by reason, unread plates, null speeds and duplicate IDs per camera and date."""
    inputs = Inputs(spark, data_dir)
    return camera_health.compute_data_quality(
        tag_invalid(inputs.detections(), inputs.road)
    )


def camera_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour in a camera's detections, with adjacent cameras' sighting counts."""
    inputs = Inputs(spark, data_dir)
    return camera_health.find_outages(inputs.valid_detections(), inputs.road)


def camera_capture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of passing vehicles that each camera detects."""
    inputs = Inputs(spark, data_dir)
    return camera_health.compute_capture_rates(inputs.valid_detections(), inputs.road)


def approx_frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates that account for approximately 0.2% or more of a camera's detections."""
    return sketches.find_frequent_plates(Inputs(spark, data_dir).valid_detections())


def cloned_plate_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive sightings of a plate that imply a speed above 300 km/h."""
    inputs = Inputs(spark, data_dir)
    return plates.cloned_plate_suspects(inputs.valid_detections(), inputs.road)


def misread_plate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered plates at edit distance 1 from each detected but unregistered plate."""
    inputs = Inputs(spark, data_dir)
    return plates.find_misread_plate_candidates(
        inputs.valid_detections(), inputs.registrations()
    )


def recover_unread_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely vehicle for each unread plate from sightings at adjacent cameras."""
    inputs = Inputs(spark, data_dir)
    return plates.recover_unread_plates(inputs.valid_detections(), inputs.road)
