"""Traffic queries over all valid detections in the camera files."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.operators import convoys, sketches, traffic
from roadpace.plans.inputs import Inputs
from roadpace.sources.scratch import new_scratch_path
from roadpace.sources.tables import write_table


def vehicle_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's detections into journeys, splitting on gaps over 30 minutes."""
    inputs = Inputs(spark, data_dir)
    return traffic.vehicle_journeys(inputs.valid_detections(), inputs.road).drop("sped")


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate journeys by entry and exit camera."""
    inputs = Inputs(spark, data_dir)
    journeys = traffic.vehicle_journeys(inputs.valid_detections(), inputs.road)
    return traffic.origin_destination_matrix(journeys)


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly travel time statistics per segment."""
    inputs = Inputs(spark, data_dir)
    return traffic.compute_segment_travel_times(inputs.valid_detections(), inputs.road)


def camera_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speeding share and 85th-percentile speed per camera and date."""
    inputs = Inputs(spark, data_dir)
    return traffic.compute_speed_compliance(inputs.valid_detections(), inputs.road)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of congestion at each camera."""
    inputs = Inputs(spark, data_dir)
    return traffic.congestion_episodes(inputs.valid_detections(), inputs.road)


def convoy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle pairs that passed three or more cameras within two seconds of each other."""
    return convoys.find_convoy_pairs(Inputs(spark, data_dir).valid_detections())


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a plate sketch per camera and date, and estimate all distinct counts from them."""
    daily_sketches = sketches.plate_sketches(Inputs(spark, data_dir).valid_detections())
    stored_sketches = write_table(
        daily_sketches, new_scratch_path(spark, "plate-sketches")
    )
    return sketches.estimate_distinct_plates(stored_sketches)


def approx_running_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each camera's cumulative speed percentiles as of each day."""
    return sketches.estimate_running_speed_percentiles(
        Inputs(spark, data_dir).valid_detections()
    )
