"""Queries over the vehicle registry."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.jobs.master_data import merge_registrations
from roadpace.operators import registry
from roadpace.plans.inputs import Inputs
from roadpace.sources.master_tables import MasterTables
from roadpace.sources.scratch import new_scratch_path


def latest_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registration for each plate."""
    return Inputs(spark, data_dir).vehicles()


def merge_registration_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vehicle table, upsert the registration updates and return each plate's outcome."""
    inputs = Inputs(spark, data_dir)
    master_tables = MasterTables(spark, new_scratch_path(spark, "master"))
    master_tables.replace_vehicles(inputs.vehicles())
    merge_registrations(master_tables, inputs.table("registration_updates"))
    return master_tables.vehicle_outcomes()


def ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each plate's ownership periods from both registry exports."""
    return registry.build_ownership_history(Inputs(spark, data_dir).registry_exports())


def vehicles_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registration rows per owner name, sorted by descending count."""
    return registry.count_lines_by_value(
        Inputs(spark, data_dir).registrations(), "owner_name"
    )


def plate_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registration rows per plate, sorted by descending count."""
    return registry.count_lines_by_value(
        Inputs(spark, data_dir).registrations(), "car_plate"
    )


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each camera file's event time range with the latest registration date."""
    inputs = Inputs(spark, data_dir)
    return registry.compute_time_coverage(inputs.detections(), inputs.registrations())
