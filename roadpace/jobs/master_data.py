"""Load and update the master tables."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.operators.registry import latest_registration, cast_registrations
from roadpace.sources.csv_files import read_cameras, read_registrations
from roadpace.sources.location import Place
from roadpace.sources.master_tables import MasterTables


def load_master_data(
    spark: SparkSession, camera_file: str, registry_file: str, output: Place
) -> MasterTables:
    """Overwrite the master tables from the CSV exports, keeping each plate's latest registration.

    An invalid camera file is rejected before either table is modified.
    """
    cameras = read_cameras(spark, camera_file)
    registrations = cast_registrations(read_registrations(spark, registry_file))
    master_tables = MasterTables(spark, output)
    master_tables.replace_cameras(cameras)
    master_tables.replace_vehicles(latest_registration(registrations))
    return master_tables


def merge_registrations(
    master_tables: MasterTables, raw_registrations: DataFrame
) -> None:
    """Upsert a registry export: insert new plates and update those with a newer registration."""
    master_tables.upsert_vehicles(
        latest_registration(cast_registrations(raw_registrations))
    )
