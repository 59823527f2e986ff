"""Table maintenance queries."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.jobs import migration
from roadpace.plans.inputs import TABLES
from roadpace.sources.location import Location
from roadpace.sources.scratch import new_scratch_path

DEPLOYMENT_TABLES = (
    "cameras",
    "vehicle_registrations",
    "violation_records",
    "local_latency",
    "local_metrics",
)


def migrate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a deployment's tables to JSON and then to ORC, and profile the ORC tables' columns."""
    schemas = {name: TABLES[name] for name in DEPLOYMENT_TABLES}
    output_dir = new_scratch_path(spark, "migration")
    json_location = Location(output_dir, "json")
    orc_location = Location(output_dir, "orc")
    migrated = migration.migrate_tables(
        spark, schemas, Location(data_dir), json_location, orc_location
    )
    return migration.profile_tables(migrated)
