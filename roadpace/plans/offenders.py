"""Queries over stored violations by plate and by owner."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.jobs.reports import daily_report
from roadpace.operators import chains, offenders
from roadpace.plans.inputs import Inputs
from roadpace.sources.scratch import new_scratch_path


def daily_violator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report for all dates and return each date's top ten owners by violations."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_scratch_path(spark, "daily-report")
    return daily_report(inputs.records(), inputs.vehicles(), output_dir)[
        "top_violators"
    ]


def plate_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per plate and date."""
    return offenders.count_daily_violations_by_plate(Inputs(spark, data_dir).records())


def plate_counts_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per registered plate and date, and join the current owner."""
    vehicles = Inputs(spark, data_dir).vehicles()
    return offenders.join_current_owner(plate_daily_counts(spark, data_dir), vehicles)


def owner_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's daily violation total across all their plates."""
    vehicles = Inputs(spark, data_dir).vehicles()
    return offenders.compute_owner_totals(plate_daily_counts(spark, data_dir), vehicles)


def unregistered_violators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates that have violations but are missing from the registry."""
    inputs = Inputs(spark, data_dir)
    return offenders.find_unregistered_violators(
        inputs.records(), inputs.registrations()
    )


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates with violations on at least three dates, with their longest streak and peak week."""
    return offenders.repeat_offenders(plate_daily_counts(spark, data_dir))


def violation_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a notice for each violation, addressed to the owner as of the violation time."""
    inputs = Inputs(spark, data_dir)
    return offenders.build_violation_notices(
        inputs.violations(), inputs.registry_exports(), inputs.road
    )


def owner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign plates to networks by shared past or present owners, with violation totals per network."""
    exports = Inputs(spark, data_dir).registry_exports()
    return offenders.owner_networks(exports, plate_daily_counts(spark, data_dir))


def speeding_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge average-speed violations on consecutive segments into continuous offences."""
    return chains.speeding_chains(Inputs(spark, data_dir).violations())
