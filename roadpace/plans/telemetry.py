"""Queries comparing the cloud and local deployments of the streaming job from their logs."""

from pyspark.sql import DataFrame, SparkSession

from roadpace.jobs.reports import deployment_report
from roadpace.operators import telemetry
from roadpace.plans.inputs import DEPLOYMENTS, Inputs
from roadpace.sources.scratch import new_scratch_path


def deployment_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full deployment report and return its comparison table."""
    inputs = Inputs(spark, data_dir)
    output_path = new_scratch_path(spark, "deployment-report")
    return deployment_report(
        inputs.logs("latency"), inputs.logs("metrics"), output_path
    )["comparison"]


def stacked_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both latency logs, tagged by deployment."""
    return Inputs(spark, data_dir).latency()


def latency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency box-plot statistics per deployment."""
    return telemetry.compute_latency_distribution(Inputs(spark, data_dir).latency())


def latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose latency is outside their deployment's 1.5 * IQR fences."""
    return telemetry.latency_outliers(Inputs(spark, data_dir).latency())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail latency percentiles per deployment and hour."""
    return telemetry.estimate_hourly_latency_percentiles(
        Inputs(spark, data_dir).latency()
    )


def paired_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which deployments logged each event id and which had the lower latency."""
    return telemetry.paired_latency(Inputs(spark, data_dir).latency(), *DEPLOYMENTS)


def throughput_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each micro-batch's input and processing rates, ordered by deployment and time."""
    return telemetry.build_throughput_series(Inputs(spark, data_dir).progress())


def throughput_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean input and processing rates per deployment."""
    return telemetry.build_throughput_summary(Inputs(spark, data_dir).progress())


def throughput_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an input rate histogram with ten bins shared across deployments."""
    return telemetry.build_throughput_histogram(
        Inputs(spark, data_dir).progress(), DEPLOYMENTS
    )


def backlog_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a query's input rate exceeded its processing rate."""
    return telemetry.backlog_episodes(Inputs(spark, data_dir).progress())


def monitor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's runs between restarts, with counts of unlogged micro-batches."""
    return telemetry.monitor_runs(Inputs(spark, data_dir).progress())


def batch_cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each deployment's micro-batch duration as a fixed overhead plus a cost per row."""
    return telemetry.fit_batch_cost(Inputs(spark, data_dir).progress(), DEPLOYMENTS)
