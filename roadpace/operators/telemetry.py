"""Performance metrics for streaming job deployments, from their latency and progress logs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    least,
    lit,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    try_subtract,
    when,
    width_bucket,
    zeroifnull,
)

from roadpace.functions.cells import finite_or_null, readable_time
from roadpace.functions.clock import (
    HOUR,
    floor_time,
    time_bucket_index,
    whole_seconds_between,
)
from roadpace.operators.ordered import max_before, sum_before, with_running_aggregates
from roadpace.operators.percentiles import compute_exact_percentiles

INPUT_RATE = "input_rows_per_second"
PROCESSED_RATE = "processed_rows_per_second"

_QUERY_KEY = ("deployment", "query_name")
_QUARTILES = {"q1": 0.25, "median_latency": 0.5, "q3": 0.75}
_TAIL_LEVELS = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Tukey's rule: the fences lie this many interquartile ranges below Q1 and above Q3.
_IQR_MULTIPLIER = 1.5


def compute_event_latency(
    detections: DataFrame, ingested_at: Column | None = None
) -> DataFrame:
    """Compute send-to-ingest latency per event in whole seconds. ``ingested_at`` defaults to now."""
    ingest_time = current_timestamp() if ingested_at is None else ingested_at
    latency = whole_seconds_between("producer_sent_time", ingest_time)
    return detections.select("event_id", "event_time", latency.alias("latency_seconds"))


def union_deployment_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the logs, tagging each row with its ``deployment``. Duplicates are preserved."""
    tagged = (
        log.select(lit(name).alias("deployment"), "*") for name, log in logs.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def _create_deployments_df(
    spark: SparkSession, deployments: Sequence[str]
) -> DataFrame:
    return spark.tvf.explode(lit(list(deployments))).toDF("deployment")


def _compute_outlier_fences(latency: DataFrame) -> DataFrame:
    margin = _IQR_MULTIPLIER * (col("q3") - col("q1"))
    return compute_exact_percentiles(
        latency, ["deployment"], "latency_seconds", _QUARTILES
    ).withColumns({"low_fence": col("q1") - margin, "high_fence": col("q3") + margin})


def _with_outlier_fences(latency: DataFrame) -> DataFrame:
    # Safe to broadcast: the fences table has one row per deployment in the input.
    return latency.join(broadcast(_compute_outlier_fences(latency)), "deployment")


def compute_latency_distribution(latency: DataFrame) -> DataFrame:
    """Compute latency box plot statistics per deployment: quartiles, whiskers and outlier count."""
    latency_seconds = col("latency_seconds")
    within_fences = latency_seconds.between(col("low_fence"), col("high_fence"))
    return (
        _with_outlier_fences(latency)
        .groupBy("deployment", col("value_count").alias("latency_count"), *_QUARTILES)
        .agg(
            F.min(when(within_fences, latency_seconds)).alias("whisker_low"),
            F.max(when(within_fences, latency_seconds)).alias("whisker_high"),
            count_if(~within_fences).alias("outlier_count"),
        )
    )


def latency_outliers(latency: DataFrame) -> DataFrame:
    """Return rows outside their deployment's fences, with the ``side`` and ``fence`` crossed."""
    is_low = col("latency_seconds") < col("low_fence")
    is_high = col("latency_seconds") > col("high_fence")
    return (
        _with_outlier_fences(latency)
        .filter(is_low | is_high)
        .select(
            *latency.columns,
            when(is_low, "low").otherwise("high").alias("side"),
            when(is_low, col("low_fence")).otherwise(col("high_fence")).alias("fence"),
        )
    )


def estimate_hourly_latency_percentiles(
    latency: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate median and tail latency per deployment and hour, to ``1 / accuracy`` rank error."""
    estimates = percentile_approx(
        "latency_seconds", list(_TAIL_LEVELS.values()), accuracy
    )
    return (
        latency.filter(col("latency_seconds").isNotNull())
        .groupBy("deployment", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("latency_count"),
            *(
                estimates[i].cast("double").alias(name)
                for i, name in enumerate(_TAIL_LEVELS)
            ),
        )
    )


def paired_latency(latency: DataFrame, first: str, second: str) -> DataFrame:
    """Compare two deployments by the minimum latency each logged per event ID."""
    deployment_filters = {name: col("deployment") == name for name in (first, second)}
    difference = col("difference_seconds")
    return (
        latency.filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            *(
                count_if(condition).alias(f"{name}_rows")
                for name, condition in deployment_filters.items()
            ),
            *(
                F.min(when(condition, col("latency_seconds"))).alias(f"{name}_seconds")
                for name, condition in deployment_filters.items()
            ),
        )
        .withColumn(
            "difference_seconds", try_subtract(f"{first}_seconds", f"{second}_seconds")
        )
        .withColumn(
            "faster",
            when(difference < 0, first)
            .when(difference > 0, second)
            .when(difference == 0, "tie"),
        )
    )


def cast_progress_logs(progress: DataFrame) -> DataFrame:
    """Parse timestamps in the combined progress logs and replace NaN and infinite rates with null."""
    return progress.select(
        *_QUERY_KEY,
        "batch_id",
        readable_time("progress_time").alias("progress_time"),
        "num_input_rows",
        *(
            finite_or_null(col(rate)).alias(rate)
            for rate in (INPUT_RATE, PROCESSED_RATE)
        ),
    )


def build_throughput_series(progress: DataFrame) -> DataFrame:
    """Return the input and processed rates, sorted by deployment and time."""
    return progress.drop("num_input_rows").orderBy(
        "deployment", asc_nulls_last("progress_time")
    )


def build_throughput_summary(progress: DataFrame) -> DataFrame:
    """Compute the mean input and processed rates per deployment."""
    return progress.groupBy("deployment").agg(
        avg(INPUT_RATE).alias("mean_input_rate"),
        avg(PROCESSED_RATE).alias("mean_processed_rate"),
    )


def compare_deployments(
    latency: DataFrame, progress: DataFrame, deployments: Sequence[str]
) -> DataFrame:
    """Return one row of latency and throughput metrics per deployment, even if its logs are empty."""
    return (
        _create_deployments_df(latency.sparkSession, deployments)
        .join(compute_latency_distribution(latency), "deployment", "left")
        .join(build_throughput_summary(progress), "deployment", "left")
        .fillna(0, ["latency_count", "outlier_count"])
    )


def build_throughput_histogram(
    progress: DataFrame, deployments: Sequence[str], bins: int = 10
) -> DataFrame:
    """Build a histogram of input rates using equal-width bins shared by all deployments.

    The last bin includes the maximum.
    """
    rates = progress.filter(col(INPUT_RATE).isNotNull())
    bounds = rates.agg(F.min(INPUT_RATE).alias("low"), F.max(INPUT_RATE).alias("high"))

    min_rate, max_rate = (bounds.select(name).scalar() for name in bounds.columns)
    bucket = width_bucket(INPUT_RATE, min_rate, max_rate, bins)
    counts = (
        rates.withColumn("bin_no", least(coalesce(bucket, lit(1)), lit(bins)))
        .groupBy("deployment", "bin_no")
        .agg(count("*").alias("batch_count"))
    )

    def get_bin_edge(index: Column) -> Column:
        edge = col("low") + (col("high") - col("low")) / bins * index
        return when(index == bins, col("high")).otherwise(edge)

    return (
        bounds.dropna()
        .withColumn("deployment", explode(lit(list(deployments))))
        .withColumn("bin_no", explode(sequence(lit(1), lit(bins))))
        .withColumns(
            {
                "bin_low": get_bin_edge(col("bin_no") - 1),
                "bin_high": get_bin_edge(col("bin_no")),
            }
        )
        .join(counts, ["deployment", "bin_no"], "left")
        .drop("low", "high")
        .fillna(0, ["batch_count"])
    )


def backlog_episodes(progress: DataFrame, min_observations: int = 3) -> DataFrame:
    """Find contiguous periods in which a query's input rate exceeded its processing rate."""
    observations = (
        progress.groupBy(*_QUERY_KEY, "progress_time")
        .agg(
            zeroifnull(F.max(col(INPUT_RATE) - col(PROCESSED_RATE))).alias("shortfall")
        )
        .filter(col("progress_time").isNotNull())
    )
    is_lagging = col("shortfall") > 0
    # Gaps and islands: rows in an episode share the same count of preceding non-lagging rows.
    with_episode_id = with_running_aggregates(
        observations,
        _QUERY_KEY,
        ["progress_time"],
        time_bucket_index("progress_time", HOUR),
        episode=sum_before((~is_lagging).cast("int")),
    )
    return (
        with_episode_id.filter(is_lagging)
        .groupBy(*_QUERY_KEY, "episode")
        .agg(
            F.min("progress_time").alias("episode_start"),
            F.max("progress_time").alias("episode_end"),
            count("*").alias("observation_count"),
            F.max("shortfall").alias("peak_shortfall"),
        )
        .filter(col("observation_count") >= min_observations)
        .drop("episode")
    )


def monitor_runs(progress: DataFrame) -> DataFrame:
    """Split each query's log into runs between restarts and count logged and missing batches."""
    order_by = ["progress_time", "batch_id"]
    hour_bucket = time_bucket_index("progress_time", HOUR)
    observations = progress.select(*_QUERY_KEY, *order_by).dropna().distinct()
    with_previous = with_running_aggregates(
        observations,
        _QUERY_KEY,
        order_by,
        hour_bucket,
        previous=max_before(struct(*order_by)),
    )
    run_start_flag = when(col("batch_id") > col("previous.batch_id"), 0).otherwise(1)
    with_start_count = with_running_aggregates(
        with_previous,
        _QUERY_KEY,
        order_by,
        hour_bucket,
        earlier_starts=sum_before(run_start_flag),
    )
    return with_start_count.groupBy(
        *_QUERY_KEY,
        (col("earlier_starts") + run_start_flag).cast("int").alias("run_no"),
    ).agg(
        F.min("progress_time").alias("run_start"),
        F.max("progress_time").alias("run_end"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        count("*").alias("logged_batches"),
        (F.max("batch_id") - F.min("batch_id") - (count("*") - 1)).alias(
            "missed_batches"
        ),
    )


def fit_batch_cost(progress: DataFrame, deployments: Sequence[str]) -> DataFrame:
    """Fit a least-squares regression of micro-batch duration on input row count per deployment."""
    input_rows = col("num_input_rows")
    processed_rate = col(PROCESSED_RATE)
    duration = input_rows / processed_rate
    sizes_vary = F.min(input_rows) < F.max(input_rows)
    durations_vary = F.min(duration) < F.max(duration)
    regression_stats = (
        progress.filter((input_rows > 0) & (processed_rate > 0))
        .groupBy("deployment")
        .agg(
            count("*").alias("batch_count"),
            when(sizes_vary, regr_intercept(duration, input_rows)).alias(
                "overhead_seconds"
            ),
            when(sizes_vary, regr_slope(duration, input_rows)).alias("seconds_per_row"),
            when(sizes_vary & durations_vary, regr_r2(duration, input_rows)).alias(
                "r_squared"
            ),
        )
    )
    return (
        _create_deployments_df(progress.sparkSession, deployments)
        .join(regression_stats, "deployment", "left")
        .fillna(0, ["batch_count"])
    )
