"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. These operators
use value counts instead to narrow the search to the few values at the target ranks. All of them
interpolate linearly at position ``quantile * (n - 1)`` of the sorted values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log1p,
    shiftleft,
    shiftright,
    signum,
    size,
    zeroifnull,
)

from roadpace.operators.ordered import sum_before, with_running_aggregates
from roadpace.sources.scratch import materialize

_BINS_PER_LOG_UNIT = 256
_DIGIT_BITS = 4
_DIGITS = range(2**_DIGIT_BITS)


def _value_bin(value: Column) -> Column:
    """Map a value to an order-preserving bin about 0.4% wide. 370,000 bins cover all finite doubles."""
    log_magnitude = log1p(F.abs(value.cast("double")))
    return zeroifnull(floor(signum(value) * log_magnitude * _BINS_PER_LOG_UNIT))


def _fractional_rank_sql(quantile: float) -> str:
    return f"((value_count - 1) * {quantile}D)"


def _bounding_ranks_sql(quantiles: Mapping[str, float]) -> list[str]:
    """Return SQL for the 0-based ranks on either side of each quantile's position."""
    return [
        f"{func}{_fractional_rank_sql(q)}"
        for q in quantiles.values()
        for func in ("floor", "ceil")
    ]


def _interpolate_percentiles(
    quantiles: Mapping[str, float], rank_predicate: str
) -> list[Column]:
    """Build aggregates that interpolate between the values at each quantile's bounding ranks.

    ``rank_predicate`` is a SQL fragment appended to a rank to test whether a row holds that rank.
    """

    def interpolate(position: str) -> Column:
        lower = f"max(if(floor{position} {rank_predicate}, double(value), NULL))"
        upper = f"max(if(ceil{position} {rank_predicate}, double(value), NULL))"
        return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor{position})")

    return [
        interpolate(_fractional_rank_sql(q)).alias(name)
        for name, q in quantiles.items()
    ]


def _count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).alias("value"))
        .agg(count("*").alias("copies"))
    )


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with ``value_count`` and a column for each named quantile.

    A histogram identifies the bins containing the target ranks; only values in those bins are
    sorted. Null values are ignored, and keys must not be null.
    """
    rank_predicate = "BETWEEN reached - copies AND reached - 1"
    counts = _count_values(df, keys, value_col).withColumn(
        "bin", _value_bin(col("value"))
    )
    group_window = Window.partitionBy(*keys)
    target_bins = (
        counts.groupBy(*keys, "bin")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("reached", F.sum("copies").over(group_window.orderBy("bin")))
        .withColumn("value_count", F.sum("copies").over(group_window))
        .filter(
            " OR ".join(
                f"{rank} {rank_predicate}" for rank in _bounding_ranks_sql(quantiles)
            )
        )
        .select(
            *keys, "bin", "value_count", (col("reached") - col("copies")).alias("below")
        )
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    return (
        counts.join(target_bins, [*keys, "bin"])
        .withColumn("reached", col("below") + F.sum("copies").over(bin_window))
        .groupBy(*keys, "value_count")
        .agg(*_interpolate_percentiles(quantiles, rank_predicate))
    )


def compute_running_percentiles(
    df: DataFrame, step_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the cumulative ``value_count`` and percentiles at each step that has values."""
    counts = materialize(_count_values(df, [step_col], value_col), "value-counts")
    return compute_running_percentiles_from_counts(counts, step_col, quantiles)


def compute_running_percentiles_from_counts(
    counts: DataFrame, step_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Like :func:`compute_running_percentiles`, but from materialized value counts.

    ``counts`` holds the frequency (``copies``) of each ``value`` per step.

    Joining every step to all earlier steps would be quadratic, so this uses radix selection. The
    distinct values are dictionary-encoded in sorted order, and the index of the value at each
    target rank is found one hexadecimal digit at a time, for all steps at once. Each digit costs
    one aggregation of the counts and one window whose partitions hold a few rows per step,
    regardless of the number of values.
    """
    counts = counts.filter(col("value").isNotNull())
    dictionary = materialize(_rank_distinct_values(counts), "value-numbers")
    encoded_counts = counts.join(dictionary, "value")

    target_ranks = array_distinct(array(*map(expr, _bounding_ranks_sql(quantiles))))
    searches = (
        counts.groupBy(step_col)
        .agg(F.sum("copies").alias("copies"))
        .select(
            step_col,
            F.sum("copies").over(Window.orderBy(step_col)).alias("value_count"),
        )
        .withColumn("rank", explode(target_ranks))
        .withColumns({"to_skip": col("rank"), "prefix": lit(0).cast("long")})
    )
    max_index = max(dictionary.count() - 1, 1)
    for shift in reversed(range(0, max_index.bit_length(), _DIGIT_BITS)):
        searches = _extend_search_prefix(searches, encoded_counts, step_col, shift)

    return (
        searches.join(dictionary, col("prefix") == col("number"))
        .groupBy(step_col, "value_count")
        .agg(*_interpolate_percentiles(quantiles, "= rank"))
    )


def _rank_distinct_values(counts: DataFrame) -> DataFrame:
    """Return the distinct values with their 0-based index in ascending order as ``number``."""
    values = counts.select("value").distinct()
    block_id = _value_bin(col("value"))
    return with_running_aggregates(
        values, [], ["value"], block_id, number=sum_before(lit(1))
    )


def _extend_search_prefix(
    searches: DataFrame, counts: DataFrame, step_col: str, shift: int
) -> DataFrame:
    """Extend each search's ``prefix`` with the digit at bit ``shift`` of its target value's index.

    The target is the value at 0-based rank ``to_skip`` among the values seen up to the search's
    step whose indexes start with its prefix.
    """
    cumulative_aggs = [
        expr(f"sum(if(digit <= {digit}, copies, 0)) AS up_to_{digit}")
        for digit in _DIGITS
    ]
    digit_counts = (
        counts.withColumn("digit", shiftright("number", shift).bitwiseAND(_DIGITS[-1]))
        .groupBy(shiftright("number", shift + _DIGIT_BITS).alias("prefix"), step_col)
        .agg(*cumulative_aggs)
    )
    prefix_window = Window.partitionBy("prefix").orderBy(step_col)
    running_totals = array(
        *(F.sum(f"up_to_{digit}").over(prefix_window) for digit in _DIGITS)
    )
    return (
        searches.unionByName(digit_counts, allowMissingColumns=True)
        .withColumn("totals", running_totals)
        .filter(col("rank").isNotNull())
        .withColumn("passed", F.filter("totals", lambda total: total <= col("to_skip")))
        .select(
            step_col,
            "value_count",
            "rank",
            (col("to_skip") - zeroifnull(array_max("passed"))).alias("to_skip"),
            (shiftleft("prefix", _DIGIT_BITS) + size("passed")).alias("prefix"),
        )
    )
