"""Skew-resistant window operations that avoid processing all rows of a key in one task.

A standard window sorts all rows of a key on one executor, which fails when a single plate, topic
or query accounts for a large share of the table. These helpers split each key's rows into *blocks*
of adjacent rows, usually time buckets, and process the blocks in parallel.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    greatest,
    least,
    sequence,
    shiftright,
    zeroifnull,
)

from roadpace.functions.clock import floor_div

_BLOCK_COLUMN = "_block"
_LOOKBACKS_PER_BLOCK = 4
_COUNTER_BITS_PER_BLOCK = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = asc


def sum_before(value: Column | str) -> RunningAggregate:
    """Define a running sum over all preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Define a running maximum over preceding rows. On the sort columns, this acts as ``lag``."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Define a running minimum over following rows. On the sort columns, this acts as ``lead``."""
    return RunningAggregate(value, F.min, least, desc)


def counter_block_id(counter_col: str) -> Column:
    """Bucket an integer column into blocks of 65,536 consecutive values."""
    return shiftright(counter_col, _COUNTER_BITS_PER_BLOCK)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_id: Column,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over all preceding or following rows with the same key.

    Each block is reduced to one row of partial aggregates. Only those rows are accumulated per
    key, and the result is combined with a window aggregate within each block.

    Args:
        keys: Partition columns. Must not be null.
        order_by: Columns to sort by within each key, ascending.
        block_id: Integer expression that is non-decreasing when sorted by ``order_by``.
    """

    def accumulate(
        agg: RunningAggregate,
        value: Column | str,
        partition_cols: Sequence[str],
        sort_cols: Sequence[str],
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(agg.direction, sort_cols)
        )
        return agg.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_keys = [*keys, _BLOCK_COLUMN]
    # A non-nullable block id avoids a null filter for the join, so both branches share one scan.
    with_block_id = df.withColumn(_BLOCK_COLUMN, zeroifnull(block_id))
    across_blocks = (
        with_block_id.groupBy(*block_keys)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
        .withColumns(
            {
                name: accumulate(agg, name, keys, [_BLOCK_COLUMN])
                for name, agg in aggs.items()
            }
        )
    )
    within_block = with_block_id.withColumns(
        {
            f"{name}_in_block": accumulate(agg, agg.value, block_keys, order_by)
            for name, agg in aggs.items()
        }
    )
    combined_aggs = [
        agg.combine(col(name), col(f"{name}_in_block")).alias(name)
        for name, agg in aggs.items()
    ]
    # A sort-merge join reuses the window's shuffle and sort. Without the hint, Spark may underestimate
    # exploded rows and broadcast them to the block aggregates, which are partitioned by key alone.
    joined = within_block.join(across_blocks.hint("merge"), block_keys)
    return joined.select(*df.columns, *combined_aggs)


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Add window columns that depend only on rows up to ``lookback`` before the current position.

    Rows near the end of a block are replicated into the next block, so one shuffle is enough. The
    window includes every row in the lookback range and may also include earlier rows.

    Args:
        position: Integer expression to sort by. Negate it to look ahead.
        lookback: Maximum difference in ``position`` that the new columns depend on.
        build_columns: Builds the new columns from the window spec.
        ties: Tie-breaker columns for rows with the same position.
    """
    block_width = max(lookback, 1) * _LOOKBACKS_PER_BLOCK
    block_id = floor_div(position, block_width)
    target_blocks = sequence(block_id, floor_div(position + lookback, block_width))
    window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(position, *ties)
    return (
        df.withColumn(_BLOCK_COLUMN, explode(target_blocks))
        .withColumns(build_columns(window))
        .filter(col(_BLOCK_COLUMN) == block_id)
        .drop(_BLOCK_COLUMN)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark limits each input partition to ``n`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")
