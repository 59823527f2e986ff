"""Salting for groups that are too large to collect into a single row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, zeroifnull

from roadpace.operators.lookup import pinned_if_small


def salt_large_groups(
    rows: DataFrame, keys: Sequence[str], part_size: int, salt_source: Column
) -> DataFrame:
    """Add a ``part`` salt that splits groups over ``part_size`` rows into parts of about that size.

    Args:
        keys: Grouping columns. Must not be null.
        salt_source: Integer expression that is evenly distributed within a group and deterministic
            across task retries.
    """

    def add_salt(group_sizes: DataFrame) -> DataFrame:
        salt = pmod("spread", ceil(col("group_size") / part_size))
        return (
            rows.withColumn("spread", salt_source)
            .join(group_sizes, list(keys), "left")
            .select(*rows.columns, zeroifnull(salt).alias("part"))
        )

    sizes = rows.groupBy(*keys).agg(count("*").alias("group_size"))
    large_groups = sizes.filter(col("group_size") > part_size)
    if (materialized := pinned_if_small(large_groups)) is not None:
        return add_salt(broadcast(materialized))
    return add_salt(large_groups).repartition(*keys, "part")
