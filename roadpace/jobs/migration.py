"""Migrate tables between storage formats and verify that the data is unchanged."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import combinations, pairwise
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from roadpace.sources.location import Location
from roadpace.sources.tables import cached_on_disk, write_table


class CopyMismatchError(ValueError):
    """Raised when the rows read back from the target format differ from the rows written."""


def migrate_tables(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    source: Location,
    target: Location,
    *onward: Location,
) -> dict[str, DataFrame]:
    """Copy each table, overwriting any existing copy, and return the verified copies.

    Tables are stored at ``<name>.<format>`` under each location. The source is never modified.

    Args:
        onward: Additional targets, each copied from the previous one. A single comparison verifies
            all copies of a table, and the last copy is returned.
    """
    copies = {}
    for name, schema in schemas.items():
        source_location, *target_locations = locations = [
            root / f"{name}.{root.format}" for root in (source, target, *onward)
        ]
        for upstream, downstream in combinations(locations, 2):
            if f"{upstream.resolved(spark)}/".startswith(
                f"{downstream.resolved(spark)}/"
            ):
                raise ValueError("the target must differ from the source")
        source_df = spark.read.load(
            source_location.path,
            source_location.format,
            schema,
            **source_location.spark_options(),
        )
        tables = [source_df]
        with ExitStack() as cache_stack:
            for origin, destination in pairwise(locations):
                # Cache JSON input: it is slow to parse, and both the write and comparison read it.
                if origin.format == "json":
                    cache_stack.enter_context(cached_on_disk(tables[-1]))
                tables.append(write_table(tables[-1], destination))
            _verify_copies(name, tables, target_locations)
        copies[name] = tables[-1]
    return copies


def differing_rows(one: DataFrame, other: DataFrame, *further: DataFrame) -> DataFrame:
    """Return each distinct ``row`` whose occurrence count differs between the tables.

    ``surplus`` is the count in the first table minus the count in the second. With additional
    tables, ``surplus_2`` is the second minus the third, and so on. Each table is read and shuffled
    once.
    """
    tables = [one, other, *further]
    value_cols = [f"cell_{index}" for index in range(len(one.columns))]
    union_df = reduce(
        DataFrame.union,
        (
            df.toDF(*value_cols).withColumn("side", lit(index))
            for index, df in enumerate(tables)
        ),
    )
    row_counts = [count_if(col("side") == index) for index in range(len(tables))]
    diff_cols = ["surplus", *(f"surplus_{index}" for index in range(2, len(tables)))]
    diff_exprs = (
        (left - right).alias(name)
        for name, (left, right) in zip(diff_cols, pairwise(row_counts))
    )
    row_struct = struct(
        *(
            col(value_col).alias(name)
            for value_col, name in zip(value_cols, one.columns)
        )
    )
    return (
        union_df.groupBy(*value_cols)
        .agg(*diff_exprs)
        .filter(reduce(or_, (col(name) != 0 for name in diff_cols)))
        .select(row_struct.alias("row"), *diff_cols)
    )


def _verify_copies(
    name: str, tables: Sequence[DataFrame], targets: Sequence[Location]
) -> None:
    """Raise ``CopyMismatchError`` for the first copy that differs from the preceding table."""
    diff_df = differing_rows(*tables).drop("row")
    [mismatch_counts] = diff_df.agg(
        *(count_if(col(column) != 0) for column in diff_df.columns)
    ).collect()
    for mismatch_count, target in zip(mismatch_counts, targets, strict=True):
        if mismatch_count:
            raise CopyMismatchError(
                f"{mismatch_count} distinct rows of {name} differ as {target.format}"
            )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts for every column.

    Arrays of structs are exploded and profiled field by field.
    """
    profiles = []
    for name, df in tables.items():
        nested_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, ArrayType)
            and isinstance(field.dataType.elementType, StructType)
        ]
        profiles.append(_profile_table(name, df.drop(*nested_cols)))
        profiles += [
            _profile_table(name, df.select(inline(column)), f"{column}.")
            for column in nested_cols
        ]
    return reduce(DataFrame.union, profiles)


def _profile_table(table_name: str, rows: DataFrame, prefix: str = "") -> DataFrame:
    column_stats = (
        struct(
            lit(table_name).alias("table_name"),
            lit(prefix + column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
            count_distinct(column).alias("distinct_count"),
        )
        for column in rows.columns
    )
    return rows.agg(array(*column_stats).alias("figures")).select(inline("figures"))
