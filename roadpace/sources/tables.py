"""File-based tables in any format, and the write patterns shared by the jobs."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from roadpace.functions.clock import utc_date
from roadpace.session import session_setting
from roadpace.sources.location import Location, Place

# Partition column for streaming output tables, with one value per write.
MICRO_BATCH_COLUMN = "micro_batch"
# Above this many dates, the time filter collapses to a single range.
_MAX_TIME_RANGES = 16
_CACHE_COMPRESSION_CONF = "spark.sql.inMemoryColumnarStorage.compressed"

_log = logging.getLogger(__name__)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but persist only to executor disks to support data of any size."""
    # Disk blocks are already compressed, so columnar compression costs more than it saves.
    with session_setting(rows.sparkSession, _CACHE_COMPRESSION_CONF, "false"):
        rows.persist(StorageLevel.DISK_ONLY)
        try:
            yield rows
        finally:
            rows.unpersist()


def filter_new_rows(
    rows: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``stored_df``, using a null-safe anti join.

    Stored keys are first filtered to those in ``rows``. Cache and materialize ``rows`` beforehand
    so that Spark knows its size. A small input, such as a micro-batch, is then broadcast, and the
    stored table is scanned without a shuffle.
    """
    join_condition = [col(name).eqNullSafe(col(f"stored_{name}")) for name in key_cols]
    stored_keys_df = stored_df.select(
        *(col(name).alias(f"stored_{name}") for name in key_cols)
    )
    matched_keys_df = stored_keys_df.join(
        rows.select(*key_cols), join_condition, "left_semi"
    )
    return rows.join(matched_keys_df, join_condition, "left_anti")


def get_dates_and_time_filter(
    rows: DataFrame, time_col: str
) -> tuple[list[str], Column]:
    """Return the rows' distinct UTC dates and a predicate covering their time range on each date.

    The predicate is pushed down to the scan, so files from other times of day are skipped.
    """
    micros = unix_micros(time_col)
    daily_bounds = (
        rows.groupBy(utc_date(time_col).cast("string"))
        .agg(F.min(micros), F.max(micros))
        .collect()
    )
    time_ranges = sorted(row[1:] for row in daily_bounds)
    if len(time_ranges) > _MAX_TIME_RANGES:
        time_ranges = [(time_ranges[0][0], time_ranges[-1][1])]
    predicates = (
        col(time_col).between(*(timestamp_micros(lit(bound)) for bound in bounds))
        for bounds in time_ranges
    )
    return [row[0] for row in daily_bounds], reduce(or_, predicates, lit(False))


class Table:
    """A file-based table with an explicit schema, partitioned by the given columns."""

    def __init__(
        self, spark: SparkSession, place: Place, schema: StructType, *partition_by: str
    ):
        self.spark = spark
        self.location = Location.of(place)
        self.path = self.location.path
        self.schema = schema
        self.partition_by = partition_by

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or list and read only the given top-level partitions.

        A table or partition that has not been written yet is treated as empty.
        """
        if partitions is None:
            paths = [self.path] if self.location.names(self.spark) else []
        else:
            partition_values = sorted(set(partitions) & set(self.partitions()))
            paths = [
                f"{self.path}/{self.partition_by[0]}={value}"
                for value in partition_values
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(
            basePath=self.path, **self.location.spark_options()
        )
        return reader.load(paths, self.location.format, self.schema).select(
            *self.schema.names
        )

    def partitions(self) -> list[str]:
        """List the existing top-level partition values."""
        prefix = f"{self.partition_by[0]}="
        names = self.location.names(self.spark)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct top-level partition values in ``rows``."""
        values_df = rows.select(col(self.partition_by[0]).cast("string")).distinct()
        return [row[0] for row in values_df.collect()]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table. Raises if its directory contains unrelated files."""
        self.location.require_replaceable(self.spark)
        self._writer(rows).option("partitionOverwriteMode", "static").save(
            mode="overwrite"
        )

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``, once all tasks have succeeded."""
        self._writer(rows).option("partitionOverwriteMode", "dynamic").save(
            mode="overwrite"
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(rows).save(mode="append")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        _log.info("writing %s", self.path)
        rows = rows.select(*self.schema.names)
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        # Skip it for tables partitioned only by micro-batch, whose file layout follows the input.
        if self.partition_by != (MICRO_BATCH_COLUMN,):
            rows = rows.hint("rebalance", *self.partition_by)
        writer = rows.write.format(self.location.format)
        writer = writer.options(path=self.path, **self.location.spark_options())
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


def write_table(rows: DataFrame, place: Place) -> DataFrame:
    """Overwrite a table and read it back. Raises if its directory contains unrelated files."""
    location = Location.of(place)
    location.require_replaceable(rows.sparkSession)
    _log.info("writing %s", location.path)
    rows.write.save(
        location.path, location.format, "overwrite", **location.spark_options()
    )
    return rows.sparkSession.read.load(
        location.path, location.format, rows.schema, **location.spark_options()
    )


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: Place
) -> dict[str, DataFrame]:
    """Write each table to ``<output_dir>/<name>`` and read it back.

    Writes run concurrently so that a small one does not leave the cluster idle.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(write_table),
                df,
                Location.of(output_dir) / name,
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}
