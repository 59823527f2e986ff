"""Helpers for running vectorised code inside Spark tasks on size-limited batches."""

import shutil
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import roadpace
from roadpace.llm.arrays import lengths_to_offsets, run_start_mask

# The vectorised code needs roughly 30x the size of its input text in memory.
SLICE_BYTES = 2 << 20
BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of a text column that each exceed ``slice_bytes`` by at most one text.

    After the last slice, ask the Arrow memory pool to release its unused memory.
    """
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(run_start_mask(byte_offsets // slice_bytes)).tolist()
    yield from map(slice, slice_starts, [*slice_starts[1:], len(texts)])
    pa.default_memory_pool().release_unused()


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace nulls in the text column with empty strings."""
    return coalesce(text, lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that maps a batch of texts to one value per text.

    Null texts are passed as empty strings.
    """
    _prepare_session()
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]).cast(arrow_type)
            for row_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic, or Spark evaluates it twice when filtering on its result.
    udf = arrow_udf(apply, return_type).asNondeterministic()
    return lambda text: udf(text_or_empty(text))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    arrow_schema = _prepare_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, arrow_schema).to_batches()

    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to one row at a time. Intended for rows that are each a large work item."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield func(batch.slice(row_index, 1))

    return map_partitions(df, apply, schema)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array, pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to the document ids and texts, in slices of about ``slice_bytes``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            doc_ids, texts = batch.columns
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield func(doc_ids[row_slice], texts[row_slice])

    return map_partitions(select_id_and_text(documents), apply, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group as a single table. The caller must keep groups small."""
    arrow_schema = _prepare_arrow_schema(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to two DataFrames cogrouped by ``key``. The caller must keep groups small."""
    arrow_schema = _prepare_arrow_schema(schema)
    cogroups = left.groupBy(key).cogroup(right.groupBy(key))
    return cogroups.applyInArrow(
        lambda left_group, right_group: pa.table(
            func(left_group, right_group), arrow_schema
        ),
        schema,
    )


def choose_shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return a shard count that targets ``shard_size``, with at least one per shuffle partition."""
    return max(
        -(-total_size // shard_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _prepare_arrow_schema(schema: str) -> pa.Schema:
    _prepare_session()
    return to_arrow_schema(DataType.fromDDL(schema))


def _prepare_session() -> None:
    """Cap the Arrow batch size unless it is already configured, and distribute the package.

    An executor holds several copies of each batch off-heap, where no other limit applies.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _distribute_package(spark.sparkContext)


def _distribute_package(sc: SparkContext) -> None:
    """Ship this package to the executors once per context, so it need not be installed there."""
    package_dir = Path(roadpace.__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    archive = Path(
        SparkFiles.getRootDirectory(), "outbox", f"roadpace-{uuid.uuid4().hex}"
    )
    sc.addPyFile(
        shutil.make_archive(str(archive), "zip", package_dir.parent, package_dir.name)
    )
    _contexts_with_package.add(sc)
