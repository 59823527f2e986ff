"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from functools import cache
from typing import Self

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from roadpace.session import session_setting
from roadpace.sources.location import resolve_hadoop_path

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave the setting out, and then gets a temporary
    folder. With separate executors that would be a different folder on every machine.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="roadpace-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path whose contents are deleted when the application exits."""
    return f"{_get_app_scratch_dir(spark.sparkContext, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_app_scratch_dir(context: SparkContext, shared: str) -> str:
    scratch_dir = f"{shared}/roadpace-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(context, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    The files remain until the application exits. Use ``ScratchSpace`` to delete them sooner.
    """
    return materialize_to_parquet(df, new_scratch_path(df.sparkSession, prefix))


def materialize_to_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and read it back, freeing upstream shuffle files immediately."""
    spark = df.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


class ScratchSpace:
    """Context manager for intermediate tables in scratch storage, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._paths)

    def materialize(
        self, df: DataFrame, prefix: str, partition_by: str | None = None
    ) -> DataFrame:
        """Write a DataFrame, optionally partitioned by ``partition_by``, and read it back."""
        path = new_scratch_path(self._spark, prefix)
        materialized_df = materialize_to_parquet(df, path, partition_by)
        self._paths[materialized_df] = path
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the given DataFrames' scratch files without waiting for the context to exit."""
        for df in dfs:
            fs, hadoop_path = resolve_hadoop_path(
                self._spark.sparkContext, self._paths.pop(df)
            )
            fs.delete(hadoop_path, True)
