"""SparkSession setup for the CLI and temporary config overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Allow AQE to coalesce the partitions of a cached micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Spark's default, INT96, has no min/max statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid recompilation: each micro-batch generates more classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column's call site doubles micro-batch planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Maps (session, config key) to (original value, reference count of active overrides).
_conf_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_lock = Lock()


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("roadpace").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a config value. If threads overlap, the last to exit restores it."""
    with _lock:
        original, ref_count = _conf_overrides.get((spark, name)) or (
            spark.conf.get(name, None),
            0,
        )
        _conf_overrides[spark, name] = original, ref_count + 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _lock:
            original, ref_count = _conf_overrides.pop((spark, name))
            if ref_count > 1:
                _conf_overrides[spark, name] = original, ref_count - 1
            elif original is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original)
