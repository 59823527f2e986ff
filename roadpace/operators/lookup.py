"""Row count checks applied before broadcasting a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# About 10 MB of narrow rows.
MAX_BROADCAST_ROWS = 100_000


def pinned_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Return a materialized copy that is safe to broadcast, or ``None`` if over ``max_rows``.

    At most ``max_rows + 1`` rows are collected to the driver, and the copy is never recomputed.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame and add a broadcast hint. Return a larger one unchanged."""
    materialized = pinned_if_small(df)
    return df if materialized is None else broadcast(materialized)
