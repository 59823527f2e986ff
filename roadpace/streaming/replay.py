"""Replay an archived table as a stream to backfill a streaming job's tables."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from roadpace.functions.clock import MINUTE, time_bucket_index
from roadpace.operators.ordered import sum_before, with_running_aggregates
from roadpace.schemas import TIMESTAMP
from roadpace.sources.feed import FolderFeed
from roadpace.sources.scratch import ScratchSpace


def split_by_range(
    archive: DataFrame, order_col: str, num_chunks: int
) -> list[DataFrame]:
    """Split a DataFrame into equal-width ranges of a timestamp or integer column.

    A row that falls exactly on a boundary belongs to the earlier chunk.
    """
    is_timestamp = archive.schema[order_col].dataType == TIMESTAMP
    numeric_value = unix_micros(order_col) if is_timestamp else col(order_col)
    min_value, max_value = archive.agg(
        F.min(numeric_value), F.max(numeric_value)
    ).first()
    if min_value is None:
        return [archive]

    def upper_bound_filter(chunk_number: int) -> Column:
        upper_bound = lit(
            min_value + (max_value - min_value) * chunk_number // num_chunks
        )
        return col(order_col) <= (
            timestamp_micros(upper_bound) if is_timestamp else upper_bound
        )

    bound_filters = [lit(False), *map(upper_bound_filter, range(1, num_chunks + 1))]
    return [
        archive.filter(~previous & current)
        for previous, current in pairwise(bound_filters)
    ]


def replay(
    archive: DataFrame, order_col: str, landing_dir: str, stretches: int
) -> Iterator[DataFrame]:
    """Append an archive to ``landing_dir`` in ordered chunks, yielding a stream after each.

    ``stretches`` is the number of chunks. Running a job on each yielded stream processes one
    micro-batch per chunk, with a restart in between.
    """
    spark = archive.sparkSession
    for chunk in split_by_range(archive, order_col, stretches):
        # The archive is stored sorted, so without repartitioning a chunk would use only a few cores.
        repartitioned_df = chunk.repartition(spark.sparkContext.defaultParallelism)
        repartitioned_df.write.mode("append").parquet(landing_dir)
        yield spark.readStream.schema(archive.schema).parquet(landing_dir)


def republish(
    archive: DataFrame, feed: FolderFeed, stretches: int
) -> Iterator[DataFrame]:
    """Publish archived messages to their topics, yielding the feed's stream after each chunk.

    As on a broker, each message's id becomes its 1-based offset within its topic.
    """
    order_cols = ["received_at", "message_id"]
    time_bucket = time_bucket_index("received_at", 10 * MINUTE)
    ranked_df = with_running_aggregates(
        archive, ["topic"], order_cols, time_bucket, earlier=sum_before(lit(1))
    )
    numbered_df = ranked_df.withColumn("message_id", col("earlier") + 1).drop("earlier")
    with ScratchSpace(archive.sparkSession) as scratch:
        numbered_df = scratch.materialize(numbered_df, "numbered-messages")
        for chunk in split_by_range(numbered_df, "received_at", stretches):
            feed.publish_numbered(chunk)
            yield feed.read_stream(archive.sparkSession)
