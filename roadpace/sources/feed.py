"""Kafka and file-based transports for the camera feed.

Every reader returns the same columns: ``message_id``, ``topic``, ``received_at`` and ``payload``.
The Kafka functions require the ``spark-sql-kafka-0-10`` package on the classpath.
"""

import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    replace,
    shiftleft,
    size,
    split,
    substr,
    timestamp_micros,
    to_json,
    url_decode,
    url_encode,
    when,
)

from roadpace.functions.clock import floor_div
from roadpace.functions.labels import TOPIC_PREFIX
from roadpace.operators.envelopes import BATCHES_PER_RUN
from roadpace.sources.scratch import ScratchSpace

_OFFSET_BITS = 48
_MESSAGES_PER_FILE = BATCHES_PER_RUN
# Prefix for escaped payloads: the ASCII record separator, which cannot start valid JSON.
_QUOTED = "\x1e"
_WHOLE_TEXT_OPTIONS = {"wholetext": True, "recursiveFileLookup": True}


@dataclass(frozen=True)
class KafkaFeed:
    """Camera topics on a Kafka cluster.

    Attributes:
        servers: Comma-separated ``host:port`` list of bootstrap servers.
        topics: The topics to read. Defaults to all camera topics.
        starting_offsets: Offsets to start from when the job has no checkpoint.
        max_messages_per_batch: Rate limit that spreads a backlog over several micro-batches.
        senders_per_topic: Number of producer tasks per topic. With more than one, batches within
            a chunk can arrive out of order, which a streaming job sees as late events.
        batches_per_wave: Number of consecutive batches per chunk. The producer tasks finish each
            chunk before starting the next.
    """

    servers: str
    topics: tuple[str, ...] = ()
    starting_offsets: str = "earliest"
    max_messages_per_batch: int | None = None
    senders_per_topic: int = 1
    batches_per_wave: int = 1024

    def reader_options(self) -> dict[str, str]:
        """Return options for Spark's Kafka source. Expired offsets do not fail the job."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": "false",
        }
        if self.topics:
            options["subscribe"] = ",".join(self.topics)
        else:
            options["subscribePattern"] = f"{TOPIC_PREFIX}.*"
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in Kafka as a batch DataFrame."""
        return from_kafka_records(
            spark.read.load(format="kafka", **self.reader_options())
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from Kafka as they arrive."""
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.reader_options())
        )

    def publish(self, envelopes: DataFrame) -> None:
        """Send each ``payload`` to its ``topic`` in ``batch_id`` order."""
        for records in iter_kafka_record_chunks(
            envelopes, self.senders_per_topic, self.batches_per_wave
        ):
            records.write.option("kafka.bootstrap.servers", self.servers).save(
                format="kafka"
            )


@dataclass(frozen=True)
class FolderFeed:
    """Camera topics as ``topic=<name>`` directories of UTF-8 text files, one message per line.

    By default, ``received_at`` is the file's modification time and ``message_id`` is the 1-based
    line number. The partition directories ``sent=<epoch microseconds>`` and ``first=<id>`` override
    the time and the starting id, which preserves ordering across files written in parallel. Each
    file is read by a single task, so a topic should be split into many files.

    A payload that is null or cannot be stored as a plain line is escaped as a record separator
    followed by a single-element JSON array.

    Attributes:
        topics: The topics to read. Defaults to all topics.
    """

    path: str
    topics: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages in the existing files as a batch DataFrame."""
        return self._messages(spark.read.text(self.path, **_WHOLE_TEXT_OPTIONS))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages as their files arrive."""
        return self._messages(spark.readStream.text(self.path, **_WHOLE_TEXT_OPTIONS))

    def publish(self, envelopes: DataFrame) -> None:
        """Append payloads to their topics in ``batch_id`` order, or input order if it is absent."""
        has_batch_id = "batch_id" in envelopes.columns
        position = col("batch_id") if has_batch_id else monotonically_increasing_id()
        with_position = envelopes.withColumn("position", position)
        self._write(
            with_position.withColumn("first", _file_number() * _MESSAGES_PER_FILE)
        )

    def publish_numbered(self, messages: DataFrame) -> None:
        """Append messages, preserving ``message_id``, which must be contiguous within a topic."""
        first_id = F.min("position").over(Window.partitionBy("topic", _file_number()))
        self._write(
            messages.withColumn("position", col("message_id")).withColumn(
                "first", first_id
            )
        )

    def _write(self, messages: DataFrame) -> None:
        """Append messages as partitioned text files, which become visible when the write ends."""
        payload = col("payload")
        has_line_break = payload.contains("\r") | payload.contains("\n")
        is_plain_line = ~(
            has_line_break | payload.startswith(_QUOTED) | payload.startswith("\ufeff")
        )
        escaped = concat(lit(_QUOTED), to_json(array(payload)))
        partition_cols = ["topic", "first", "sent"]
        (
            messages.withColumn("topic", url_encode("topic"))
            .withColumn("sent", lit(time.time_ns() // 1000))
            .sortWithinPartitions(*partition_cols, "position")
            .select(
                *partition_cols,
                when(is_plain_line, payload).otherwise(escaped).alias("line"),
            )
            .write.partitionBy(*partition_cols)
            .mode("append")
            .text(self.path)
        )

    def _messages(self, files: DataFrame) -> DataFrame:
        # Parse partition values from the path, as a stream may start before any partition exists.
        def get_partition_value(name: str) -> Column:
            return regexp_extract("_metadata.file_path", f".*/{name}=([^/]+)/", 1)

        # The topic is encoded three times: by the writer, by Spark's partitioning, and for the URI.
        topic = url_decode(url_decode(url_decode(get_partition_value("topic"))))
        sent_at = timestamp_micros(get_partition_value("sent").try_cast("long"))
        # Prefer a single-character delimiter, for which Java's split skips the regex engine.
        line_delimiter = when(col("value").contains("\r"), "\r?\n").otherwise("\n")
        parsed_files = files.select(
            replace(topic, lit("__HIVE_DEFAULT_PARTITION__")).alias("topic"),
            coalesce(sent_at, "_metadata.file_modification_time").alias("received_at"),
            coalesce(get_partition_value("first").try_cast("long"), lit(1)).alias(
                "first"
            ),
            split("value", line_delimiter).alias("lines"),
        )
        if self.topics:
            parsed_files = parsed_files.filter(col("topic").isin(*self.topics))
        # Exclude the empty element left by a trailing newline.
        line_count = size("lines") - (element_at("lines", -1) == "").cast("int")
        line = col("line")
        unescaped = get(from_json(substr(line, lit(2)), "array<string>"), 0)
        exploded_lines = posexplode(F.slice("lines", 1, line_count)).alias("at", "line")
        return parsed_files.select(
            "topic", "received_at", "first", exploded_lines
        ).select(
            (col("first") + col("at")).alias("message_id"),
            "topic",
            "received_at",
            when(line.startswith(_QUOTED), unescaped).otherwise(line).alias("payload"),
        )


Feed = KafkaFeed | FolderFeed


def _file_number() -> Column:
    return floor_div(col("position"), _MESSAGES_PER_FILE)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to feed messages. Ids are unique per topic and increase with offset."""
    partition_prefix = shiftleft(col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (partition_prefix + col("offset")).alias("message_id"),
        "topic",
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(envelopes: DataFrame, senders: int = 1) -> DataFrame:
    """Convert envelopes to Kafka records.

    A topic's batches are assigned to senders round-robin and sorted by ``batch_id`` within each.
    """
    sender_id = pmod("batch_id", lit(senders))
    sorted_envelopes = envelopes.repartition("topic", sender_id).sortWithinPartitions(
        "batch_id"
    )
    return sorted_envelopes.select("topic", col("payload").alias("value"))


def iter_kafka_record_chunks(
    envelopes: DataFrame, senders: int, batches_per_wave: int
) -> Iterator[DataFrame]:
    """Yield Kafka records in chunks by ``batch_id`` range, each to be sent before the next.

    With a single sender, all records are yielded as one chunk.
    """
    if senders == 1:
        yield to_kafka_records(envelopes)
        return
    with ScratchSpace(envelopes.sparkSession) as scratch:
        # Sort before writing so each chunk's range filter benefits from data skipping.
        staged = scratch.materialize(envelopes.orderBy("batch_id"), "envelopes")
        start, batch_id = staged.agg(F.min("batch_id")).first()[0], col("batch_id")
        while start is not None:
            end = start + batches_per_wave
            yield to_kafka_records(
                staged.filter((batch_id >= start) & (batch_id < end)), senders
            )
            start = staged.filter(batch_id >= end).agg(F.min(batch_id)).first()[0]
