"""Decode the feed once into a landing table for downstream jobs and systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from roadpace.operators.envelopes import decode_events
from roadpace.schemas import DETECTION_SCHEMA, INT, LONG, STRING, TIMESTAMP, struct
from roadpace.settings import StreamSettings
from roadpace.sources.location import Location, Place
from roadpace.sources.tables import Table
from roadpace.streaming.runner import retry, start_query

LANDING_SCHEMA = struct(
    struct(topic=STRING, message_id=LONG, event_no=INT),
    DETECTION_SCHEMA,
    received_at=TIMESTAMP,
    landed_at=TIMESTAMP,
)


class LandingTable:
    """Stores every feed event, valid or not, in ``<output>/detections``.

    Uses Spark's native streaming sink for the location's format, which appends each micro-batch
    exactly once and lets downstream queries read the table as a stream.
    """

    def __init__(self, spark: SparkSession, output: Place):
        self.spark = spark
        self.folder = Location.of(output) / "detections"

    def start(self, messages_df: DataFrame, settings: StreamSettings) -> StreamingQuery:
        """Start a query that appends decoded messages, resuming from the last checkpoint."""
        events_df = decode_events(messages_df).withColumn(
            "landed_at", current_timestamp()
        )
        writer = events_df.select(*LANDING_SCHEMA.names).writeStream.format(
            self.folder.format
        )
        writer = writer.options(path=self.folder.path, **self.folder.spark_options())
        return start_query(writer, self.folder, settings)

    def run(
        self, messages_df: DataFrame, settings: StreamSettings = StreamSettings()
    ) -> None:
        """Run the query until it terminates, retrying failures as configured in ``settings``."""
        retry(lambda: self.start(messages_df, settings).awaitTermination(), settings)

    def skip_backlog(self, messages_df: DataFrame) -> None:
        """Skip the existing message backlog. Does nothing if the table is already initialized."""
        if not self.folder.names(self.spark):
            self.run(messages_df.filter(lit(False)))

    def read(self) -> DataFrame:
        """Return all events ingested so far."""
        return Table(self.spark, self.folder, LANDING_SCHEMA).read()

    def read_stream(self) -> DataFrame:
        """Read the table as a stream. The landing query must have been started at least once."""
        reader = self.spark.readStream.options(**self.folder.spark_options())
        return reader.load(self.folder.path, self.folder.format, LANDING_SCHEMA)
