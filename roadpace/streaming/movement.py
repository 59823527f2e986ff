"""Streaming jobs that track vehicles across cameras."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from roadpace.functions.clock import (
    MINUTE,
    shift_time,
    time_bucket_index,
    explode_time_buckets,
    utc_date,
)
from roadpace.operators.detection import select_passage_columns, pair_detections
from roadpace.operators.envelopes import to_detections
from roadpace.operators.road import Road
from roadpace.operators.traffic import (
    MAX_JOURNEY_GAP,
    build_partial_journeys,
    merge_partial_journeys,
)
from roadpace.operators.validation import (
    deduplicate_sightings,
    identified,
    valid_detections,
)
from roadpace.schemas import (
    BOOLEAN,
    DATE,
    INT,
    JOURNEY_SCHEMA,
    LONG,
    PASSAGE_SCHEMA,
    READING_SCHEMA,
    SIGHTING_SCHEMA,
    STRING,
    struct,
)
from roadpace.settings import StreamSettings
from roadpace.sources.location import Place
from roadpace.sources.tables import cached
from roadpace.streaming.runner import StreamingJob
from roadpace.streaming.sinks import BatchLog, DeduplicatedLog
from roadpace.streaming.waiting import PendingEventBuffer, filter_new_pairs


class PassageJob(StreamingJob):
    """Emits every pair of a plate's segment entry and exit events within the segment's window."""

    name = "passages"

    def __init__(
        self,
        spark: SparkSession,
        output: Place,
        road: Road,
        settings: StreamSettings = StreamSettings(),
    ):
        super().__init__(output)
        self.road = road
        self.passages = BatchLog(spark, self.folder / "pairs", PASSAGE_SCHEMA)
        event_schema = struct(READING_SCHEMA, event_id=STRING)
        self.waiting = PendingEventBuffer(
            spark, self.folder / "waiting", event_schema, road, settings
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return valid_detections(to_detections(source_df), self.road)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.waiting.pairing(batch_df, batch_id) as events_df:
            pairs_df = filter_new_pairs(pair_detections(events_df, self.road))
            self.passages.write(select_passage_columns(pairs_df), batch_id)

    def read(self) -> DataFrame:
        return self.passages.read()


class UnmatchedEntryJob(StreamingJob):
    """Emits sightings whose plate is not seen at the next camera ``within`` the given duration.

    A sighting is emitted once the next camera's event time passes that deadline. Late events are
    dropped.
    """

    name = "unmatched_entries"

    def __init__(
        self,
        spark: SparkSession,
        output: Place,
        road: Road,
        settings: StreamSettings = StreamSettings(),
        within: timedelta = 10 * MINUTE,
    ):
        super().__init__(output)
        self.road = road
        self.within = within
        output_schema = struct(SIGHTING_SCHEMA, expected_camera=LONG)
        buffer_schema = struct(SIGHTING_SCHEMA, settled=BOOLEAN)
        self.unmatched = BatchLog(spark, self.folder / "sightings", output_schema)
        self.waiting = PendingEventBuffer(
            spark, self.folder / "waiting", buffer_schema, road, settings, within
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        valid_df = valid_detections(to_detections(source_df), self.road)
        return valid_df.select(*SIGHTING_SCHEMA.names, "topic")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        is_expired = col("next_camera").isNull()
        with cached(batch_df):
            self.waiting.note_progress(batch_df, batch_id)
            sightings_df = self._settle_matched(
                self._waiting_and_arrived(batch_df, batch_id)
            )
            with cached(self.waiting.with_outlook(sightings_df, batch_id)) as state_df:
                self._report(state_df.filter(is_expired).drop("next_camera"), batch_id)
                updated_state_df = state_df.withColumn(
                    "settled", col("settled") | is_expired
                )
                self.waiting.keep(updated_state_df, batch_id)

    def close(self) -> None:
        """Flush pending unmatched sightings. Call only after the feed has permanently ended."""
        pending_df, batch_id = self.waiting.last_saved()
        self._report(pending_df, batch_id + 1)

    def read(self) -> DataFrame:
        return self.unmatched.read()

    def _waiting_and_arrived(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate buffered and new sightings. ``settled`` means already matched or emitted."""
        return (
            identified(self.waiting.without_late(batch_df, batch_id))
            .select(*SIGHTING_SCHEMA.names, lit(False).alias("settled"))
            .unionByName(self.waiting.waiting_for(batch_id))
            .groupBy(*SIGHTING_SCHEMA.names)
            .agg(bool_or("settled").alias("settled"))
        )

    def _settle_matched(self, sightings_df: DataFrame) -> DataFrame:
        """Mark sightings as ``settled`` if their plate reached the next camera in time.

        The match window spans the end of one time bucket and the start of the next, so only the
        latest arrival in the first bucket and the earliest in the second need checking.
        """
        event_time = col("event_time")
        bucket = time_bucket_index("event_time", self.within)
        earliest_entry = shift_time(event_time, -self.within)
        arrivals_df = (
            sightings_df.withColumn(
                "slot", explode_time_buckets(earliest_entry, event_time, self.within)
            )
            .groupBy("car_plate", col("camera_id").alias("next_camera"), "slot")
            .agg(
                F.max(when(bucket == col("slot"), event_time)).alias("last_in_slot"),
                F.min(when(bucket > col("slot"), event_time)).alias("first_after_slot"),
            )
        )
        is_matched = (col("last_in_slot") >= event_time) | (
            col("first_after_slot") <= shift_time(event_time, self.within)
        )
        return (
            self.road.attach(sightings_df, "next_camera")
            .withColumn("slot", bucket)
            .join(arrivals_df, ["car_plate", "next_camera", "slot"], "left")
            .withColumn("settled", col("settled") | coalesce(is_matched, lit(False)))
            .select(*sightings_df.columns)
        )

    def _report(self, sightings_df: DataFrame, batch_id: int) -> None:
        unmatched_df = self.road.attach(
            sightings_df.filter(~col("settled")), "next_camera"
        )
        output_df = unmatched_df.withColumnRenamed("next_camera", "expected_camera")
        self.unmatched.write(output_df.dropna(subset="expected_camera"), batch_id)


class JourneyJob(StreamingJob):
    """Sessionizes each vehicle's sightings into journeys that end after ``max_gap`` of inactivity.

    A vehicle's next sighting can come from any camera with unbounded lag, so no journey is final
    when written. The table is therefore a change log: each micro-batch retracts the journeys it
    extends or merges (``change`` -1) and inserts their replacements (+1).
    """

    name = "journeys"

    def __init__(
        self,
        spark: SparkSession,
        output: Place,
        road: Road,
        max_gap: timedelta = MAX_JOURNEY_GAP,
    ):
        super().__init__(output)
        self.road = road
        self.pause = max_gap
        self.seen = DeduplicatedLog(
            spark, self.folder / "seen", SIGHTING_SCHEMA, SIGHTING_SCHEMA.names
        )
        change_schema = struct(JOURNEY_SCHEMA, change=INT, end_date=DATE)
        self.changes = BatchLog(
            spark, self.folder / "changes", change_schema, "end_date"
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return identified(valid_detections(to_detections(source_df), self.road))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sightings_df = self.seen.add(deduplicate_sightings(batch_df), batch_id)
        reopened_df = self._journeys_within_reach(new_sightings_df, batch_id)
        partials_df = build_partial_journeys(new_sightings_df, self.pause).unionByName(
            reopened_df
        )
        changes_df = (
            merge_partial_journeys(partials_df, self.pause)
            .withColumn("change", lit(1))
            .unionByName(reopened_df.withColumn("change", lit(-1)))
        )
        self.changes.write(
            changes_df.withColumn("end_date", utc_date("journey_end")), batch_id
        )

    def read(self) -> DataFrame:
        return _apply_retractions(self.changes.read())

    def _journeys_within_reach(
        self, new_sightings_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return stored journeys that had not timed out before their plate's first new sighting."""
        cutoff = shift_time(F.min("event_time"), -self.pause).alias("since")
        cutoff_date = new_sightings_df.agg(utc_date(cutoff).cast("string")).first()[0]
        partition_dates = self.changes.table.partitions() if cutoff_date else []
        dates = [date for date in partition_dates if date >= cutoff_date]
        return _apply_retractions(
            self.changes.written_before(batch_id, dates)
            .join(new_sightings_df.groupBy("car_plate").agg(cutoff), "car_plate")
            .filter(col("journey_end") >= col("since"))
        )


def _apply_retractions(changes_df: DataFrame) -> DataFrame:
    """Return the journeys with more insertions than retractions."""
    net_df = changes_df.groupBy(*JOURNEY_SCHEMA.names).agg(
        F.sum("change").alias("balance")
    )
    return net_df.filter(col("balance") > 0).drop("balance")
