"""Buffer events for matching with detections of the same vehicle at neighbouring cameras.

Spark keeps one watermark per query. If it follows the fastest topic, a lagging camera's events are
dropped. If it follows the slowest, one idle camera keeps the whole road's events in state.
Cross-camera jobs therefore buffer pending events in tables and evict each one based on the
event-time progress of its own neighbours. A lagging camera only delays its two adjacent segments.

Recent events are carried over from one micro-batch to the next. An event that is only pending on a
lagging neighbour is spilled to the ``parked`` table: it is written once and read back once, in the
micro-batch in which that neighbour catches up. Spilled events have no timeout.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from roadpace.functions.clock import (
    HOUR,
    SECONDS_PER_HOUR,
    seconds_between,
    shift_time,
    time_bucket_index,
)
from roadpace.operators.lookup import broadcast_if_small
from roadpace.operators.road import Road
from roadpace.schemas import LONG, STRING, TIMESTAMP, struct
from roadpace.settings import StreamSettings
from roadpace.sources.location import Location
from roadpace.sources.tables import cached
from roadpace.streaming.sinks import BatchLog, BatchStateStore

# One row per camera and topic it has used. ``newest`` is the topic's maximum event time.
_CAMERA_PROGRESS_SCHEMA = struct(
    camera_id=LONG, topic=STRING, newest=TIMESTAMP, micro_batch=LONG
)
_NEIGHBOUR_COLUMNS = ("previous_camera", "next_camera")


class PendingEventBuffer:
    """Stores a job's pending events and tracks each camera's event-time progress.

    ``window`` is the join window for a match at the next camera. It defaults to each segment's own
    window.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: Location,
        schema: StructType,
        road: Road,
        settings: StreamSettings,
        window: timedelta | None = None,
    ):
        self.schema = schema
        self.carried = BatchStateStore(spark, state_dir / "events", schema)
        self.progress = BatchStateStore(
            spark, state_dir / "progress", _CAMERA_PROGRESS_SCHEMA
        )
        # A spilled event records its pending neighbours. The partition key, ``bay``, combines the
        # event's hour with their camera ids.
        spill_schema = struct(
            schema, previous_camera=LONG, next_camera=LONG, bay=STRING
        )
        self.parked = BatchLog(spark, state_dir / "parked", spill_schema, "bay")
        self.road = road
        self.lateness = settings.lateness
        self.window = (
            col("window_seconds") if window is None else lit(window.total_seconds())
        )

    @cached_property
    def _longest_window(self) -> float:
        return self.road.segments.agg(zeroifnull(F.max(self.window))).first()[0]

    def note_progress(self, batch: DataFrame, batch_id: int) -> None:
        """Update each camera's event-time progress from a micro-batch of valid events."""
        previous_progress = self.progress.saved_by(batch_id - 1).drop("micro_batch")
        updated_progress = (
            batch.select("camera_id", "topic", col("event_time").alias("newest"))
            .unionByName(previous_progress)
            .groupBy("topic")
            .agg(
                collect_set("camera_id").alias("cameras"),
                F.max("newest").alias("newest"),
            )
            .withColumn("camera_id", explode("cameras"))
            .withColumn("micro_batch", lit(batch_id).cast(LONG))
        )
        self.progress.save(updated_progress, batch_id)

    def without_late(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Drop events that are late on their own topic, as their matches may have been evicted."""
        topic_progress = (
            self.progress.saved_by(batch_id - 1).select("topic", "newest").distinct()
        )
        is_on_time = col("event_time") > shift_time("newest", -self.lateness)
        return (
            batch.join(broadcast_if_small(topic_progress), "topic", "left")
            .filter(col("newest").isNull() | is_on_time)
            .select(*batch.columns)
        )

    def waiting_for(self, batch_id: int) -> DataFrame:
        """Return the buffered events a micro-batch needs. Call :meth:`note_progress` first."""
        carried_df = self.carried.saved_by(batch_id - 1)
        partitions = self._bays_reached(batch_id)
        if not partitions:
            return carried_df
        spilled_df = self.parked.written_before(batch_id, partitions)
        pending_df = self._where_reached(spilled_df, batch_id - 1, False)
        restored_df = self._where_reached(pending_df, batch_id, True)
        return carried_df.union(restored_df.select(*carried_df.columns))

    def with_outlook(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Add each event's pending-match status, based on the micro-batch's recorded progress.

        ``next_camera`` and ``previous_camera`` are null unless that neighbour may still report the
        vehicle. ``is_current`` is true if a pending neighbour has caught up to the event, or if a
        duplicate of the event may still arrive.
        """
        enriched_df = self.road.attach(events, *_NEIGHBOUR_COLUMNS, "window_seconds")
        enriched_df = self._with_progress(
            enriched_df, batch_id, "camera_id", *_NEIGHBOUR_COLUMNS
        )

        def may_report(camera_col: str, offset_seconds: Column | int) -> Column:
            watermark = shift_time(f"{camera_col}_slowest", -self.lateness)
            is_expired = seconds_between("event_time", watermark) >= offset_seconds
            return col(camera_col).isNotNull() & ~coalesce(is_expired, lit(False))

        pending_by_neighbour = {
            "previous_camera": may_report("previous_camera", 0),
            "next_camera": may_report("next_camera", self.window),
        }
        is_current = may_report("camera_id", 0)
        for camera_col, is_pending in pending_by_neighbour.items():
            is_current |= is_pending & self._has_reached(camera_col)
        return enriched_df.select(
            *events.columns,
            *(
                when(is_pending, col(name)).alias(name)
                for name, is_pending in pending_by_neighbour.items()
            ),
            is_current.alias("is_current"),
        )

    def keep(self, status_df: DataFrame, batch_id: int) -> None:
        """Carry over current events, spill those pending on a neighbour, and evict the rest."""
        self.carried.save(status_df.filter("is_current"), batch_id)
        spilled_df = status_df.filter(
            ~col("is_current") & coalesce(*_NEIGHBOUR_COLUMNS).isNotNull()
        )
        partition_key = concat_ws(
            "_", time_bucket_index("event_time", HOUR), *_NEIGHBOUR_COLUMNS
        )
        self.parked.write(spilled_df.withColumn("bay", partition_key), batch_id)

    def last_saved(self) -> tuple[DataFrame, int]:
        """Return all events pending after the last micro-batch with valid events, and its id."""
        progress_snapshots = self.progress.saved_by(0).unionByName(
            self.progress.saved_by(1)
        )
        batch_id = progress_snapshots.agg(
            coalesce(F.max("micro_batch"), lit(-1))
        ).first()[0]
        spilled_df = self._where_reached(self.parked.read(), batch_id, False).select(
            *self.schema.names
        )
        return self.carried.saved_by(batch_id).unionByName(spilled_df), batch_id

    @contextmanager
    def pairing(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield buffered and incoming events, distinguished by ``is_new``, for segment matching.

        On exit, events that can still form a new pair are saved to the buffer.
        """
        with cached(batch.select("topic", *self.schema.names)) as incoming_df:
            self.note_progress(incoming_df, batch_id)
            pending_df = self.waiting_for(batch_id).withColumn("is_new", lit(False))
            events = (
                incoming_df.drop("topic")
                .withColumn("is_new", lit(True))
                .unionByName(pending_df)
            )
            yield events
            self.keep(self.with_outlook(events, batch_id), batch_id)

    def _with_progress(
        self, events: DataFrame, batch_id: int, *camera_cols: str
    ) -> DataFrame:
        """Add the latest event time on each given camera's ``_slowest`` and ``_fastest`` topic."""
        grouped_progress = self.progress.saved_by(batch_id).groupBy("camera_id")
        progress_bounds = grouped_progress.agg(F.min("newest"), F.max("newest"))
        for camera_col in camera_cols:
            camera_progress = progress_bounds.toDF(
                camera_col, f"{camera_col}_slowest", f"{camera_col}_fastest"
            )
            events = events.join(
                self.road.broadcast(camera_progress), camera_col, "left"
            )
        return events

    def _has_reached(self, neighbour_col: str) -> Column:
        """Return whether the neighbour's event time has advanced far enough to match the event."""
        min_offset_seconds = (
            -self._longest_window if neighbour_col == "previous_camera" else 0
        )
        caught_up = (
            seconds_between("event_time", f"{neighbour_col}_fastest")
            >= min_offset_seconds
        )
        return coalesce(caught_up, lit(False))

    def _where_reached(
        self, spilled_df: DataFrame, batch_id: int, caught_up: bool
    ) -> DataFrame:
        """Filter spilled events by whether any pending neighbour had caught up after the batch."""
        previous_caught_up, next_caught_up = map(self._has_reached, _NEIGHBOUR_COLUMNS)
        enriched_df = self._with_progress(spilled_df, batch_id, *_NEIGHBOUR_COLUMNS)
        return enriched_df.filter(
            (previous_caught_up | next_caught_up) == caught_up
        ).select(*spilled_df.columns)

    def _bays_reached(self, batch_id: int) -> list[str]:
        """Return spill partitions whose hour one of their cameras reached or passed in the batch."""
        partitions = self.parked.table.partitions()
        if not partitions:
            return []
        epoch_seconds = unix_micros("newest") / 1e6
        progress_by_camera = {
            camera_id: (float("-inf") if previous is None else previous, current)
            for camera_id, previous, current in self.progress.saved_by(batch_id - 1)
            .unionByName(self.progress.saved_by(batch_id))
            .groupBy("camera_id")
            .agg(
                F.max(when(col("micro_batch") < batch_id, epoch_seconds)),
                F.max(epoch_seconds),
            )
            .collect()
            if previous != current
        }

        def overlaps_progress(partition_key: str) -> bool:
            hour, *camera_ids = map(int, partition_key.split("_"))
            start = hour * SECONDS_PER_HOUR - self._longest_window - 1
            end = (hour + 1) * SECONDS_PER_HOUR
            progress_ranges = (
                progress_by_camera[camera_id]
                for camera_id in camera_ids
                if camera_id in progress_by_camera
            )
            return any(
                previous <= end and current >= start
                for previous, current in progress_ranges
            )

        return list(filter(overlaps_progress, partitions))


def filter_new_pairs(pairs: DataFrame) -> DataFrame:
    """Return pairs with at least one event flagged as new by :meth:`PendingEventBuffer.pairing`."""
    return pairs.filter(col("is_new_start") | col("is_new_end"))
