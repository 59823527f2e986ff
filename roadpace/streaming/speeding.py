"""Streaming jobs for instantaneous violations: the violation log, trends, a leaderboard and alerts.

All of them accept late events and deduplicate redelivered ones.
"""

from abc import abstractmethod
from collections.abc import Callable
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, explode, lit, sequence
from pyspark.sql.types import StructType

from roadpace.functions.clock import MINUTE, bucket_end, shift_time, utc_date
from roadpace.operators.detection import instant_violations
from roadpace.operators.envelopes import ARRIVAL_ORDER, to_detections
from roadpace.operators.offenders import compute_owner_totals, top_violators
from roadpace.operators.ordered import first_per_group, top_n_per_group
from roadpace.operators.registry import OWNER_COLUMNS
from roadpace.operators.road import Road
from roadpace.operators.validation import identified, valid_detections
from roadpace.schemas import (
    DATE,
    DOUBLE,
    INT,
    INTERVAL_STATS_SCHEMA,
    LONG,
    READING_SCHEMA,
    RECORD_KEY_SCHEMA,
    STRING,
    TIMESTAMP,
    struct,
)
from roadpace.sources.location import Place
from roadpace.sources.tables import Table, cached
from roadpace.streaming.runner import StreamingJob
from roadpace.streaming.sinks import BatchLog, DeduplicatedLog

_PARTIAL_SPEED_STATS_SCHEMA = struct(
    violation_count=LONG, speed_sum=DOUBLE, min_speed=DOUBLE, max_speed=DOUBLE
)
_OWNER_TOTAL_SCHEMA = struct(
    owner_name=STRING, owner_addr=STRING, total_violations=LONG
)
_ALERT_SCHEMA = struct(
    RECORD_KEY_SCHEMA,
    camera_id=LONG,
    event_time=TIMESTAMP,
    speed_reading=DOUBLE,
    alerted_at=TIMESTAMP,
)


class SpeedingJob(StreamingJob):
    """Base class for jobs that process events exceeding their camera's speed limit."""

    def __init__(self, output: Place, road: Road):
        super().__init__(output)
        self.road = road

    def prepare(self, source: DataFrame) -> DataFrame:
        return instant_violations(
            valid_detections(to_detections(source), self.road), self.road
        )


class InstantViolationJob(SpeedingJob):
    """Logs deduplicated violations with their first arrival time."""

    name = "instant_violations"

    def __init__(self, spark: SparkSession, output: Place, road: Road):
        super().__init__(output, road)
        schema = struct(READING_SCHEMA, speed_limit=DOUBLE, first_received_at=TIMESTAMP)
        self.violations = DeduplicatedLog(
            spark, self.folder, schema, READING_SCHEMA.names
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        distinct_df = batch.groupBy(*READING_SCHEMA.names, "speed_limit").agg(
            F.min("received_at").alias("first_received_at")
        )
        self.violations.add(distinct_df, batch_id)

    def read(self) -> DataFrame:
        return self.violations.read().drop("event_date")


class SummaryJob(SpeedingJob):
    """Incrementally maintains a ``summary`` table of deduplicated violations.

    Each micro-batch writes partial aggregates of its new violations to ``tallies``. The summary is
    then recomputed from the partial aggregates, for the affected date partitions only.
    """

    tally_schema: ClassVar[StructType]
    summary_schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, output: Place, road: Road):
        super().__init__(output, road)
        partial_schema = struct(self.tally_schema, day=DATE)
        summary_schema = struct(self.summary_schema, day=DATE)
        self.seen = DeduplicatedLog(
            spark, self.folder / "seen", READING_SCHEMA, READING_SCHEMA.names
        )
        self.tallies = BatchLog(spark, self.folder / "tallies", partial_schema, "day")
        self.summary = Table(spark, self.folder / "summary", summary_schema, "day")

    @abstractmethod
    def tally(self, violations: DataFrame) -> DataFrame:
        """Compute partial aggregates of new violations that can be merged across micro-batches."""

    @abstractmethod
    def summarise(self, partial_aggs: DataFrame) -> DataFrame:
        """Merge partial aggregates into summary rows for the dates they cover."""

    @abstractmethod
    def day(self) -> Column:
        """Return the partition date expression for partial aggregates and summary rows."""

    def write(self, batch: DataFrame, batch_id: int) -> None:
        new_violations = self.seen.add(
            batch.select(*READING_SCHEMA.names).distinct(), batch_id
        )
        with cached(
            self.tally(new_violations).withColumn("day", self.day())
        ) as partial_aggs:
            self.tallies.write(partial_aggs, batch_id)
            affected_aggs = self.tallies.read(self.summary.partitions_of(partial_aggs))
        self.summary.replace_partitions(
            self.summarise(affected_aggs).withColumn("day", self.day())
        )

    def read(self) -> DataFrame:
        return self.summary.read().drop("day")


def _build_partial_speed_aggs() -> list[Column]:
    return [
        count("*").alias("violation_count"),
        F.sum("speed_reading").alias("speed_sum"),
        F.min("speed_reading").alias("min_speed"),
        F.max("speed_reading").alias("max_speed"),
    ]


def _build_final_speed_aggs() -> list[Column]:
    return [
        F.sum("violation_count").alias("violation_count"),
        (F.sum("speed_sum") / F.sum("violation_count")).alias("avg_speed"),
        F.min("min_speed").alias("min_speed"),
        F.max("max_speed").alias("max_speed"),
    ]


class IntervalStatsJob(SummaryJob):
    """Aggregates violation counts and speeds per event-time bucket across all cameras."""

    name = "interval_stats"
    tally_schema = struct(_PARTIAL_SPEED_STATS_SCHEMA, bucket_end=TIMESTAMP)
    summary_schema = INTERVAL_STATS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: Place,
        road: Road,
        interval: timedelta = 10 * MINUTE,
    ):
        super().__init__(spark, output, road)
        self.interval = interval

    def tally(self, violations: DataFrame) -> DataFrame:
        bucket = bucket_end("event_time", self.interval).alias("bucket_end")
        return violations.groupBy(bucket).agg(*_build_partial_speed_aggs())

    def summarise(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("bucket_end").agg(*_build_final_speed_aggs())

    def day(self) -> Column:
        return utc_date("bucket_end")


class SlidingTrendJob(SummaryJob):
    """Aggregates each camera's violations in windows of ``steps * step`` that slide by ``step``."""

    name = "sliding_trend"
    tally_schema = struct(
        _PARTIAL_SPEED_STATS_SCHEMA, camera_id=LONG, window_end=TIMESTAMP
    )
    summary_schema = struct(
        camera_id=LONG,
        window_end=TIMESTAMP,
        violation_count=LONG,
        avg_speed=DOUBLE,
        max_speed=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        output: Place,
        road: Road,
        step: timedelta = 10 * MINUTE,
        steps: int = 24,
    ):
        super().__init__(spark, output, road)
        self.step = step
        self.steps = steps

    def tally(self, violations: DataFrame) -> DataFrame:
        # Pre-aggregate per step to avoid exploding every violation into each of its windows.
        return (
            violations.groupBy(
                "camera_id", bucket_end("event_time", self.step).alias("step_end")
            )
            .agg(*_build_partial_speed_aggs())
            .withColumn("ahead", explode(sequence(lit(0), lit(self.steps - 1))))
            .withColumn("window_end", shift_time("step_end", self.step, col("ahead")))
        )

    def summarise(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("camera_id", "window_end").agg(
            *_build_final_speed_aggs()
        )

    def day(self) -> Column:
        return utc_date("window_end")


class LeaderboardJob(SummaryJob):
    """Ranks the owners with the most violations on each date.

    ``vehicles`` loads the vehicle table. It is called for every micro-batch, so a violation is
    attributed to the plate's owner as of processing time.
    """

    name = "leaderboard"
    tally_schema = struct(_OWNER_TOTAL_SCHEMA, violation_date=DATE)
    summary_schema = struct(struct(violation_date=DATE, place=INT), _OWNER_TOTAL_SCHEMA)

    def __init__(
        self,
        spark: SparkSession,
        output: Place,
        road: Road,
        vehicles: Callable[[], DataFrame],
        top_n: int = 10,
    ):
        super().__init__(spark, output, road)
        self.vehicles = vehicles
        self.places = top_n

    def tally(self, violations: DataFrame) -> DataFrame:
        plate_counts = violations.groupBy(
            "car_plate", col("event_date").alias("violation_date")
        ).agg(count("*").alias("violation_count"))
        return compute_owner_totals(plate_counts, self.vehicles())

    def summarise(self, partial_aggs: DataFrame) -> DataFrame:
        totals = partial_aggs.groupBy("violation_date", *OWNER_COLUMNS).agg(
            F.sum("total_violations").alias("total_violations")
        )
        return top_violators(totals, self.places)

    def day(self) -> Column:
        return col("violation_date")


class OffenderAlertJob(SpeedingJob):
    """Emits one alert when a plate's daily violation count reaches ``threshold``.

    Violations are counted in arrival order. Only the first ``threshold`` per plate and date are
    stored, since later ones cannot affect the alert.
    """

    name = "offender_alerts"

    def __init__(
        self, spark: SparkSession, output: Place, road: Road, threshold: int = 3
    ):
        super().__init__(output, road)
        self.threshold = threshold
        counted_schema = struct(
            READING_SCHEMA, violation_date=DATE, received_at=TIMESTAMP, counted_as=INT
        )
        self.counted = BatchLog(
            spark, self.folder / "counted", counted_schema, "violation_date"
        )
        self.alerts = BatchLog(spark, self.folder / "alerts", _ALERT_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        violation_date = utc_date("event_time").alias("violation_date")
        return identified(super().prepare(source)).select(
            *READING_SCHEMA.names, violation_date, *ARRIVAL_ORDER
        )

    def write(self, batch: DataFrame, batch_id: int) -> None:
        order_cols = [asc_nulls_last("counted_as"), *ARRIVAL_ORDER]
        with cached(batch):
            dates = self.counted.table.partitions_of(batch)
            existing_df = self.counted.written_before(batch_id, dates).join(
                batch.select(*RECORD_KEY_SCHEMA.names).distinct(),
                RECORD_KEY_SCHEMA.names,
                "left_semi",
            )
            combined_df = batch.unionByName(existing_df, allowMissingColumns=True)
            distinct_df = first_per_group(combined_df, READING_SCHEMA.names, order_cols)
            newly_counted_df = (
                top_n_per_group(
                    distinct_df, RECORD_KEY_SCHEMA.names, order_cols, self.threshold
                )
                .filter(col("counted_as").isNull())
                .withColumn("counted_as", col("place"))
            )
            self.counted.write(newly_counted_df, batch_id)
        triggering_violations = self.counted.written_by(batch_id, dates).filter(
            col("counted_as") == self.threshold
        )
        self.alerts.write(
            triggering_violations.withColumnRenamed("received_at", "alerted_at"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()
