"""Group consecutive average-speed violations into continuous offences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lag,
    monotonically_increasing_id,
    struct,
    when,
)

from roadpace.functions.clock import HOUR, time_bucket_index
from roadpace.operators.components import connected_components
from roadpace.operators.validation import identified
from roadpace.schemas import AVERAGE
from roadpace.sources.scratch import materialize


def speeding_chains(violations: DataFrame) -> DataFrame:
    """Return one row per chain of a plate's average-speed violations linked by shared endpoints.

    Most chains are sequential, so a single window groups them into runs (the ``stretch`` column).
    Connected components is only needed for the few runs that share an endpoint: branches from
    double triggers, interleaved cloned plates and trips that cross an hour boundary.
    """
    avg_violations = identified(violations).filter(col("violation_type") == AVERAGE)
    runs = materialize(_with_run_id(avg_violations), "stretches")
    chains = connected_components(_build_run_edges(runs)).toDF("stretch", "chain")
    first = F.min(_end_point("start"))
    last = F.max(_end_point("end"))
    return (
        runs.join(chains, "stretch", "left")
        .groupBy("car_plate", coalesce("chain", "stretch").alias("chain"))
        .agg(
            first["time"].alias("chain_start"),
            first["camera_id"].alias("camera_id_start"),
            last["time"].alias("chain_end"),
            last["camera_id"].alias("camera_id_end"),
            count("*").alias("violation_count"),
            count_distinct("camera_id_start", "camera_id_end").alias("segment_count"),
            F.max("speed_reading").alias("max_speed"),
        )
        .drop("chain")
    )


def _end_point(side: str) -> Column:
    return struct(
        col(f"timestamp_{side}").alias("time"),
        col(f"camera_id_{side}").alias("camera_id"),
    )


def _with_run_id(violations: DataFrame) -> DataFrame:
    """Assign an ID to each run of violations that start where the previous one started or ended.

    The IDs are unique but non-deterministic, so materialize the result before reusing it.
    """
    start = _end_point("start")
    end = _end_point("end")
    window = Window.partitionBy("car_plate", "hour").orderBy(
        "timestamp_start", "camera_id_start", "timestamp_end", "camera_id_end"
    )
    continues_run = start.isin(
        lag(start).over(window), lag(end).over(window)
    ).eqNullSafe(True)
    return (
        violations.withColumn("hour", time_bucket_index("timestamp_start", HOUR))
        .withColumn("opens", ~continues_run)
        .withColumn("stretch", when(col("opens"), monotonically_increasing_id()))
        .select(
            *violations.columns,
            F.last("stretch", ignorenulls=True).over(window).alias("stretch"),
        )
    )


def _build_run_edges(runs: DataFrame) -> DataFrame:
    """Build edges from each run at a shared endpoint to the lowest run ID at that endpoint."""
    join_keys = ["car_plate", "time", "camera_id"]
    endpoints = runs.select(
        "car_plate", "stretch", inline(array(_end_point("start"), _end_point("end")))
    )
    shared = (
        endpoints.groupBy(*join_keys)
        .agg(F.min("stretch").alias("neighbour"), F.max("stretch").alias("last"))
        .filter(col("neighbour") < col("last"))
    )
    return endpoints.join(shared, join_keys).select(
        col("stretch").alias("node"), "neighbour"
    )
