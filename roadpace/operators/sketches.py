"""Approximate aggregations using mergeable sketches, to avoid the large shuffles of exact ones."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from roadpace.functions.clock import utc_date
from roadpace.operators.trends import SPEED_PERCENTILE_LEVELS

# 2^14 registers: a standard error of 0.8% in about 8 kB.
_HLL_PRECISION = 14
# Keeps the rank error within about 0.15%.
_KLL_SKETCH_SIZE = 2048
# Bounds the count error to a tenth of the requested share.
_COUNTERS_PER_FREQUENT_PLATE = 35


def plate_sketches(valid_detections: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of the plates per camera and date."""
    return valid_detections.groupBy(
        "camera_id", utc_date("event_time").alias("event_date")
    ).agg(hll_sketch_agg("car_plate", _HLL_PRECISION).alias("plates"))


def estimate_distinct_plates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct plates per camera and date from sketches. Null keys mark total rows."""
    return sketches.cube("camera_id", "event_date").agg(
        hll_sketch_estimate(hll_union_agg("plates")).alias("distinct_plates")
    )


def estimate_running_speed_percentiles(valid_detections: DataFrame) -> DataFrame:
    """Estimate each camera's cumulative speed percentiles as of each date."""
    running_window = Window.partitionBy("camera_id").orderBy("event_date")
    levels = lit(list(SPEED_PERCENTILE_LEVELS.values()))
    running_sketch = kll_merge_agg_double("speeds", _KLL_SKETCH_SIZE).over(
        running_window
    )
    return (
        valid_detections.filter(col("speed_reading").isNotNull())
        .groupBy("camera_id", utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("readings"),
            kll_sketch_agg_double("speed_reading", _KLL_SKETCH_SIZE).alias("speeds"),
        )
        .withColumn("reading_count", F.sum("readings").over(running_window))
        .withColumn("estimates", kll_sketch_get_quantile_double(running_sketch, levels))
        .select(
            "camera_id",
            "event_date",
            "reading_count",
            *(
                col("estimates")[i].alias(name)
                for i, name in enumerate(SPEED_PERCENTILE_LEVELS)
            ),
        )
    )


def find_frequent_plates(
    valid_detections: DataFrame, share: float = 0.002
) -> DataFrame:
    """Return every plate with at least ``share`` of a camera's rows, and none below half of that.

    Each task shuffles one fixed-size sketch per camera instead of a count for every plate.
    """
    threshold = 0.75 * share
    top_plates = call_function(
        "approx_top_k",
        col("car_plate"),
        lit(math.ceil(2 / share)),
        lit(math.ceil(_COUNTERS_PER_FREQUENT_PLATE / share)),
    )
    return (
        valid_detections.groupBy("camera_id")
        .agg(top_plates.alias("plates"), count("*").alias("camera_rows"))
        .select(
            "camera_id",
            inline("plates").alias("car_plate", "estimated_rows"),
            "camera_rows",
        )
        .filter(col("estimated_rows") >= threshold * col("camera_rows"))
    )
