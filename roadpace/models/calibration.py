"""Estimate each camera's speed level, controlling for per-vehicle effects."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    lit,
    map_from_arrays,
    map_from_entries,
    sqrt,
    struct,
    transform,
    zeroifnull,
)

from roadpace.functions.evaluation import evaluate_once
from roadpace.operators.road import Road
from roadpace.operators.validation import deduplicate_readings, identified
from roadpace.sources.scratch import materialize


def calibrate_cameras(
    valid: DataFrame, road: Road, plate_penalty: float = 5
) -> DataFrame:
    """Fit ``speed = camera level + plate effect`` to free-flowing traffic by least squares.

    The plate effects have a ridge penalty. There are too many to solve for directly, but given the
    camera levels, each equals its plate's summed residual divided by ``readings + penalty``.
    Substituting this leaves one exact linear equation per camera, with terms summed over all
    plates in Spark.
    """
    visits = materialize(
        road.attach(deduplicate_readings(identified(valid)), "speed_limit")
        .filter(col("speed_reading") >= col("speed_limit") / 2)
        .groupBy("car_plate", "camera_id")
        .agg(count("*").alias("readings"), F.sum("speed_reading").alias("speed_sum")),
        "camera-visits",
    )
    totals = visits.groupBy("camera_id").agg(
        F.sum("readings").alias("reading_count"), F.sum("speed_sum").alias("speed_sum")
    )
    levels = _solve_camera_levels(visits, totals, plate_penalty)
    level_map = map_from_arrays(lit(list(levels)), lit(list(levels.values())))
    level = level_map.cast("map<long, double>")[col("camera_id")]
    return road.attach(totals, "speed_limit").select(
        "camera_id",
        "reading_count",
        level.alias("speed_level"),
        (level / col("speed_limit")).alias("level_to_limit"),
    )


def _solve_camera_levels(
    visits: DataFrame, totals: DataFrame, penalty: float
) -> dict[int, float]:
    camera_rows = totals.collect()
    if not camera_rows:
        return {}
    cameras, counts, speed_sums = zip(*camera_rows)
    correction = _compute_plate_correction(visits, list(cameras), penalty)
    levels = np.linalg.solve(
        np.diag(counts) - correction[:-1, :-1], speed_sums - correction[:-1, -1]
    )
    return dict(zip(cameras, levels.tolist()))


def _compute_plate_correction(
    visits: DataFrame, cameras: list[int], penalty: float
) -> np.ndarray:
    """Compute the sum over plates of ``v v' / (readings + penalty)`` as a Gramian matrix.

    ``v`` holds the plate's reading count at each camera, followed by the sum of its speeds.
    """
    plates = visits.groupBy("car_plate").agg(
        collect_list(struct("camera_id", "readings")).alias("visits"),
        F.sum("speed_sum").alias("speed_sum"),
        sqrt(F.sum("readings") + penalty).alias("scale"),
    )
    plates = plates.select("*", evaluate_once(readings_at=map_from_entries("visits")))
    scale = col("scale")
    counts = transform(
        lit(cameras), lambda camera: zeroifnull(col("readings_at")[camera]) / scale
    )
    vector = array_to_vector(array_append(counts, col("speed_sum") / scale))
    rows = MLUtils.convertVectorColumnsFromML(plates.select(vector.alias("vector")))
    return RowMatrix(rows, numCols=len(cameras) + 1).computeGramianMatrix().toArray()
