"""Aggregate stored violations by date, camera, segment and vehicle type."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    nullifzero,
    row_number,
    sequence,
    when,
    zeroifnull,
    zip_with,
)

from roadpace.functions.clock import utc_hour
from roadpace.functions.geo import haversine_km, spatial_grid_cell
from roadpace.functions.labels import camera_name, route_severity
from roadpace.operators.lookup import broadcast_if_small
from roadpace.operators.road import Road
from roadpace.operators.trends import get_violation_points
from roadpace.schemas import AVERAGE, INSTANTANEOUS
from roadpace.settings import RouteSpeedThresholds

_COLUMN_PREFIXES = {INSTANTANEOUS: "instant", AVERAGE: "average"}


def _count_and_mean_aggregates() -> list[Column]:
    return [
        F.count("*").alias("violation_count"),
        avg("speed_reading").alias("avg_speed"),
    ]


def _pivot_aggregates_by_type() -> list[Column]:
    """Return aggregates that pivot :func:`_count_and_mean_aggregates` results by violation type."""
    columns = []
    for violation_type, prefix in _COLUMN_PREFIXES.items():
        matches_type = col("violation_type") == violation_type
        count = F.sum(when(matches_type, col("violation_count")))
        mean = avg(when(matches_type, col("avg_speed")))
        columns.append(zeroifnull(count).alias(f"{prefix}_count"))
        columns.append(zeroifnull(mean).alias(f"{prefix}_avg_speed"))
    return columns


def _total_violations_column() -> Column:
    return (col("instant_count") + col("average_count")).alias("total_violations")


def available_dates(records: DataFrame) -> DataFrame:
    """Return the distinct violation dates in ascending order."""
    return records.select("violation_date").distinct().orderBy("violation_date")


def compute_daily_type_stats(violations: DataFrame) -> DataFrame:
    """Compute the violation count and mean speed per date and violation type."""
    return violations.groupBy("violation_date", "violation_type").agg(
        *_count_and_mean_aggregates()
    )


def build_daily_summary(violations: DataFrame) -> DataFrame:
    """Pivot daily statistics by violation type, sorted by date. Missing types are filled with 0."""
    daily_stats = (
        compute_daily_type_stats(violations)
        .groupBy("violation_date")
        .agg(*_pivot_aggregates_by_type())
    )
    date_col, *metric_cols = daily_stats.columns
    return daily_stats.select(
        date_col, _total_violations_column(), *metric_cols
    ).orderBy(date_col)


def compute_camera_type_stats(violations: DataFrame) -> DataFrame:
    """Compute the violation count, mean speed and time range per end camera and violation type.

    All tables for the map derive from this one, so the store is scanned only once.
    """
    return violations.groupBy("camera_id_end", "violation_type").agg(
        *_count_and_mean_aggregates(),
        F.min("timestamp_start").alias("first_start"),
        F.max("timestamp_start").alias("last_start"),
    )


def get_camera_labels(road: Road) -> DataFrame:
    """Return each camera's name and coordinates."""
    name = camera_name(col("camera_id")).alias("camera_name")
    return road.cameras.select("camera_id", name, "latitude", "longitude")


def build_camera_summary(stats: DataFrame, road: Road) -> DataFrame:
    """Return every camera in the layout with statistics pivoted by type and a heatmap weight."""
    per_camera = stats.groupBy(col("camera_id_end").alias("camera_id")).agg(
        *_pivot_aggregates_by_type()
    )
    return (
        get_camera_labels(road)
        .join(per_camera, "camera_id", "left")
        .fillna(0)
        .withColumn("heat_weight", nullifzero("instant_count"))
    )


def build_heatmap_points(stats: DataFrame, road: Road) -> DataFrame:
    """Return the coordinates and heatmap weight of cameras with instantaneous violations."""
    points = build_camera_summary(stats, road).select(
        "camera_id", "latitude", "longitude", "heat_weight"
    )
    return points.dropna()


def build_route_summary(
    stats: DataFrame,
    road: Road,
    thresholds: RouteSpeedThresholds = RouteSpeedThresholds(),
) -> DataFrame:
    """Return every segment with its endpoints and the severity of its average-speed violations."""

    def get_coordinates(side: str) -> DataFrame:
        return road.cameras.select(
            col("camera_id").alias(f"camera_id_{side}"),
            col("latitude").alias(f"{side}_latitude"),
            col("longitude").alias(f"{side}_longitude"),
        )

    average_speed_stats = stats.filter(col("violation_type") == AVERAGE)
    return (
        road.segments.join(get_coordinates("start"), "camera_id_start")
        .join(get_coordinates("end"), "camera_id_end")
        .join(average_speed_stats, "camera_id_end", "left")
        .fillna(0)
        .select(
            "camera_id_start",
            "camera_id_end",
            "start_latitude",
            "start_longitude",
            "end_latitude",
            "end_longitude",
            "violation_count",
            "avg_speed",
            route_severity(col("avg_speed"), thresholds).alias("severity"),
        )
    )


def _tracking_window_aggregates() -> list[Column]:
    return [
        F.min("first_start").alias("tracking_start"),
        F.max("last_start").alias("tracking_end"),
    ]


def compute_tracking_window(stats: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest violation start times."""
    return stats.agg(*_tracking_window_aggregates())


def build_network_summary(stats: DataFrame) -> DataFrame:
    """Return a single row of summary metrics for the whole road.

    The speeds per violation type are unweighted means of the camera means, so every camera counts
    equally regardless of volume. ``weighted_avg_speed`` is the mean over all violations.
    """
    speed_sum = F.sum(col("avg_speed") * col("violation_count"))
    weighted_avg = zeroifnull(speed_sum / F.sum("violation_count")).alias(
        "weighted_avg_speed"
    )
    return stats.agg(
        *_pivot_aggregates_by_type(), weighted_avg, *_tracking_window_aggregates()
    ).select(
        _total_violations_column(),
        "instant_count",
        "average_count",
        "instant_avg_speed",
        "average_avg_speed",
        ((col("instant_avg_speed") + col("average_avg_speed")) / 2).alias(
            "overall_avg_speed"
        ),
        "weighted_avg_speed",
        "tracking_start",
        "tracking_end",
    )


def violation_cube(violations: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Build a cube of metrics by date, end camera and vehicle type. Null keys mark subtotals.

    Pre-aggregating by plate reduces the input to the join and the cube's eight grouping sets. It
    also limits skew, as each plate has at most one row per date and camera.
    """
    per_plate = violations.groupBy(
        "car_plate", "violation_date", col("camera_id_end").alias("camera_id")
    ).agg(
        F.count("*").alias("violations"),
        F.sum("speed_reading").alias("speed_sum"),
        F.max("speed_reading").alias("max_speed"),
    )
    vehicle_types = vehicles.select("car_plate", "vehicle_type").fillna(
        {"vehicle_type": "unknown"}
    )
    return (
        per_plate.join(vehicle_types, "car_plate", "left")
        .fillna({"vehicle_type": "unregistered"})
        .cube("violation_date", "camera_id", "vehicle_type")
        .agg(
            F.sum("violations").alias("violation_count"),
            count_distinct("car_plate").alias("plate_count"),
            (F.sum("speed_sum") / F.sum("violations")).alias("avg_speed"),
            F.max("max_speed").alias("max_speed"),
        )
    )


def find_cameras_within_radius(road: Road, radius_km: float) -> DataFrame:
    """Pair each camera (``centre``) with every ``camera_id`` within the radius, including itself.

    Only cameras in the same or adjacent cells of a 3D spatial grid are compared.
    """
    cell = spatial_grid_cell("latitude", "longitude", radius_km)
    camera_cells = road.cameras.select(
        "camera_id", "latitude", "longitude", cell.alias("cell")
    )
    offsets = lit([list(offset) for offset in product((-1, 0, 1), repeat=3)])
    centres = camera_cells.withColumn("step", explode(offsets)).select(
        col("camera_id").alias("centre"),
        col("latitude").alias("centre_latitude"),
        col("longitude").alias("centre_longitude"),
        zip_with("cell", "step", lambda index, offset: index + offset).alias("cell"),
    )
    distance = haversine_km(
        "centre_latitude", "centre_longitude", "latitude", "longitude"
    )
    return (
        centres.join(camera_cells, "cell")
        .filter(distance <= radius_km)
        .select("centre", "camera_id")
    )


def violation_hotspots(
    violations: DataFrame, road: Road, radius_km: float = 5
) -> DataFrame:
    """Rank cameras for each hour of the day by instantaneous violations within ``radius_km``."""
    neighbourhoods = find_cameras_within_radius(road, radius_km)
    counts = (
        get_violation_points(violations)
        .groupBy(
            "camera_id", utc_hour("timestamp_start").alias("hour_of_day"), "car_plate"
        )
        .agg(F.count("*").alias("violations"))
        .join(broadcast_if_small(neighbourhoods), "camera_id")
        .groupBy("centre", "hour_of_day")
        .agg(
            F.sum("violations").alias("violation_count"),
            count_distinct("car_plate").alias("plate_count"),
        )
    )
    rank_window = Window.partitionBy("hour_of_day").orderBy(
        desc("violation_count"), "camera_id"
    )
    return (
        neighbourhoods.groupBy("centre")
        .agg(F.count("*").alias("nearby_cameras"))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .join(counts, ["centre", "hour_of_day"], "left")
        .fillna(0)
        .withColumnRenamed("centre", "camera_id")
        .withColumn("place", row_number().over(rank_window))
    )
