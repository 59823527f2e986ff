"""Road layout: the cameras in driving order and the enforced segments between them."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lag, lead, lit, when

from roadpace.functions.cells import readable_number
from roadpace.functions.clock import SECONDS_PER_HOUR
from roadpace.functions.evaluation import built_once
from roadpace.functions.geo import haversine_km
from roadpace.operators.lookup import MAX_BROADCAST_ROWS, pinned_if_small


def apply_overrides(cameras: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Apply the operator's speed limit overrides and add a ``window_override`` column.

    Overrides that are not positive numbers are ignored.
    """
    if overrides is None:
        return cameras.withColumn("window_override", lit(None).cast("double"))
    speed_limit = readable_number("speed_limit")
    window_seconds = readable_number("window_seconds")
    valid_overrides = overrides.select(
        "camera_id",
        when(speed_limit > 0, speed_limit).alias("limit_override"),
        when(window_seconds > 0, window_seconds).alias("window_override"),
    )
    return (
        cameras.join(valid_overrides, "camera_id", "left")
        .withColumn("speed_limit", coalesce("limit_override", "speed_limit"))
        .drop("limit_override")
    )


def build_road_layout(
    cameras: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Build one row per camera with its neighbours and the segment that starts at it.

    A segment uses its end camera's settings. Unless overridden, its pairing window is the travel
    time at the speed limit, rounded up: a vehicle that takes longer cannot have been speeding.
    """
    return apply_overrides(cameras, overrides).select(*_layout_columns())


@built_once
def _layout_columns() -> tuple[Column | str, ...]:
    # The window is unpartitioned, but the table has only one row per camera.
    position_window = Window.orderBy("position_km", "camera_id")
    next_camera = {
        name: lead(name).over(position_window)
        for name in (
            "camera_id",
            "latitude",
            "longitude",
            "speed_limit",
            "window_override",
        )
    }
    distance = haversine_km(
        "latitude", "longitude", next_camera["latitude"], next_camera["longitude"]
    )
    seconds_at_limit = ceil(
        distance / next_camera["speed_limit"] * SECONDS_PER_HOUR
    ).cast("double")
    return (
        "camera_id",
        "latitude",
        "longitude",
        "speed_limit",
        lag("camera_id").over(position_window).alias("previous_camera"),
        next_camera["camera_id"].alias("next_camera"),
        next_camera["speed_limit"].alias("next_limit"),
        distance.alias("distance_km"),
        coalesce(next_camera["window_override"], seconds_at_limit).alias(
            "window_seconds"
        ),
    )


def build_segments(layout: DataFrame) -> DataFrame:
    """Build one row per pair of consecutive cameras from :func:`build_road_layout` output."""
    return layout.filter(col("next_camera").isNotNull()).select(
        col("camera_id").alias("camera_id_start"),
        col("next_camera").alias("camera_id_end"),
        "distance_km",
        col("speed_limit").alias("start_limit"),
        col("next_limit").alias("speed_limit"),
        "window_seconds",
    )


class Road:
    """The camera layout as a lookup table for joins with large tables.

    The layout's size is checked once. Within the broadcast threshold it is materialized, so a
    streaming job does not recompute it for every micro-batch, and lookups broadcast it. Above the
    threshold it stays a lazy DataFrame and Spark chooses the join strategy.
    """

    def __init__(
        self, layout: DataFrame, max_broadcast_cameras: int = MAX_BROADCAST_ROWS
    ):
        materialized = pinned_if_small(layout, max_broadcast_cameras)
        self.fits_broadcast = materialized is not None
        self.cameras = materialized if self.fits_broadcast else layout

    @classmethod
    def from_tables(
        cls, cameras: DataFrame, overrides: DataFrame | None = None
    ) -> "Road":
        """Create a road from a camera table and optional operator overrides."""
        return cls(build_road_layout(cameras, overrides))

    @cached_property
    def segments(self) -> DataFrame:
        """The road segments, one row per pair of consecutive cameras."""
        return build_segments(self.cameras)

    def broadcast(self, df: DataFrame) -> DataFrame:
        """Mark a table with one or two rows per camera for broadcast, if the layout is small enough."""
        return F.broadcast(df) if self.fits_broadcast else df

    def attach(
        self, df: DataFrame, *columns: str, on: str = "camera_id", how: str = "inner"
    ) -> DataFrame:
        """Join layout columns onto ``df``, using its camera ID column ``on`` as the join key."""
        lookup = self.cameras.select(col("camera_id").alias(on), *columns)
        return df.join(self.broadcast(lookup), on, how)
