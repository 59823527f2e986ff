"""Master data tables for cameras and vehicles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    desc,
    forall,
    isnotnull,
    lit,
    when,
)

from roadpace.functions.cells import finite_or_null
from roadpace.operators.ordered import first_per_group
from roadpace.operators.registry import merge_vehicles
from roadpace.schemas import CAMERA, LONG, STRING, VEHICLE, struct
from roadpace.sources.location import Location, Place
from roadpace.sources.tables import Table, cached, create_empty_df

_CHANGE_SCHEMA = struct(VEHICLE, outcome=STRING)
_MAX_ERRORS_SHOWN = 10


class InvalidCameraFile(ValueError):
    """Raised when the camera data has duplicate IDs or missing or invalid values."""


class MasterTables:
    """The camera and vehicle tables, stored under one directory.

    Each upsert appends a partition of inserted and updated vehicles to ``vehicle_changes``
    without rewriting existing data. Changes are merged with ``vehicles`` on read, and ``compact``
    applies them to the base table.
    """

    def __init__(self, spark: SparkSession, place: Place):
        root = Location.of(place)
        self.spark = spark
        self.camera_table = Table(spark, root / "cameras", CAMERA)
        self.vehicle_table = Table(spark, root / "vehicles", VEHICLE)
        self.changes = Table(
            spark,
            root / "vehicle_changes",
            struct(_CHANGE_SCHEMA, upsert=LONG),
            "upsert",
        )

    def cameras(self) -> DataFrame:
        """Return one row per camera."""
        return self.camera_table.read()

    def vehicles(self) -> DataFrame:
        """Return the latest vehicle record for each plate."""
        return self.vehicle_outcomes().drop("outcome")

    def vehicle_outcomes(self) -> DataFrame:
        """Return the latest record for each plate, with its ``outcome`` in the last upsert."""
        changes_df = self.changes.read()
        outcome = when(col("upsert") == self._last_upsert(), col("outcome"))
        latest_df = first_per_group(changes_df, ["car_plate"], [desc("upsert")])
        return (
            self.vehicle_table.read()
            .join(changes_df, "car_plate", "left_anti")
            .unionByName(
                latest_df.withColumn("outcome", outcome), allowMissingColumns=True
            )
            .drop("upsert")
            .fillna({"outcome": "unchanged"})
        )

    def replace_cameras(self, cameras_df: DataFrame) -> None:
        """Overwrite the camera table after checking for duplicate IDs and invalid values."""
        numeric_cols = [finite_or_null(col(name)) for name in CAMERA.names]
        is_valid = forall(array(*numeric_cols), isnotnull) & (col("speed_limit") > 0)
        errors = (
            cameras_df.groupBy("camera_id")
            .agg(
                when(count("*") > 1, "is repeated")
                .when(~bool_and(is_valid), "lacks a number or a positive limit")
                .alias("fault")
            )
            .dropna(subset="fault")
            .take(_MAX_ERRORS_SHOWN)
        )
        if errors:
            raise InvalidCameraFile(
                "; ".join(f"camera {id_} {error}" for id_, error in errors)
            )
        self.camera_table.replace(cameras_df)

    def replace_vehicles(self, vehicles_df: DataFrame) -> None:
        """Overwrite the vehicle table and clear its change log. Expects one row per plate."""
        self.vehicle_table.replace(vehicles_df)
        if self.changes.partitions():
            self.changes.replace(create_empty_df(self.spark, self.changes.schema))

    def upsert_vehicles(self, updates_df: DataFrame) -> None:
        """Upsert vehicles, writing only new or changed rows. Expects one row per plate."""
        with cached(updates_df):
            existing_df = self.vehicles().join(updates_df, "car_plate", "left_semi")
            self._add_changes(
                merge_vehicles(existing_df, updates_df).filter(
                    col("outcome") != "unchanged"
                )
            )

    def compact(self) -> None:
        """Compact the change log into the vehicle table to speed up reads.

        A full snapshot is appended to the change log first, so no failure can lose data.
        """
        snapshot = self._add_changes(
            self.vehicles().withColumn("outcome", lit("unchanged"))
        )
        self.replace_vehicles(snapshot.read())

    def _add_changes(self, changes_df: DataFrame) -> Table:
        """Write the next change partition, even if empty, as its directory marks the upsert."""
        partition_location = self.changes.location / f"upsert={self._last_upsert() + 1}"
        table = Table(self.spark, partition_location, _CHANGE_SCHEMA)
        table.append(changes_df)
        return table

    def _last_upsert(self) -> int:
        return max(map(int, self.changes.partitions()), default=0)
