"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadpace import schemas
from roadpace.operators.envelopes import decode_events
from roadpace.operators.records import flatten_records
from roadpace.operators.registry import (
    latest_registration,
    union_exports,
    cast_registrations,
)
from roadpace.operators.road import Road
from roadpace.operators.telemetry import union_deployment_logs, cast_progress_logs
from roadpace.operators.validation import cast_camera_events, valid_detections

DEPLOYMENTS = ("cloud", "local")

TABLES: dict[str, StructType] = {
    "cameras": schemas.CAMERA,
    "camera_overrides": schemas.CAMERA_OVERRIDE,
    "camera_events": schemas.CAMERA_EVENT,
    "feed_messages": schemas.FEED_MESSAGE,
    "vehicle_registrations": schemas.REGISTRATION_LINE,
    "registration_updates": schemas.REGISTRATION_LINE,
    "violation_records": schemas.VIOLATION_RECORD_SCHEMA,
    **{f"{name}_latency": schemas.LATENCY_SCHEMA for name in DEPLOYMENTS},
    **{f"{name}_metrics": schemas.PROGRESS_SCHEMA for name in DEPLOYMENTS},
}


class Inputs:
    """Reader for a data directory's tables and the typed views shared across queries."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw table using its declared schema."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    @cached_property
    def road(self) -> Road:
        """The road with the cameras' base speed limits."""
        return Road.from_tables(self.table("cameras"))

    @cached_property
    def enforced_road(self) -> Road:
        """The road with operator overrides applied."""
        return Road.from_tables(self.table("cameras"), self.table("camera_overrides"))

    def detections(self) -> DataFrame:
        """Return typed, unvalidated detections from the camera files."""
        return cast_camera_events(self.table("camera_events"))

    def valid_detections(self) -> DataFrame:
        """Return valid detections from the camera files."""
        return valid_detections(self.detections(), self.road)

    def feed_events(self) -> DataFrame:
        """Return typed, unvalidated events from the feed."""
        return decode_events(self.table("feed_messages"))

    def registrations(self) -> DataFrame:
        """Return typed rows from the initial registry export."""
        return cast_registrations(self.table("vehicle_registrations"))

    def registry_exports(self) -> DataFrame:
        """Return the union of typed rows from both registry exports."""
        updates = cast_registrations(self.table("registration_updates"))
        return union_exports(self.registrations(), updates)

    def vehicles(self) -> DataFrame:
        """Return the latest registration for each plate in the initial registry export."""
        return latest_registration(self.registrations())

    def records(self) -> DataFrame:
        """Return the stored violation records, keyed by plate and date."""
        return self.table("violation_records")

    def violations(self) -> DataFrame:
        """Return the stored records flattened to one row per violation."""
        return flatten_records(self.records())

    def logs(self, log_type: str) -> dict[str, DataFrame]:
        """Return the ``latency`` or ``metrics`` logs, keyed by deployment."""
        return {name: self.table(f"{name}_{log_type}") for name in DEPLOYMENTS}

    def latency(self) -> DataFrame:
        """Return the union of latency logs from all deployments."""
        return union_deployment_logs(self.logs("latency"))

    def progress(self) -> DataFrame:
        """Return the union of typed progress logs from all deployments."""
        return cast_progress_logs(union_deployment_logs(self.logs("metrics")))
