"""Builders for small test tables. All plates, people and places are fictional."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpace.plans.inputs import TABLES
from roadpace.schemas import AVERAGE, FEED_MESSAGE, INSTANTANEOUS

# Three cameras on the equator. The segments' windows are 33 and 41 seconds.
THREE_CAMERAS = [
    (1, 0.0, 0.0, 1.0, 110.0),
    (2, 0.0, 0.009, 2.0, 110.0),
    (3, 0.0, 0.018, 3.0, 90.0),
]
SEGMENT_KM = 1.0007543398010284


def require_test_data_dir(name: str) -> str:
    """Return the path of a ``TEST_DATA_DIR`` subdirectory, or skip the test if it is missing."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(os.path.join(root, name)):
        pytest.skip(f"TEST_DATA_DIR does not name a folder that holds {name}")
    return os.path.join(root, name)


def at(time_of_day: str, day: int = 1) -> datetime:
    """Return a naive UTC timestamp in January 2024."""
    return datetime.fromisoformat(f"2024-01-{day:02}T{time_of_day}")


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from the rows, treating naive timestamps as UTC."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def instant(plate: str, camera_id: int, timestamp: datetime, speed: float) -> tuple:
    """Build an instantaneous violation row."""
    return (
        plate,
        timestamp.date(),
        INSTANTANEOUS,
        camera_id,
        camera_id,
        timestamp,
        timestamp,
        float(speed),
    )


def average(plate: str, camera_id: int, start: datetime, seconds: int) -> tuple:
    """Build an average-speed violation row for the segment starting at ``camera_id``."""
    end = start + timedelta(seconds=seconds)
    speed = SEGMENT_KM / (seconds / 3600)
    return (plate, start.date(), AVERAGE, camera_id, camera_id + 1, start, end, speed)


def to_violation_records(violations: Iterable[tuple]) -> list[tuple]:
    """Deduplicate violations and group them into one nested record per plate and date."""
    records: dict[tuple, list] = {}
    for violation in dict.fromkeys(violations):
        records.setdefault(violation[:2], []).append(violation[2:])
    return [(*key, entries) for key, entries in records.items()]


def make_envelope(camera_id: int, *events: tuple[str, datetime, float]) -> str:
    """Build a JSON payload with one event per (plate, timestamp, speed) tuple."""
    event_records = [
        {
            "event_id": f"{plate}-{camera_id}-{timestamp:%d%H%M%S}",
            "car_plate": plate,
            "timestamp": timestamp.isoformat(),
            "speed_reading": str(speed),
            "producer_sent_time": timestamp.isoformat(),
        }
        for plate, timestamp, speed in events
    ]
    return json.dumps(
        {
            "batch_id": 1,
            "camera_id": camera_id,
            "producer_id": "A",
            "events": event_records,
        }
    )


def messages(
    spark: SparkSession, received_at: datetime, *detections: tuple
) -> DataFrame:
    """Build one message per (plate, camera id, time of day[, speed]), on that camera's topic."""

    def make_message(
        message_id: int, plate: str, camera_id: int, time_of_day: str, speed: float = 50
    ) -> tuple:
        return (
            message_id,
            f"topic-{camera_id}",
            received_at,
            make_envelope(camera_id, (plate, at(time_of_day), speed)),
        )

    return frame(
        spark,
        FEED_MESSAGE,
        [make_message(i, *detection) for i, detection in enumerate(detections)],
    )
