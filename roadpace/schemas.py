"""Explicit schemas and domain constants. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Violation types.
INSTANTANEOUS = "INSTANTANEOUS"
AVERAGE = "AVERAGE"

# Sentinel value a camera emits for an unreadable plate.
UNREAD_PLATE = "NOREAD"

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


CAMERA = struct(
    camera_id=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    position_km=DOUBLE,
    speed_limit=DOUBLE,
)
CAMERA_OVERRIDE = struct(camera_id=LONG, speed_limit=STRING, window_seconds=STRING)

_VEHICLE_STRING_FIELDS = struct(
    car_plate=STRING, owner_name=STRING, owner_addr=STRING, vehicle_type=STRING
)
REGISTRATION_LINE = struct(
    struct(line_no=LONG), _VEHICLE_STRING_FIELDS, registration_date=STRING
)
VEHICLE = struct(_VEHICLE_STRING_FIELDS, registration_date=TIMESTAMP)

CAMERA_FILE = struct(
    event_id=STRING,
    batch_id=STRING,
    car_plate=STRING,
    timestamp=STRING,
    speed_reading=STRING,
)
CAMERA_EVENT = struct(
    event_id=STRING,
    batch_id=STRING,
    camera_id=LONG,
    car_plate=STRING,
    event_time=STRING,
    speed_reading=STRING,
)

FEED_MESSAGE = struct(
    message_id=LONG, topic=STRING, received_at=TIMESTAMP, payload=STRING
)
ENVELOPE_HEADER = struct(batch_id=LONG, camera_id=LONG, producer_id=STRING)
ENVELOPE_EVENT = struct(
    event_id=STRING,
    car_plate=STRING,
    timestamp=STRING,
    speed_reading=STRING,
    producer_sent_time=STRING,
)
ENVELOPE_SCHEMA = struct(ENVELOPE_HEADER, events=ArrayType(ENVELOPE_EVENT))

DETECTION_SCHEMA = struct(
    ENVELOPE_HEADER,
    event_id=STRING,
    car_plate=STRING,
    event_time=TIMESTAMP,
    producer_sent_time=TIMESTAMP,
    speed_reading=DOUBLE,
)
REJECT_SCHEMA = struct(DETECTION_SCHEMA, invalid_reason=STRING)

# A sighting is a (plate, camera, time) observation; a reading adds the measured speed.
SIGHTING_SCHEMA = struct(car_plate=STRING, camera_id=LONG, event_time=TIMESTAMP)
READING_SCHEMA = struct(SIGHTING_SCHEMA, speed_reading=DOUBLE)

PASSAGE_SCHEMA = struct(
    event_id_start=STRING,
    event_id_end=STRING,
    car_plate=STRING,
    camera_id_start=LONG,
    camera_id_end=LONG,
    timestamp_start=TIMESTAMP,
    timestamp_end=TIMESTAMP,
    speed_start=DOUBLE,
    speed_end=DOUBLE,
)
JOURNEY_SCHEMA = struct(
    car_plate=STRING,
    journey_start=TIMESTAMP,
    journey_end=TIMESTAMP,
    entry_camera=LONG,
    exit_camera=LONG,
    sighting_count=LONG,
)

RECORD_KEY_SCHEMA = struct(car_plate=STRING, violation_date=DATE)
RECORD_ENTRY_SCHEMA = struct(
    violation_type=STRING,
    camera_id_start=LONG,
    camera_id_end=LONG,
    timestamp_start=TIMESTAMP,
    timestamp_end=TIMESTAMP,
    speed_reading=DOUBLE,
)
VIOLATION_SCHEMA = struct(RECORD_KEY_SCHEMA, RECORD_ENTRY_SCHEMA)
VIOLATION_RECORD_SCHEMA = struct(
    RECORD_KEY_SCHEMA, violations=ArrayType(RECORD_ENTRY_SCHEMA)
)
INTERVAL_STATS_SCHEMA = struct(
    bucket_end=TIMESTAMP,
    violation_count=LONG,
    avg_speed=DOUBLE,
    min_speed=DOUBLE,
    max_speed=DOUBLE,
)

LATENCY_SCHEMA = struct(event_id=STRING, event_time=TIMESTAMP, latency_seconds=LONG)
PROGRESS_SCHEMA = struct(
    query_name=STRING,
    batch_id=LONG,
    progress_time=STRING,
    num_input_rows=LONG,
    input_rows_per_second=DOUBLE,
    processed_rows_per_second=DOUBLE,
)
