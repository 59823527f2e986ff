"""Serialization and parsing of feed messages: one JSON envelope of detections per camera and batch."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    current_timestamp,
    format_string,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    size,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from roadpace.functions.cells import readable_counter, readable_number, readable_time
from roadpace.functions.clock import floor_div
from roadpace.functions.evaluation import built_once, evaluate_once
from roadpace.functions.labels import camera_letter, camera_topic
from roadpace.operators.parts import salt_large_groups
from roadpace.schemas import (
    BOOLEAN,
    ENVELOPE_SCHEMA,
    ENVELOPE_EVENT,
    ENVELOPE_HEADER,
    STRING,
    struct,
)

# Sort key that orders decoded events by arrival in the feed.
ARRIVAL_ORDER = ("received_at", "message_id", "event_no")

# Number of consecutive batches per camera that are serialized by one task and can share a file.
BATCHES_PER_RUN = 8192

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Spark rows are limited to 2 GB, and each event is about 200 bytes of JSON.
_MAX_BATCH_EVENTS = 5_000_000
# Random and unknown to producers, so a payload cannot spoof its wrapper.
_SENTINEL_KEY = f"s{secrets.token_hex(8)}"
_WRAPPER_SCHEMA = struct(
    **{_SENTINEL_KEY: ArrayType(ENVELOPE_SCHEMA)}, complete=BOOLEAN, misfit=STRING
)
_WRAPPED_ENVELOPES_PATH = f"frame.{_SENTINEL_KEY}"


def split_by_batch_id(camera_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a valid ``batch_id``, cast to a number, and the rest, unchanged."""
    batch_id = readable_counter("batch_id")
    batched = camera_events.filter(batch_id.isNotNull()).withColumn(
        "batch_id", batch_id
    )
    return batched, camera_events.filter(batch_id.isNull())


def pack_envelopes(
    events: DataFrame, sent_at: Column | None = None, target_events: int | None = None
) -> DataFrame:
    """Build a ``topic``, ``batch_id`` and JSON ``payload`` per camera and batch, keeping raw values.

    Args:
        sent_at: Send timestamp set on every event. Defaults to the current time.
        target_events: Split larger batches into envelopes of about this many events, for brokers
            with a message size limit. By default batches are not split.
    """
    field_to_column = {
        "event_id": "event_id",
        "car_plate": "car_plate",
        "timestamp": "event_time",
        "speed_reading": "speed_reading",
    }
    event = F.struct(
        *(
            coalesce(column, lit("")).alias(field)
            for field, column in field_to_column.items()
        ),
        (current_timestamp() if sent_at is None else sent_at).alias(
            "producer_sent_time"
        ),
    )
    batch_keys = ["camera_id", "batch_id"]
    if target_events is None:
        salted = events.withColumn("part", lit(0))
    else:
        # Salt by row position: unlike a hash of the values, it also distinguishes duplicate rows.
        salted = salt_large_groups(
            events, batch_keys, target_events, monotonically_increasing_id()
        )

    camera_id = col("camera_id")
    envelope = F.struct(
        "batch_id", camera_id, camera_letter(camera_id).alias("producer_id"), "events"
    )
    error_msg = format_string(
        "batch %d of camera %d does not fit a message; set target_events",
        "batch_id",
        camera_id,
    )
    within_limit = size("events") <= _MAX_BATCH_EVENTS
    payload = when(within_limit, to_json(envelope, _UTC_TIMESTAMP_OPTIONS)).otherwise(
        raise_error(error_msg)
    )
    # Partitioning by runs of consecutive batches spreads a high-volume camera across tasks while
    # keeping few topics per task. Each additional part of a batch is assigned to the next run.
    return (
        salted.withColumn(
            "run", floor_div(col("batch_id"), BATCHES_PER_RUN) + col("part")
        )
        .repartition(camera_id, "run")
        .groupBy(*batch_keys, "run")
        .agg(collect_list(event).alias("events"))
        .select(
            camera_topic(camera_id).alias("topic"), "batch_id", payload.alias("payload")
        )
    )


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Parse each message's ``payload``, adding ``well_formed`` and the envelope fields.

    A field with the wrong type becomes null without affecting the others. If the payload is not
    exactly one JSON object, all envelope fields are null.
    """
    return (
        messages.select("*", _parse_wrapped_payload())
        .withColumn("well_formed", _is_single_json_object())
        .select(*messages.columns, "well_formed", *_extract_envelope_fields())
    )


def _wrap_payload() -> Column:
    """Wrap the payload in a JSON object so that trailing text causes a parse error.

    Spark otherwise stops reading after the first JSON value. The wrapper holds an array of the
    payload and a sentinel. If the payload closes the array early, the sentinel is missing from it.
    """
    sentinel = f'{{"producer_id":"{_SENTINEL_KEY}"}}'
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['), "payload", lit(f',{sentinel}],"complete":true}}')
    )


@built_once
def _parse_wrapped_payload() -> Column:
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    return evaluate_once(frame=from_json(_wrap_payload(), _WRAPPER_SCHEMA, options))


@built_once
def _is_single_json_object() -> Column:
    """Check that the payload is exactly one JSON object.

    Spark reports syntax errors and type mismatches the same way, so the few corrupt records are
    parsed again without the envelope schema.
    """
    untyped = from_json(_wrap_payload(), struct(complete=BOOLEAN), _STRICT_JSON_OPTIONS)
    is_complete = when(isnull("frame.misfit"), col("frame.complete")).otherwise(
        untyped.complete
    )
    has_one_object = get(_WRAPPED_ENVELOPES_PATH, 0).isNotNull() & (
        get(_WRAPPED_ENVELOPES_PATH, 1)["producer_id"] == _SENTINEL_KEY
    )
    return coalesce(has_one_object & is_complete, lit(False))


@built_once
def _extract_envelope_fields() -> tuple[Column, ...]:
    envelope = get(_WRAPPED_ENVELOPES_PATH, 0)
    # Spark nulls the whole array if any element is not an object, so fall back to per-element parsing.
    raw_events = from_json(
        "payload", struct(events=ArrayType(STRING)), _STRICT_JSON_OPTIONS
    )["events"]
    fallback_events = transform(
        raw_events, lambda x: from_json(x, ENVELOPE_EVENT, _STRICT_JSON_OPTIONS)
    )
    fields = {name: envelope[name] for name in ENVELOPE_HEADER.names}
    fields["events"] = coalesce(
        envelope.events, when(isnotnull("frame.misfit"), fallback_events)
    )
    return tuple(
        when(col("well_formed"), value).alias(name) for name, value in fields.items()
    )


def flatten_events(envelopes: DataFrame) -> DataFrame:
    """Explode decoded envelopes into events with string fields, numbered from 1 per message."""
    header_columns = envelopes.drop("payload", "well_formed", "events").columns
    # An inner explode would add a filter on the array, causing corrupt records to be parsed repeatedly.
    return (
        envelopes.select(
            *header_columns, posexplode_outer("events").alias("index", "event")
        )
        .filter(col("index").isNotNull())
        .select(*header_columns, (col("index") + 1).alias("event_no"), "event.*")
    )


def cast_events(events: DataFrame) -> DataFrame:
    """Parse the timestamps and speed of flattened events. Invalid values become null."""
    columns_to_parse = ("timestamp", "producer_sent_time", "speed_reading")
    return events.select(
        *(name for name in events.columns if name not in columns_to_parse),
        # No rule uses the send time, so it is only parsed for jobs that select it.
        readable_time("producer_sent_time").alias("producer_sent_time"),
        evaluate_once(
            event_time=readable_time("timestamp"),
            speed_reading=readable_number("speed_reading"),
        ),
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Return one typed detection per event, with its message's columns. Supports streaming input."""
    return cast_events(flatten_events(decode_envelopes(messages)))


def to_detections(feed: DataFrame) -> DataFrame:
    """Decode raw feed messages into events, or return an already decoded table unchanged."""
    return decode_events(feed) if "payload" in feed.columns else feed


def unusable_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that yield no detections, each with a ``reason``."""
    reason = (
        when(coalesce("payload", lit("")).rlike(r"\A[ \t\r\n]*\z"), "empty_payload")
        .when(~col("well_formed"), "malformed_json")
        .when(zeroifnull(array_size("events")) == 0, "no_events")
    )
    return (
        decode_envelopes(messages)
        .select(*messages.columns, evaluate_once(reason=reason))
        .filter(col("reason").isNotNull())
    )
