"""Packing and decoding feed messages. The corrupt payloads are made up for the tests."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from roadpace.operators import envelopes
from roadpace.schemas import CAMERA_EVENT, STRING, struct
from tests.builders import at, frame
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows


def messages(spark, *payloads):
    return frame(spark, struct(payload=STRING), [(payload,) for payload in payloads])


def pack(spark, rows, **options):
    batched_df, _ = envelopes.split_by_batch_id(frame(spark, CAMERA_EVENT, rows))
    return envelopes.pack_envelopes(batched_df, **options).select("topic", "payload")


def test_unusable_messages_have_reject_reason_and_yield_no_events(spark):
    empty = [None, "", " \t\r\n"]
    malformed = [
        '{"events": [{"event_id": "a"}]',
        '{"events": [{"event_id": "a"}]}}',
        '{"events": [{"event_id": "a"}]} trailing',
        '{"events": [{}]}, {"events": [{}]}',
        '{"events": [{}]}]}',
        '{"events": [{}]}],"x":[1',
        '{"events": [{}]},{"producer_id":"guess"}],"x":[1',
        '{"events": [{}]}],"complete":true} junk',
        '{}],"envelopes":[{"events": [{}]}',
        '{"events": [{}',
        '{"events": [{"event_id": "a",}]}',
        '{"events": [{"event_id": tru}], "camera_id": 2}',
        '{"camera_id": "x", "events": [{}]',
        '{"batch_id": NaN, "events": [{}]}',
        "{'events': [{}]}",
        '[{"events": [{}]}]',
        "null",
        "17",
    ]
    no_events = [
        "{}",
        '{"events": null}',
        '{"events": []}',
        '{"events": "x"}',
        '{"Events": [{}]}',
    ]
    feed_df = messages(spark, *empty, *malformed, *no_events)
    assert dict(collect_rows(envelopes.unusable_messages(feed_df))) == {
        **dict.fromkeys(empty, "empty_payload"),
        **dict.fromkeys(malformed, "malformed_json"),
        **dict.fromkeys(no_events, "no_events"),
    }
    assert envelopes.decode_events(feed_df).isEmpty()


def test_type_mismatch_does_not_affect_other_fields(spark):
    feed_df = messages(
        spark,
        '{"batch_id": "3", "camera_id": 1, "events": [{"event_id": "a", "speed_reading": 98.5}]}',
        '{"batch_id": 4, "camera_id": 1.0, "events": [null, {"event_id": 7}], "firmware": {}}',
        '{"events": [1, {"event_id": "c"}], "batch_id": 9223372036854775808, "camera_id": 2}',
    )
    columns = ["batch_id", "camera_id", "event_no", "event_id", "speed_reading"]
    assert_same_rows(
        envelopes.decode_events(feed_df).select(*columns),
        [
            (None, 1, 1, "a", 98.5),
            (4, None, 1, None, None),
            (4, None, 2, "7", None),
            (None, 2, 1, None, None),
            (None, 2, 2, "c", None),
        ],
    )
    assert envelopes.unusable_messages(feed_df).isEmpty()


def test_filters_do_not_duplicate_parsing_in_physical_plan(spark, sample_dir):
    events_df = envelopes.decode_events(
        spark.read.parquet(f"{sample_dir}/feed_messages.parquet")
    )
    filtered_df = events_df.filter("speed_reading > 0 AND event_time IS NOT NULL")
    for parser in ("from_json(", "RLIKE("):
        assert get_physical_plan(filtered_df).count(parser) == get_physical_plan(
            events_df
        ).count(parser)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.none() | st.text()] * 4), min_size=20, max_size=40))
def test_pack_and_decode_round_trip_arbitrary_text(spark, raw_events):
    rows = [
        (event[0], str(index % 3), 1, *event[1:])
        for index, event in enumerate(raw_events)
    ]
    events_df = envelopes.flatten_events(envelopes.decode_envelopes(pack(spark, rows)))
    assert_same_rows(
        events_df.select("event_id", "car_plate", "timestamp", "speed_reading"),
        [[text or "" for text in event] for event in raw_events],
    )


def test_producer_sent_time_is_utc(far_away_spark):
    sent_at = expr("TIMESTAMP '2024-01-01 08:00:00.25Z'")
    packed_df = pack(far_away_spark, [("a", "1", 28, "P", "", "")], sent_at=sent_at)
    metadata_df = envelopes.decode_events(packed_df).select(
        "topic", "producer_id", "producer_sent_time"
    )
    assert collect_rows(metadata_df) == [("camera-events-28", "28", at("08:00:00.25"))]


def test_large_batch_is_split_into_multiple_messages(spark):
    rows = [(f"e{index}", "1", 1, "P", "", "") for index in range(1000)]
    packed_df = pack(spark, rows, target_events=100)
    assert packed_df.count() == 10
    assert_same_rows(
        envelopes.decode_events(packed_df).select("event_id"), [row[:1] for row in rows]
    )
