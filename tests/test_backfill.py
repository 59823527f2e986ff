"""Enforcement over a complete feed. All events, the broken ones too, are made up for the tests."""

import pytest

from roadpace.jobs import enforcement
from roadpace.operators.envelopes import decode_events
from roadpace.operators.validation import INVALID_REASONS
from roadpace.schemas import DETECTION_SCHEMA, STRING, struct
from roadpace.sources.quarantine import Quarantine
from tests.builders import at, average, make_envelope, frame, instant
from tests.comparison import assert_same_rows

START, END = at("08:00:00"), at("08:00:30")
VALID_PAYLOADS = [make_envelope(1, ("P", START, 120)), make_envelope(2, ("P", END, 50))]
VIOLATIONS = [instant("P", 1, START, 120), average("P", 1, START, 30)]
INVALID_PAYLOADS = [
    make_envelope(1, (None, START, 120)),
    '{"camera_id": 1, "events": [{"car_plate": "Q"}]}',
    make_envelope(None, ("Q", START, 120)),
    make_envelope(2, ("Q", END, -1)),
]


def feed(spark, payloads):
    return frame(spark, struct(payload=STRING), [(payload,) for payload in payloads])


def rows_scanned(rows):
    rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_each_decoded_event_is_scanned_once(spark, road, tmp_path, monkeypatch):
    original_split = enforcement.split_valid_invalid
    scanned_row_counts = []

    def split_spy(detections, road):
        split_dfs = original_split(detections, road)
        scanned_row_counts.extend(map(rows_scanned, split_dfs))
        return split_dfs

    # Disable AQE because an adaptive plan does not expose its scan nodes.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(enforcement, "split_valid_invalid", split_spy)
    enforcement.backfill_from_feed(
        feed(session, VALID_PAYLOADS + INVALID_PAYLOADS), road, str(tmp_path)
    )
    assert scanned_row_counts == [len(VALID_PAYLOADS), len(INVALID_PAYLOADS)]


@pytest.mark.parametrize(
    ("payloads", "violations", "reasons"),
    [
        (
            [*VALID_PAYLOADS, *INVALID_PAYLOADS, None, "{"] * 2,
            VIOLATIONS,
            INVALID_REASONS,
        ),
        (VALID_PAYLOADS, VIOLATIONS, []),
        (INVALID_PAYLOADS, [], INVALID_REASONS),
        ([], [], []),
    ],
)
def test_feed_backfill_matches_decoded_event_backfill(
    spark, road, tmp_path, payloads, violations, reasons
):
    messages_df = feed(spark, payloads)
    store = enforcement.backfill_from_feed(messages_df, road, f"{tmp_path}/feed")
    assert_same_rows(store.entries(), violations)

    events_df = decode_events(messages_df).select(*DETECTION_SCHEMA.names)
    enforcement.backfill(events_df, road, f"{tmp_path}/events")
    quarantined_df = Quarantine(spark, f"{tmp_path}/feed/quarantine").read()
    assert_same_rows(
        quarantined_df, Quarantine(spark, f"{tmp_path}/events/quarantine").read()
    )
    assert_same_rows(
        quarantined_df.select("invalid_reason"), [(reason,) for reason in reasons]
    )
