"""Synthetic edge-case tables for the tests. Many values are deliberately malformed.

Plates, timestamps and speeds are sampled from short lists, so ties, duplicates and values exactly
on a threshold are common.
"""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from roadpace.schemas import AVERAGE
from tests.builders import to_violation_records, instant, write_tables

# Daylight saving time starts in North America the next morning.
START = datetime(2024, 3, 9, 21)

# In driving order. Cameras 4 and 30 share a location, and camera 6 has no events.
CAMERAS = [
    (2, 0.0, 179.982, 1.0, 110.0),
    (1, 0.0, 179.991, 2.0, 110.0),
    (27, 0.0, 180.0, 3.0, 90.0),
    (4, 0.0, -179.991, 4.0, 60.0),
    (30, 0.0, -179.991, 4.0, 60.0),
    (-5, 0.02, -179.95, 9.0, 120.0),
    (6, 0.03, -179.95, 10.0, 120.0),
]
OVERRIDES = [
    (1, " 1e2 ", "30.5"),
    (27, "130", "1e300"),
    (4, "-5", "0"),
    (30, "NaN", "20"),
    (2, "", None),
    (99, "50", "50"),
]
ROUTE = [camera[0] for camera in CAMERAS[:-1]]

LONG_PLATE = "L" * 700 + "é" * 700
PLATES = [
    "AB1",
    "AB2",
    "BA1",
    "ab1",
    "AB1 ",
    "A",
    "007",
    "Ö😀1",
    "Öｚ1",
    "\t",
    LONG_PLATE,
    "NOREAD",
]
REGISTERED_PLATES = [
    "AB1",
    "AB",
    "AAB1",
    "B",
    "007",
    "7",
    "Ö😁1",
    "Öｚ1",
    "L" + LONG_PLATE,
    " ",
    "",
    None,
]
OWNERS = ["Ann Vale", "ann vale", "Zoë 😀", "Zoë ｚ", "", None]
ADDRESSES = ['1 "Old" Way,\nTown', "2 Back\\Slash\r\nRd ", "#3 Hash St", "", None]
DATES = ["2020-01-01", "2020-01-01T02:00:00+02:00", "2024-03-10 00:00:00", "2024-03-11"]
DATES += ["n/a", None]
SPEEDS = ["110", "110.1", " 130 ", "1.5e2", "90", "55", "29.5", "20", "0", "+61", "999"]
BAD_SPEEDS = [
    "-1",
    "NaN",
    "Infinity",
    "98 km/h",
    "98d",
    "1e999",
    "1e-300",
    "-0",
    "",
    None,
]
BAD_TIMES = [
    "2024-02-30T10:00:00",
    "2024",
    "10/03/2024 10:00",
    "2024-03-10T25:00:00",
    "",
    None,
]
GAP_SECONDS = [
    0,
    0.4,
    2,
    20,
    30,
    30.5,
    32.999999,
    33,
    33.000001,
    41,
    61,
    300,
    600,
    1800,
    1800.000001,
]


def _format_timestamp_randomly(timestamp: datetime, rng: Random) -> str:
    return rng.choice(
        [
            timestamp.isoformat(),
            timestamp.isoformat(),
            f" {timestamp.isoformat(' ')} ",
            f"{timestamp.isoformat(timespec='microseconds')}999Z",
            f"{(timestamp - timedelta(hours=3, minutes=30)).isoformat()}-03:30",
        ]
    )


def _generate_detections(rng: Random, num_trips: int, days: int) -> list[tuple]:
    """Generate (event id, camera id, plate, raw timestamp, raw speed, actual event time) rows."""
    rows = []
    for _ in range(num_trips):
        event_time = START + timedelta(
            days=rng.randrange(days), minutes=10 * rng.randrange(36)
        )
        event_time += timedelta(seconds=rng.choice([0, 0, 2, -20]))
        trip_plates = rng.sample(PLATES, rng.choice([1, 1, 1, 2]))
        for camera_id in ROUTE[rng.randrange(3) :]:
            for plate in trip_plates:
                row = (
                    rng.choice(
                        [None, "", f"e{rng.randrange(40)}"] + [f"u{len(rows)}"] * 7
                    ),
                    camera_id if rng.random() < 0.97 else 99,
                    plate if rng.random() < 0.95 else rng.choice([None, "", "  "]),
                    (
                        _format_timestamp_randomly(event_time, rng)
                        if rng.random() < 0.95
                        else rng.choice(BAD_TIMES)
                    ),
                    rng.choice(SPEEDS if rng.random() < 0.85 else BAD_SPEEDS),
                    event_time,
                )
                rows += [row] * rng.choice([0, 1, 1, 1, 1, 1, 2])
            event_time += timedelta(seconds=rng.choice(GAP_SECONDS))
    return rows


def _generate_camera_events(rng: Random) -> list[tuple]:
    batch_ids = ["1", "01", " 2 ", "3", "9" * 18, "9" * 19, "-4", "1.0", "", None]
    rows = _generate_detections(rng, 160, days=4) + _generate_detections(
        rng, 120, days=1
    )
    return [(row[0], rng.choice(batch_ids), *row[1:5]) for row in rows]


def _generate_feed_messages(rng: Random) -> list[tuple]:
    batches: dict[tuple, list] = {}
    for (
        event_id,
        camera_id,
        plate,
        raw_timestamp,
        speed,
        event_time,
    ) in _generate_detections(rng, 150, days=2):
        batch_id = (event_time - START) // timedelta(minutes=6)
        sent_time = rng.choice(
            [
                None,
                "soon",
                _format_timestamp_randomly(event_time + timedelta(minutes=7), rng),
            ]
        )
        batches.setdefault((camera_id, batch_id), []).append(
            {
                "event_id": event_id,
                "car_plate": plate,
                "timestamp": raw_timestamp,
                "speed_reading": speed,
                "producer_sent_time": sent_time,
            }
        )

    messages = []
    for (camera_id, batch_id), events in batches.items():
        envelope = {
            "batch_id": batch_id,
            "camera_id": camera_id,
            "producer_id": "P",
            "events": events,
        }
        if rng.random() < 0.08:
            envelope[rng.choice(["batch_id", "camera_id", "extra"])] = rng.choice(
                ["1", 1.5, 2**63]
            )
        if rng.random() < 0.05:
            events.append(
                rng.choice([None, 7, {}, {"car_plate": 7, "speed_reading": -3}])
            )
        due_at = START + timedelta(
            minutes=6 * (batch_id + 1), hours=5 * (camera_id == 27)
        )
        for delay in rng.choice([[0]] * 12 + [[], [0, 0], [0, 3], [2], [20]]):
            messages.append(
                (
                    f"topic-{camera_id}",
                    due_at + timedelta(hours=delay),
                    json.dumps(envelope),
                )
            )

    invalid_payloads = [
        None,
        "",
        " \t\r\n",
        "null",
        "[]",
        '[{"events": [{}]}]',
        '{"batch_id": 500, "eve',
    ]
    invalid_payloads += [
        '{"batch_id": 900}',
        '{"events": []}',
        '{"events": {}}',
        '{"Events": [{}]}',
    ]
    invalid_payloads += [
        '{"batch_id": 700, "events": [{}]} and more',
        "{'events': [{}]}",
    ]
    messages += [
        ("topic-1", START + timedelta(hours=1), payload) for payload in invalid_payloads
    ]
    rng.shuffle(messages)
    return [(index - 20, *message) for index, message in enumerate(messages)]


def _generate_registrations(rng: Random, plates: list) -> list[tuple]:
    rows = [
        (rng.choice(plates), rng.choice(OWNERS), rng.choice(ADDRESSES))
        for _ in range(40)
    ]
    resale_chain = [
        (f"R{i + offset}", f"Dealer {i}", "Lot") for i in range(20) for offset in (0, 1)
    ]
    rows += rng.sample(resale_chain, 35)
    row_ids = rng.sample(range(-100_000, 300_000), len(rows))
    return [
        (
            row_id,
            *row,
            rng.choice(["Van", "van", "unknown", "", None]),
            rng.choice(DATES),
        )
        for row_id, row in zip(row_ids, rows)
    ]


def _generate_violation_records(rng: Random) -> list[tuple]:
    violations = []
    for _ in range(120):
        plate, camera_id = rng.choice(PLATES), rng.choice([*ROUTE, 99])
        start = START + timedelta(days=rng.choice([0, 0, 0, 1, 2, 6, 7, 9]))
        start += timedelta(
            minutes=10 * rng.randrange(12, 20), microseconds=rng.choice([-1, 0, 1])
        )
        for _ in range(rng.choice([1, 1, 4])):
            violations.append(
                instant(plate, camera_id, start, rng.choice([100, 115, 125.5, 900]))
            )
        start -= timedelta(minutes=1)
        for _ in range(rng.randrange(7)):
            next_camera_id = rng.choice(
                [other_id for other_id in ROUTE[:3] if other_id != camera_id]
            )
            end = start + timedelta(seconds=rng.choice([30, 60]))
            speed = rng.choice([100.0, 120.0, 140.0])
            violations.append(
                (
                    plate,
                    start.date(),
                    AVERAGE,
                    camera_id,
                    next_camera_id,
                    start,
                    end,
                    speed,
                )
            )
            if rng.random() < 0.8:
                camera_id, start = next_camera_id, end
    return to_violation_records(violations)


def _latency(rng: Random, num_rows: int) -> list[tuple]:
    return [
        (
            rng.choice([None, f"e{rng.randrange(60)}"]),
            rng.choice([None, START + timedelta(minutes=30 * rng.randrange(8))]),
            rng.choice([None, -40, -1, 0, 2, 2, 3, 3, 3, 4, 4, 7, 8, 10**12]),
        )
        for _ in range(num_rows)
    ]


def _metrics(rng: Random) -> list[tuple]:
    edge_case_rates = [None, math.nan, math.inf, -math.inf, 0.0]
    return [
        (
            rng.choice(["q", "Q"]),
            rng.randrange(6) + i % 9,
            (
                _format_timestamp_randomly(START + timedelta(minutes=7 * (i // 2)), rng)
                if i % 17
                else "never"
            ),
            rng.choice([-1, 0, 10, 20, 500]),
            rng.choice(edge_case_rates + [12.5, 40.0, 97.0] * 8),
            rng.choice(edge_case_rates + [2.5, 12.5] * 12),
        )
        for i in range(200)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all edge-case tables to ``data_dir`` and return its path."""
    rng = Random(seed)
    return write_tables(
        data_dir,
        cameras=rng.sample(CAMERAS, len(CAMERAS)),
        camera_overrides=OVERRIDES,
        camera_events=_generate_camera_events(rng),
        feed_messages=_generate_feed_messages(rng),
        vehicle_registrations=_generate_registrations(rng, REGISTERED_PLATES),
        registration_updates=_generate_registrations(
            rng, REGISTERED_PLATES + PLATES[:4]
        ),
        violation_records=_generate_violation_records(rng),
        cloud_latency=_latency(rng, 150),
        local_latency=_latency(rng, 12),
        cloud_metrics=_metrics(rng),
        local_metrics=_metrics(rng),
    )
