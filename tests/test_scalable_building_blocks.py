"""Tests that operators that partition large groups match naive single-machine implementations."""

from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadpace.functions.clock import floor_div
from roadpace.operators import ordered
from roadpace.operators.components import connected_components
from roadpace.operators.convoys import find_convoy_pairs
from roadpace.operators.percentiles import (
    compute_exact_percentiles,
    compute_running_percentiles,
)
from roadpace.operators.plates import find_misread_plate_candidates
from roadpace.schemas import DOUBLE, LONG, SIGHTING_SCHEMA, STRING, struct
from tests.builders import at, frame
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "p33": 0.33,
    "median": 0.5,
    "p95": 0.95,
    "highest": 1.0,
}
SEQUENCE_SCHEMA = struct(key=STRING, position=LONG, value=LONG)


@pytest.fixture(scope="module")
def sequence():
    rng = Random(1)
    positions = sorted(rng.sample(range(-300, 300), 200))
    return [(rng.choice("aaab"), position, rng.randrange(50)) for position in positions]


def test_running_aggregates_span_block_boundaries(spark, sequence):
    result_df = ordered.with_running_aggregates(
        frame(spark, SEQUENCE_SCHEMA, sequence),
        ["key"],
        ["position"],
        floor_div(col("position"), 7),
        total=ordered.sum_before("value"),
        highest=ordered.max_before("value"),
        following=ordered.min_after("position"),
    )
    expected = []
    for key, position, value in sequence:
        preceding_values = [
            row[2] for row in sequence if row[0] == key and row[1] < position
        ]
        following_positions = [
            row[1] for row in sequence if row[0] == key and row[1] > position
        ]
        aggregates = (
            sum(preceding_values),
            max(preceding_values, default=None),
            min(following_positions, default=None),
        )
        expected.append((key, position, value, *aggregates))
    assert_same_rows(result_df, expected)


def test_lookback_includes_all_rows_in_range(spark, sequence):
    def build_rolling_sum(window):
        return {"total": F.sum("value").over(window.rangeBetween(-9, 0))}

    df = frame(spark, SEQUENCE_SCHEMA, sequence)
    result_df = ordered.with_lookback(
        df, ["key"], col("position"), 9, build_rolling_sum
    )
    expected = []
    for key, position, value in sequence:
        window_values = [
            row[2] for row in sequence if row[0] == key and 0 <= position - row[1] <= 9
        ]
        expected.append((key, position, value, sum(window_values)))
    assert_same_rows(result_df, expected)


def test_top_n_applies_partial_limit_before_shuffle(spark, sequence):
    top_n_df = ordered.top_n_per_group(
        frame(spark, SEQUENCE_SCHEMA, sequence), ["key"], ["value"], 3
    )
    assert "row_number(), 3, Partial" in get_physical_plan(top_n_df)


def generate_edge_case_values(count):
    rng = Random(2)
    return [
        (
            rng.randrange(12),
            rng.choice([0.0, 5.0, rng.uniform(100, 100.01), rng.gauss(0, 1e6)]),
        )
        for _ in range(count)
    ]


def test_exact_percentiles_match_numpy(spark):
    rows = [*generate_edge_case_values(900), (12, 1.5), (12, None)]
    result_df = compute_exact_percentiles(
        frame(spark, struct(key=LONG, x=DOUBLE), rows), ["key"], "x", QUANTILE_LEVELS
    )
    values_by_key = {
        key: [x for row_key, x in rows if row_key == key and x is not None]
        for key in range(13)
    }
    assert_same_rows(
        result_df,
        [
            (key, len(values), *np.quantile(values, list(QUANTILE_LEVELS.values())))
            for key, values in values_by_key.items()
        ],
    )


@pytest.mark.parametrize(
    "rows", [generate_edge_case_values(900), [(1, 7.0), (4, 7.0)]], ids=["many", "one"]
)
def test_running_percentiles_match_numpy(spark, rows):
    result_df = compute_running_percentiles(
        frame(spark, struct(day=LONG, x=DOUBLE), rows), "day", "x", QUANTILE_LEVELS
    )
    cumulative_values = {
        day: [x for row_day, x in rows if row_day <= day] for day, _ in rows
    }
    assert_same_rows(
        result_df,
        [
            (day, len(values), *np.quantile(values, list(QUANTILE_LEVELS.values())))
            for day, values in cumulative_values.items()
        ],
    )


def test_connected_components_handle_long_chain_star_and_self_loop(spark):
    chain_edges = [(node, node + 1) for node in range(500)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    edges_df = frame(
        spark,
        struct(node=LONG, neighbour=LONG),
        [*chain_edges, *star_edges, *star_edges, (2000, 2000)],
    )
    nodes_by_component = {}
    for node, component in collect_rows(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(501)),
        list(range(1000, 1300)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("crowd_size", [1, 8, 10_000])
def test_convoy_pairs_are_independent_of_crowd_size_threshold(spark, crowd_size):
    rng = Random(3)
    times = [at("08:00:00") + timedelta(seconds=second) for second in range(60)]
    sightings = {
        (f"P{rng.randrange(25)}", rng.randrange(4), rng.choice(times))
        for _ in range(220)
    }
    sightings |= {(f"P{plate}", 9, times[0]) for plate in range(40)}
    encounters_by_pair = {}
    for (plate, camera, time), (other_plate, other_camera, other_time) in combinations(
        sorted(sightings), 2
    ):
        if (
            plate != other_plate
            and camera == other_camera
            and abs(time - other_time).seconds <= 2
        ):
            encounters_by_pair.setdefault((plate, other_plate), []).append(
                (camera, min(time, other_time))
            )
    expected = []
    for pair, encounters in encounters_by_pair.items():
        cameras, timestamps = zip(*encounters)
        if len(set(cameras)) >= 3:
            expected.append(
                (
                    *pair,
                    len(set(cameras)),
                    len(timestamps),
                    min(timestamps),
                    max(timestamps),
                )
            )
    assert expected
    assert_same_rows(
        find_convoy_pairs(
            frame(spark, SIGHTING_SCHEMA, sightings), crowd_size=crowd_size
        ),
        expected,
    )


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_misread_plate_candidates_match_brute_force(spark):
    rng = Random(4)
    plates = sorted(
        {"".join(rng.choices("AB😀 ", k=rng.randint(1, 4))) for _ in range(200)}
    )
    registered_plates = [*plates[::2], "X" * 20_000]
    observed_plates = [*plates[1::2], "X" * 9_000 + "Y" + "X" * 10_999, "X" * 19_999]
    result_df = find_misread_plate_candidates(
        frame(
            spark,
            SIGHTING_SCHEMA,
            [
                (plate, 1, at("08:00:00"))
                for plate in observed_plates + registered_plates
            ],
        ),
        frame(
            spark, struct(car_plate=STRING), [(plate,) for plate in registered_plates]
        ),
    )
    pairs = [
        (observed, candidate)
        for observed in observed_plates
        for candidate in registered_plates
        if is_one_edit_apart(observed, candidate)
    ]
    candidate_counts = Counter(observed for observed, _ in pairs)
    assert_same_rows(
        result_df,
        [
            (observed, candidate, 1, candidate_counts[observed])
            for observed, candidate in pairs
        ],
    )
