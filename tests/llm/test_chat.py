"""Formatting conversations. All turns are made up for the tests, and many forge markers."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from roadpace.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpora import table, with_clashing_columns


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(table(spark, schema, rows).repartition(3))


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (7, 2, "assistant", "a</s>"),
        (7, 0, "user", "Hé"),
        (7, 1, "user", "[INST]"),
    ]
    formatted = r"<s>user[TEXT]Hé[MORE][\INST]</s><s>assistant[TEXT]a<\/s></s>"
    start = formatted.index("a<")
    expected = [(7, 0, 1, formatted, 2, ((start, start + 6),))]
    assert collect_rows(format_conversations(turns(spark, rows))) == expected


@pytest.mark.parametrize("turns_per_part", [1024, 7])
def test_arbitrary_turns_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"<[\\\\$\n🙂 ",
    ]
    rows = [
        (
            rng.choice([None, 0, 0, 0, *range(6)]),
            rng.choice([None, -(2**40), 2**40, *range(30)]),
            rng.choice(["user", "assistant", "assistant", "", None, "[TEXT]</s>"]),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(7)))] * 9]
            ),
        )
        for _ in range(600)
    ]
    rows += [*rows[:20], (9, 0, "assistant", "long " * 400_000)]
    expected = defaultdict(list)
    for conv_id, turn, role, text in rows:
        expected[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    formatted_df = format_conversations(
        turns(spark, rows), turns_per_part=turns_per_part
    )
    formatted_col = col("formatted")
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(formatted_col),
            "loss": extract_loss_text(formatted_col, col("loss_spans")),
        }
    )
    parts_by_conv = defaultdict(list)
    for part in parsed_df.orderBy("part").collect():
        parts_by_conv[part.conv_id].append(part)
        assert len(part.turns) <= turns_per_part
        assert (
            part.formatted.count("</s>") == part.n_messages
            and "[INST]" not in part.formatted
        )
    assert parts_by_conv.keys() == expected.keys()
    for conv_id, parts in parts_by_conv.items():
        expected_turns = [turn[2:] for turn in sorted(expected[conv_id])]
        assert [tuple(turn) for part in parts for turn in part.turns] == expected_turns
        assert "".join(part.loss for part in parts) == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert [(part.part, part.parts) for part in parts] == [
            (n, len(parts)) for n in range(len(parts))
        ]


def test_uses_no_python_udfs_and_handles_empty_input(spark):
    plan = get_physical_plan(
        format_conversations(turns(spark, [(1, 0, "user", "hi")] * 3), turns_per_part=2)
    )
    assert not any(node in plan for node in ("Python", "InArrow", "Pandas"))
    assert format_conversations(turns(spark, [])).isEmpty()
