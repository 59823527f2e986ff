"""Format conversations as training text using only native Spark expressions.

Consecutive turns with the same role are merged into a *message*::

    <s>user[TEXT]Hello.[MORE]Are you there?</s><s>assistant[TEXT]Yes.</s>

A control string inside a role or text is escaped by inserting a backslash after its first
character, or an additional one if it is already escaped. Nothing else is changed, and
``parse_turns`` recovers every turn exactly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from roadpace.operators.lookup import broadcast_if_small
from roadpace.operators.ordered import (
    counter_block_id,
    sum_before,
    with_running_aggregates,
)

OPEN = "<s>"
BODY = "[TEXT]"
MORE = "[MORE]"
CLOSE = "</s>"
# This template's delimiters, plus special tokens of widely used tokenizers.
CONTROL_STRINGS = (OPEN, BODY, MORE, CLOSE, "[INST]", "[/INST]", "<|endoftext|>")

_ESCAPE_PATTERN = "|".join(
    rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
    for control in CONTROL_STRINGS
)
_NULL_TURN_SORT_KEY = 2**63 - 1


def escape(text: Column) -> Column:
    """Escape every control string in the text."""
    return regexp_replace(text, f"({_ESCAPE_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``, restoring the original text."""
    return regexp_replace(text, rf"({_ESCAPE_PATTERN})\\", "$1")


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows are ordered by turn, nulls last, with ties broken by role and text. Duplicates are kept.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.

    Args:
        loss_role: The role whose texts contribute to the training loss.
        turns_per_part: Maximum turns per output row. Longer conversations are split across rows
            so that no task has to hold them in full.

    Returns:
        ``conv_id``; ``part``, the zero-based part index; ``parts``, the part count; ``formatted``;
        ``n_messages``; and ``loss_spans``, the ``start`` and ``end`` of each ``loss_role`` text
        as zero-based code point offsets. Empty input produces no rows.
    """
    cleaned = turns.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_NULL_TURN_SORT_KEY)).alias("turn"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_turns = sort_array(collect_list(struct("turn", "role", "text")))
    return (
        _with_part_numbers(cleaned, turns_per_part)
        .groupBy("conv_id", "part", "parts")
        .agg(_merge_turns(sorted_turns).alias("messages"))
        .select(
            "conv_id",
            "part",
            "parts",
            array_join(transform("messages", _render_message), "").alias("formatted"),
            size("messages").cast("long").alias("n_messages"),
            _compute_loss_spans(col("messages"), escape(lit(loss_role))).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns with ``role`` and ``text``."""

    def parse_message(message: Column) -> Column:
        role = unescape(substr(substring_index(message, BODY, 1), lit(len(OPEN) + 1)))
        texts = split(substring_index(message, BODY, -1), re.escape(MORE))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    messages = array_remove(split(formatted, re.escape(CLOSE)), "")
    return flatten(transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by the loss spans."""

    def extract_span_text(span: Column) -> Column:
        return unescape(
            substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span_text), "")


def _with_part_numbers(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``parts``. Only multi-part conversations are ranked, in blocks of turns."""
    # A struct join key is never null, so rows with a null conv_id still match.
    keyed_turns = turns.withColumn("key", struct("conv_id"))
    part_counts = keyed_turns.groupBy("key").agg(
        ceil(count("*") / turns_per_part).alias("parts")
    )
    long_conversations = broadcast_if_small(part_counts.filter(col("parts") > 1))
    single_part_columns = {"part": lit(0).cast("long"), "parts": lit(1).cast("long")}
    if long_conversations.isEmpty():
        return turns.withColumns(single_part_columns)
    ranked = with_running_aggregates(
        keyed_turns.join(long_conversations, "key"),
        ["key"],
        ["turn", "role", "text"],
        counter_block_id("turn"),
        rank=sum_before(lit(1)),
    )
    multipart_turns = ranked.withColumn(
        "part", expr(f"rank div {turns_per_part}")
    ).drop("rank")
    return (
        keyed_turns.join(long_conversations, "key", "left_anti")
        .withColumns(single_part_columns)
        .unionByName(multipart_turns)
    )


def _merge_turns(turns: Column) -> Column:
    """Merge same-role runs of sorted turns into messages with escaped ``role`` and ``texts``."""

    def to_message(turn: Column) -> Column:
        texts = array(escape(turn["text"]))
        return struct(escape(turn["role"]).alias("role"), texts.alias("texts"))

    def merge_or_append(messages: Column, message: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        merged = last.withField("texts", concat(last["texts"], message["texts"]))
        return when(
            last["role"] == message["role"],
            array_append(F.slice(messages, 1, size(messages) - 1), merged),
        ).otherwise(array_append(messages, message))

    empty_messages = array().cast("array<struct<role: string, texts: array<string>>>")
    return aggregate(transform(turns, to_message), empty_messages, merge_or_append)


def _render_message(message: Column) -> Column:
    texts = array_join(message["texts"], MORE)
    return concat(lit(OPEN), message["role"], lit(BODY), texts, lit(CLOSE))


def _compute_loss_spans(messages: Column, loss_role: Column) -> Column:
    def to_segments(message: Column) -> Column:
        """Return each text's ``gap`` from the previous text, ``length`` and ``trained`` flag."""
        header_length = len(CLOSE + OPEN + BODY) + length(message["role"])
        return transform(
            message["texts"],
            lambda text, index: struct(
                when(index == 0, header_length).otherwise(len(MORE)).alias("gap"),
                length(text).alias("length"),
                (message["role"] == loss_role).alias("trained"),
            ),
        )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["end"] + segment["gap"]
        end = (start + segment["length"]).alias("end")
        updated_spans = array_append(acc["spans"], struct(start.alias("start"), end))
        return struct(
            end,
            when(segment["trained"], updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    # Start at a negative offset because no closing delimiter precedes the first message.
    initial_state = struct(
        lit(-len(CLOSE)).alias("end"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(
        flatten(transform(messages, to_segments)), initial_state, accumulate_spans
    )["spans"]
