"""Tests for tokenization, both sequence packing strategies, and the token shards used in training."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadpace.llm import queries
from roadpace.llm.linear_grouping import plan_packing
from roadpace.llm.packing import assemble_sequences, pack_documents
from roadpace.llm.token_shards import (
    TokenShard,
    best_fit_decreasing,
    read_segments,
    write_token_shards,
)
from roadpace.llm.tokens import TokenizationSettings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
ROWS = make_edge_case_rows() + [
    (doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200)
]
TEXT_FRAGMENTS = [
    *"ab é1'.🙂\n\t\u00a0\u3000\x00",
    " ",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@cache
def plain_tokenizer(file):
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text, tokenization):
    return [
        *plain_tokenizer(tokenization.file)
        .encode(text or "", add_special_tokens=False)
        .ids,
        2,
    ]


def reference_pieces(rows, tokenization):
    for doc_id, text in rows:
        ids = np.array(reference_token_ids(text, tokenization), "<u4")
        ends = range(len(ids), 0, -tokenization.sequence_length)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])


def check_and_get_packed_lengths(placements, capacity):
    """Assert (sequence, offset, length) rows are contiguous and fit; return each sequence's length."""
    packed_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == packed_lengths[sequence_id] <= capacity - length
        packed_lengths[sequence_id] += length
    return list(packed_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=5))
def test_token_ids_match_reference_tokenizer(name, texts):
    tokenization = TokenizationSettings(os.path.join(os.environ["TOKENIZER_DIR"], name))
    expected = [
        token_id
        for text in texts
        for token_id in reference_token_ids(text, tokenization)
    ]
    assert tokenization.pieces(pa.array(texts, pa.string())).ids.tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 30),
    st.sampled_from([0, 0.125, 0.4, 1]),
)
def test_packing_plan_preserves_item_counts(histogram, num_groups, small_item_fraction):
    planned_counts = Counter()
    for lengths, num_bins in plan_packing(
        histogram, 40, num_groups, small_item_fraction
    ):
        assert num_bins > 0 and 0 < sum(lengths) <= 40
        for length in lengths:
            planned_counts[length] += num_bins
    assert planned_counts == histogram


def test_packing_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {520: 600, 272: 600, 264: 600, 240: 1200}
    greedy_bin_ids, _ = best_fit_decreasing(
        np.repeat(list(histogram), list(histogram.values())), 1024
    )
    assert greedy_bin_ids.max() + 1 == 1100
    assert (
        sum(num_bins for _, num_bins in plan_packing(histogram, 1024, 250, 0.125))
        == 900
    )


def test_packing_plan_is_compact_and_near_optimal_at_scale():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**9) // (100 + length) + 1 for length in range(1, 1025)
    }
    patterns = plan_packing(histogram, 1024, 256, 0.125)
    min_bins = sum(length * count for length, count in histogram.items()) / 1024
    assert (
        len(patterns) < 5000
        and sum(num_bins for _, num_bins in patterns) < 1.005 * min_bins
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32)), st.sampled_from([32, 45]))
def test_segment_tree_selects_best_fit_sequence(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [free for free in free_capacities if free >= length]:
            free_capacities[free_capacities.index(min(candidates))] -= length
        else:
            free_capacities.append(capacity - length)
    placements = zip(*best_fit_decreasing(np.array(lengths, int), capacity), lengths)
    assert sorted(check_and_get_packed_lengths(placements, capacity)) == sorted(
        capacity - free for free in free_capacities
    )


def test_edge_case_rows_are_packed_without_loss_or_gaps(spark):
    tokenization = TokenizationSettings(sequence_length=64)
    packed_df = pack_documents(
        documents(spark, ROWS), tokenization, with_ids=True, groups=8
    )
    assert_same_rows(
        packed_df.select(*PIECE_COLUMNS), reference_pieces(ROWS, tokenization)
    )
    check_and_get_packed_lengths(
        packed_df.select("sequence_id", "offset", "length").collect(), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.drop("ids").collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert zlib.crc32(np.array(ids, "<u4")) == piece.ids_crc32


def test_token_shards_round_trip_all_texts(spark, tmp_path):
    tokenization = TokenizationSettings(sequence_length=60)
    manifest_df = write_token_shards(
        documents(spark, ROWS), str(tmp_path), tokenization, 1000
    )
    segments_df = read_segments(spark, str(tmp_path))
    assert_same_rows(
        segments_df.select(*PIECE_COLUMNS), reference_pieces(ROWS, tokenization)
    )

    pieces_by_doc = defaultdict(dict)
    for entry in manifest_df.collect():
        shard = TokenShard.open(f"{tmp_path}/{entry.shard}")
        assert np.load(tmp_path / entry.shard / "input_ids.npy").shape == (
            entry.sequences,
            60,
        )
        segment_metadata = iter(shard.segments.tolist())
        for sequence_index, ends in enumerate(
            np.split(shard.cu_seqlens, shard.cu_seqlens_bounds[1:-1])
        ):
            *segment_tokens, padding = np.split(
                shard.input_ids[sequence_index], ends[1:]
            )
            positions = [
                position
                for part in (*segment_tokens, padding)
                for position in range(len(part))
            ]
            assert (
                shard.position_ids(sequence_index).tolist() == positions
                and (padding == 2).all()
            )
            for ids, (doc_id, has_id, piece_index, _) in zip(
                segment_tokens, segment_metadata
            ):
                pieces_by_doc[doc_id if has_id else None][piece_index] = ids.tolist()
    for doc_id, text in ROWS:
        ids = [
            token_id
            for _, piece_tokens in sorted(pieces_by_doc[doc_id].items())
            for token_id in piece_tokens
        ]
        assert plain_tokenizer(tokenization.file).decode(ids[:-1]) == (text or "")


def test_handles_empty_input(spark, tmp_path):
    assert pack_documents(documents(spark, []), TokenizationSettings()).isEmpty()
    assert write_token_shards(
        documents(spark, []), str(tmp_path), TokenizationSettings()
    ).isEmpty()
    assert read_segments(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("query", "sequence"),
    [
        (queries.packed_pieces, "sequence_id"),
        (queries.written_token_segments, "shard || sequence"),
    ],
)
def test_sample_documents_are_packed_with_low_padding_overhead(
    spark, sample_dir, query, sequence
):
    packed_df = query(spark, sample_dir)
    rows = load_sample_rows(spark, sample_dir, "doc_id", "text")
    assert_same_rows(
        packed_df.select(*PIECE_COLUMNS), reference_pieces(rows, TokenizationSettings())
    )
    packed_lengths = check_and_get_packed_lengths(
        packed_df.selectExpr(sequence, "offset", "length").collect(), 1024
    )
    assert len(packed_lengths) <= 1.02 * sum(packed_lengths) / 1024
