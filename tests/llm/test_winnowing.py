"""Tests for winnowing fingerprints against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from roadpace.llm.arrays import GOLDEN_RATIO_64, mix64
from roadpace.llm.winnowing import (
    WinnowingSettings,
    compare_texts,
    fingerprint_postings,
    likeness,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, table


def reference_postings(text, ngram_size, window_size):
    code_points = np.array([ord(character) + 1 for character in text or ""], np.uint64)
    if not len(code_points):
        return set()
    ngrams = np.lib.stride_tricks.sliding_window_view(
        code_points, min(ngram_size, len(code_points))
    )
    powers = np.array(
        [
            pow(int(GOLDEN_RATIO_64), exponent, 2**64)
            for exponent in range(ngrams.shape[1])
        ],
        np.uint64,
    )
    hashes = (mix64(ngrams @ powers) >> 16).tolist()
    window_size = min(window_size, len(hashes))
    min_positions = (
        min(
            range(start, start + window_size),
            key=lambda position: (hashes[position], -position),
        )
        for start in range(len(hashes) - window_size + 1)
    )
    return {(hashes[position], position) for position in min_positions}


@pytest.mark.parametrize(
    "winnowing", [WinnowingSettings(), WinnowingSettings(gram=3, window=4)]
)
def test_selects_rightmost_minimum_hash_per_window(spark, winnowing):
    rows = [(doc_id, text and text[:140_000]) for doc_id, text in make_edge_case_rows()]
    rows += [(1, "ab" * 100), (2, "a"), (3, generate_text(3, 8))]
    expected = [
        (doc_id, *posting)
        for doc_id, text in rows
        for posting in reference_postings(text, winnowing.gram, winnowing.window)
    ]
    assert_same_rows(fingerprint_postings(documents(spark, rows), winnowing), expected)


def test_detects_all_shared_passages_of_guaranteed_length(spark):
    rng = random.Random(1)
    length = WinnowingSettings().guaranteed_length
    passages = ["".join(rng.choices("XYZ🙂", k=length)) for _ in range(50)]

    def build_postings(seed, prefix_length):
        texts = (
            generate_text(seed, 90)[:prefix_length] + passage + generate_text(seed, 20)
            for passage in passages
        )
        return fingerprint_postings(documents(spark, enumerate(texts)))

    aligned_df = build_postings(2, 170).withColumn("position", col("position") - 70)
    matches_df = (
        build_postings(1, 100)
        .intersect(aligned_df)
        .filter(col("position").between(100, 100 + length))
    )
    assert matches_df.select("doc_id").distinct().count() == len(passages)


def test_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (generate_text(seed, 2000, 10**6) for seed in range(3))
    pairs = [
        (text_a, text_a),
        (text_a + text_b, text_a + text_c),
        (text_a, text_b),
        (None, ""),
        ("", "a"),
    ]
    pairs_df = table(spark, "one string, other string", pairs)
    fingerprints_df = pairs_df.select(
        *(
            WinnowingSettings().fingerprint(name).alias(name)
            for name in pairs_df.columns
        )
    )
    similarities = [
        row[0]
        for row in fingerprints_df.select(likeness(col("one"), col("other"))).collect()
    ]
    assert similarities == [1, pytest.approx(1 / 3, abs=0.04), 0, 1, 0]
    comparisons = compare_texts(
        pairs_df.withColumn("digest", lit(7)), "one", ["other"]
    ).collect()
    assert [(row.other.likeness, row.digest) for row in comparisons] == [
        (score, 7) for score in similarities
    ]
    assert [row.one.digest == row.other.digest for row in comparisons] == [
        1,
        0,
        0,
        1,
        0,
    ]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert fingerprint_postings(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        WinnowingSettings(window=0)
