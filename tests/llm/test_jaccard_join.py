"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from roadpace.llm import jaccard_join, queries
from roadpace.llm.jaccard_join import (
    drop_near_duplicates,
    link_counts,
    find_similar_pairs,
    find_similarity_components,
)
from roadpace.llm.pigeonhole import SimilaritySettings
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    split_on_whitespace,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)


def build_shingle_sets(rows, shingle_size):
    def to_shingles(words):
        return frozenset(
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, 1))
        )

    return {
        doc_id: to_shingles(split_on_whitespace(text)) - {()}
        for doc_id, text in rows
        if doc_id is not None
    }


def reference_similar_pairs(shingle_sets, similarity):
    ratio = similarity.ratio
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        if (
            min(len(left), len(right))
            >= 0.99 * similarity.threshold * max(len(left), len(right))
            > 0
        ):
            intersection_size = len(left & right)
            union_size = len(left) + len(right) - intersection_size
            if intersection_size * ratio.denominator >= union_size * ratio.numerator:
                yield left_id, right_id, intersection_size, union_size


def reference_components(rows, similarity):
    shingle_sets = build_shingle_sets(rows, similarity.shingle_size)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, *_ in reference_similar_pairs(shingle_sets, similarity):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(component))
        for doc_id, component in components.items()
    ]


def generate_edited_corpus(seed):
    """Generate chains of random edits to texts of varying length, many with shared boilerplate."""
    rng, texts = random.Random(seed), []
    for i in range(40):
        words = generate_text(seed * 100 + i, int(1.15**i), 10**5).split()
        words += generate_text(-1, 25).split() * (i % 2)
        for _ in range(rng.choice([1, 4, 20])):
            edited = list(words)
            for _ in range(rng.randrange(2 + len(words) // 15)):
                start = rng.randrange(len(edited) + 1)
                edited[start : start + rng.randrange(3)] = rng.choices(
                    "XYz", k=rng.randrange(3)
                )
            texts.append(" ".join(edited))
            words = rng.choice([words, words, edited])
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(1, 0.85), SimilaritySettings(2, 0.5), SimilaritySettings()],
)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, similarity):
    rows = generate_edited_corpus(similarity.shingle_size)
    shingle_sets = build_shingle_sets(rows, similarity.shingle_size)
    min_id_by_set = {}
    members = [
        (
            doc_id,
            len(shingles),
            min_id_by_set.setdefault(shingles, doc_id) if shingles else doc_id,
        )
        for doc_id, shingles in shingle_sets.items()
    ]
    expected = list(
        reference_similar_pairs(
            {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, similarity
        )
    )
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), similarity, tile_bytes=10_000
    )
    assert len(expected) > 20
    assert_same_rows(pairs_df, expected)
    degrees = Counter(
        doc_id
        for pair in reference_similar_pairs(shingle_sets, similarity)
        for doc_id in pair[:2]
    )
    assert_same_rows(
        link_counts(pairs_df, members_df), [(*row, degrees[row[0]]) for row in members]
    )


@pytest.mark.parametrize("tile_bytes", [jaccard_join.TILE_BYTES, 5000])
def test_components_do_not_depend_on_tile_size(spark, tile_bytes):
    rows = generate_edited_corpus(7) + make_edge_case_rows()
    similarity = SimilaritySettings(2, 0.8)
    components_df = find_similarity_components(
        documents(spark, rows), similarity, tile_bytes
    )
    assert_same_rows(components_df, reference_components(rows, similarity))


def test_threshold_is_inclusive_and_duplicate_ids_use_largest_set(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [
        (1, words),
        (2, words[:85]),
        (3, words[16:]),
        (4, ["other"]),
        (4, words),
        (5, ["other"]),
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]
    )
    components_df = find_similarity_components(docs_df, SimilaritySettings(1, 0.85))
    assert_same_rows(
        components_df, [(1, 100, 1), (2, 85, 1), (3, 84, 3), (4, 100, 1), (5, 1, 5)]
    )


def test_edge_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    edge_counts = []
    original_connected_components = jaccard_join.connected_components

    def connected_components_spy(edges_df):
        edge_counts.append(edges_df.count())
        return original_connected_components(edges_df)

    monkeypatch.setattr(jaccard_join, "connected_components", connected_components_spy)
    rows = [
        (doc_id, f"{generate_text(0, 100, 10**6)} {doc_id // 2}")
        for doc_id in range(3000)
    ]
    components_df = find_similarity_components(
        documents(spark, rows), tile_bytes=40_000
    )
    assert_same_rows(components_df.groupBy("component_id").count(), [(0, 3000)])
    assert edge_counts[0] < 3000


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_sets_map_to_at_most_two_bands_with_fewer_units_than_segments(threshold):
    similarity = SimilaritySettings(threshold=threshold)
    bands, units, offsets = similarity.bands(np.arange(1, 50_000))
    assert np.diff(offsets).max() <= 2 and (units < similarity.segments(bands)).all()


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = generate_text(0, 200, 10**6)
    expected_rows = [
        (1, text),
        (4, None),
        (5, None),
        (6, ""),
        (7, "the longer text"),
        (None, text),
    ]
    duplicate_rows = [(1, text), (2, text.upper()), (3, f"{text} more"), (7, "shorter")]
    deduplicated_df = drop_near_duplicates(
        documents(spark, expected_rows + duplicate_rows)
    )
    assert_same_rows(deduplicated_df, documents(spark, expected_rows))


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_components_match_reference(spark, sample_dir):
    expected = reference_components(
        load_sample_rows(spark, sample_dir, "doc_id", "text"),
        SimilaritySettings(4, 0.85),
    )
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
