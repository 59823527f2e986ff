"""Tests for benchmark decontamination, checked against a pure Python n-gram index."""

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from roadpace.llm import decontamination, queries, queries_sql
from roadpace.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

LONG_ITEM = generate_text(1, 30, 10**6)
ITEMS = [
    (9, LONG_ITEM),
    (9, LONG_ITEM),
    (10, " ".join(LONG_ITEM.split()[15:]) + " and five more words follow"),
    (2, "The VERY same!"),
    (3, "ünï 🙂"),
    (4, None),
    (5, "?!"),
    (None, "without any"),
]
ROWS = [
    (1, f"é {LONG_ITEM.upper().replace(' ', ',  ')} and five more words follow. End"),
    (2, " ".join(LONG_ITEM.split()[:9])),
    (3, " ".join(LONG_ITEM.split()[9:18])),
    (4, "the very same, the very same; but the very samey ünï 🙂"),
    *make_edge_case_rows(),
]


def benchmark(spark, items):
    return with_clashing_columns(table(spark, "item_id long, text string", items))


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def reference_overlap(text):
    ngram_index = defaultdict(set)
    for item_id, item_text in ITEMS:
        words = tokenize_words(item_text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(words[start : start + length]):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_index_bytes", [decontamination.MAX_INDEX_BYTES, 100])
def test_contamination_matches_reference_for_any_index_size_limit(
    spark, max_index_bytes
):
    overlap_df = find_contamination(
        documents(spark, ROWS), benchmark(spark, ITEMS), 10, max_index_bytes
    )
    assert_same_rows(
        overlap_df.drop("spans"),
        [(doc_id, *reference_overlap(text)) for doc_id, text in ROWS],
    )


def test_hash_collisions_and_adjacent_texts_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination, "_window_hashes", lambda _, starts, __: np.zeros_like(starts)
    )
    item_ids = [None if item_id is None else str(item_id) for item_id, _ in ITEMS]
    items = pa.table({"item_id": item_ids, "text": [text or "" for _, text in ITEMS]})
    texts = [text for _, text in ROWS[:4]]
    overlaps = decontamination._WindowIndex(items, 10).overlaps(pa.array(texts))
    assert overlaps.field("item_ids").to_pylist() == [
        reference_overlap(text)[2] for text in texts
    ]


def test_removes_contaminated_documents_or_spans(spark):
    rows = [(1, "é🙂: The very, SAME! Kept ünï 🙂"), (2, "clean"), (3, None), (4, "")]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, ITEMS)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    redacted_df = remove_contaminated_spans(docs_df, benchmark_df)
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.filter("doc_id > 1"))
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [(1, "é🙂: ! Kept "), *rows[1:]]
    )


def test_empty_tables(spark):
    overlap_df = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert_same_rows(overlap_df, [(1, 2, 0, (), ())])
    assert find_contamination(documents(spark, []), benchmark(spark, ITEMS)).isEmpty()


def test_sample_overlap_matches_sql_without_shuffle(spark, sample_dir):
    overlap_df = queries.benchmark_overlap(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(overlap_df)
    assert not overlap_df.filter("contaminated").isEmpty()
    assert_matches_sql(overlap_df, queries_sql.BENCHMARK_OVERLAP, sample_dir)
