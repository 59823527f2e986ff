"""Tests for the sharded trigram model against a dictionary-based reference implementation."""

import tracemalloc
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, median

from roadpace.llm import language_model, queries
from roadpace.llm.language_model import (
    QUANTUM,
    LanguageModel,
    fit_language_model,
    score_documents,
)
from roadpace.llm.messages import pack_varints
from roadpace.llm.vocabulary import WordCounts
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    split_on_whitespace,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)

END = ""


class ReferenceModel:
    def __init__(self, texts, rounded=True):
        self.rounded = rounded
        self.words = Counter()
        self.pairs = Counter()
        self.followers = defaultdict(Counter)
        for text in texts:
            tokens = [END, *split_on_whitespace(text), END]
            self.words.update(tokens[1:])
            self.pairs.update(zip(tokens, tokens[1:]))
            for first, second, third in zip(tokens, tokens[1:], tokens[2:]):
                self.followers[first, second][third] += 1
        self.size = self.words.total() + len(self.words) + 1
        self.shares = {
            context: {
                word: n / (counts.total() + len(counts))
                for word, n in counts.items()
                if n >= 2
            }
            for context, counts in self.followers.items()
        }
        self.backoffs = {
            context: 1 - sum(probs.values()) for context, probs in self.shares.items()
        }

    def stored(self, probability):
        if not (self.rounded and probability):
            return probability
        return 10 ** (round(log10(probability) / QUANTUM) * QUANTUM)

    def unigram(self, word):
        return (self.words[word] + 1) / self.size

    def probability(self, first, second, word):
        prior_weight = 1 + 3 * self.words[second] ** 0.9
        bigram_count = self.pairs[second, word]
        bigram_prob = (bigram_count + prior_weight * self.unigram(word)) / (
            self.words[second] + prior_weight
        )
        discounted_prob = self.stored(self.shares.get((first, second), {}).get(word, 0))
        backoff = self.stored(self.backoffs.get((first, second), 1))
        return discounted_prob + backoff * (
            self.stored(bigram_prob) if bigram_count else bigram_prob
        )

    def score(self, doc_id, text):
        tokens = [*split_on_whitespace(text), END]
        probabilities = map(
            self.probability, [None, END, *tokens], [END, *tokens], tokens
        )
        base_score = sum(log10(self.unigram(token)) for token in tokens)
        in_vocab_count = sum(token in self.words for token in tokens)
        return (
            doc_id,
            len(tokens),
            in_vocab_count,
            base_score,
            sum(map(log10, probabilities)),
        )


def test_reloaded_model_matches_reference_on_edge_cases(spark, tmp_path):
    train_rows = [
        (doc_id, generate_text(doc_id, 30 * doc_id)) for doc_id in range(30)
    ] + make_edge_case_rows()
    held_out_rows = [(100, generate_text(100, 500, 5000)), (101, "never SEEN before")]
    fit_language_model(documents(spark, train_rows), str(tmp_path), shard_tokens=20_000)
    model = LanguageModel.load(spark, str(tmp_path))
    reference = ReferenceModel(text for _, text in train_rows)
    assert model.shards > 20 and model.counts.total == reference.words.total()
    scores_df = score_documents(documents(spark, train_rows + held_out_rows), model)
    assert_same_rows(
        scores_df, [reference.score(*row) for row in train_rows + held_out_rows]
    )


def test_skewed_bigram_is_counted_correctly_with_salting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "_BLOCKS_PER_MERGE", 2)
    rows = [
        (doc_id, generate_text(doc_id, 300).replace(" ", " hot pair "))
        for doc_id in range(9)
    ]
    model = fit_language_model(documents(spark, rows), str(tmp_path), shard_tokens=200)
    reference = ReferenceModel(text for _, text in rows)
    scores_df = score_documents(documents(spark, rows), model)
    assert_same_rows(scores_df, [reference.score(*row) for row in rows])


def test_large_block_requests_all_trigrams_without_full_sort():
    rng = np.random.default_rng(0)
    tokens = np.append((2 ** (30 * rng.random(300_000))).astype(np.int64), 0)
    block = pa.record_batch({"block": [7], "tokens": pack_varints(tokens)})
    tracemalloc.start()
    try:
        requests = language_model._build_lookup_requests(100, block)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # Runtime scales with the number of block-length arrays, each taking 8 bytes per token.
    assert peak_bytes < 6 * 8 * len(tokens)
    trigram_columns, _ = language_model._TRIGRAMS.unpack(requests["message"])
    ids = tokens.tolist()
    expected = set(zip([0, *ids], ids, [*(tokens[1:] + 1).tolist(), 0]))
    assert len(trigram_columns[0]) == len(expected)
    assert set(zip(*(column.tolist() for column in trigram_columns))) == expected


def test_word_counts_for_common_rare_and_unknown_words():
    counts = WordCounts(np.array([0, 2, 65_536, 100_000]), np.array([9, 2, 1, 0]))
    assert counts[np.array([100_000, 1, 65_535, 65_536, 2, 99_999])].tolist() == [
        0,
        9,
        2,
        1,
        2,
        1,
    ]


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(
        [generate_text(seed, 200, 20) for seed in range(10)], rounded=False
    )
    for context in [
        (None, END),
        (END, "we"),
        ("we", "wi"),
        ("we", "new"),
        ("new", "we"),
    ]:
        total = sum(
            reference.probability(*context, word) for word in [*reference.words, "new"]
        )
        assert total == pytest.approx(1)


def test_handles_empty_input(spark, tmp_path):
    model = fit_language_model(documents(spark, []), str(tmp_path))
    assert_same_rows(
        score_documents(documents(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
    assert score_documents(documents(spark, []), model).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir)
    held_out_ids = {row.doc_id for row in scores_df.filter("held_out").collect()}
    rows = load_sample_rows(spark, sample_dir, "doc_id", "text")
    reference = ReferenceModel(
        text for doc_id, text in rows if doc_id not in held_out_ids
    )
    assert_same_rows(
        scores_df.drop("held_out", "train_tokens"),
        [reference.score(*row) for row in rows],
    )
    assert scores_df.first().train_tokens == reference.words.total()
    median_gain_df = scores_df.filter("held_out").agg(
        median(col("score") - col("base_score"))
    )
    assert median_gain_df.first()[0] > 0
