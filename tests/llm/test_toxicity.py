"""Tests for the linear-chain CRF and the toxicity model. The insults are made-up nonsense words."""

from itertools import product

import numpy as np
import pytest

from roadpace.llm import queries
from roadpace.llm.chain_crf import TaggedBatch, fit_chain_crf, forward_backward
from roadpace.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from roadpace.llm.training import SampleLimits, sample_labelled_texts
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

INSULTS = ("grizzlefop", "snarglepot", "plonkwhistle")


def labels(spark, rows):
    return with_clashing_columns(table(spark, "doc_id long, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        toxic_phrase = (
            f"{INSULTS[doc_id % 3]} {INSULTS[doc_id % 2]}" if doc_id % 5 == 0 else ""
        )
        return f"{generate_text(doc_id, 40)} {toxic_phrase} {generate_text(-doc_id - 1000, 20)}"

    rows = [
        (doc_id, make_text(doc_id)) for doc_id in range(400)
    ] + make_edge_case_rows()[:3]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    label_rows += [(None, 1), (1, None), (0, 0), (5, 1), (9999, 1)]
    return fit_toxicity(documents(spark, rows), labels(spark, label_rows))


@pytest.mark.parametrize("coupling", [-4.0, 0.0, 1.5, 9.0])
def test_forward_backward_matches_brute_force_enumeration(coupling):
    scores = np.random.default_rng(0).normal(-coupling, 2, 13)
    offsets = np.array([0, 0, 9, 10, 13])
    tag_sequences = np.array(list(product((0, 1), repeat=len(scores))))
    tagged_pair_counts = np.delete(
        tag_sequences[:, :-1] * tag_sequences[:, 1:], [8, 9], axis=1
    ).sum(axis=1)
    weights = np.exp(tag_sequences @ scores + coupling * tagged_pair_counts)
    posterior = forward_backward(scores, offsets, coupling)
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.tagged_neighbours == pytest.approx(
        weights @ tagged_pair_counts / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_crf_learns_positive_coupling_from_consecutive_tags():
    tags = np.repeat(np.random.default_rng(0).random(300) < 0.3, 6)
    batch = TaggedBatch(np.zeros(len(tags), int), tags, np.array([0, len(tags)]))
    _, _, coupling = fit_chain_crf(np.zeros((1, 1), int), [batch], penalty=0.1)
    assert coupling > 3


def test_span_offsets_locate_toxic_words(spark, model):
    toxic_suffix = "Grizzlefop, snarglepot! we wi “plonkwhistle”"
    rows = [
        (1, f"é🙂 we {toxic_suffix}"),
        (2, f"{generate_text(7, 100_000)} {toxic_suffix}"),
    ]
    for row in score_toxicity(documents(spark, rows), model).collect():
        text = dict(rows)[row.doc_id]
        assert row.score > 0.9
        assert [text[span.start : span.end] for span in row.spans] == [
            "Grizzlefop, snarglepot",
            "plonkwhistle",
        ]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    clean_df = documents(spark, make_edge_case_rows())
    scores = score_toxicity(clean_df, model).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.5 for row in scores
    )
    assert {row.score for row in scores if row.doc_id in (-1, -2, -3)} == {0}
    assert_same_rows(
        drop_toxic(clean_df.union(documents(spark, [(1, " ".join(INSULTS))])), model),
        clean_df,
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 0)], [(1, 1), (2, 0)]])
def test_scores_are_zero_when_labels_yield_no_toxic_cues(spark, marks):
    docs_df = documents(spark, [(1, "grizzlefop"), (2, "42")])
    scores_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, marks)))
    assert_same_rows(scores_df, [(1, 0.0, ()), (2, 0.0, ())])


@pytest.mark.parametrize(
    ("bound", "size"), [(SampleLimits(50), 50), (SampleLimits(50, 1000), 10)]
)
def test_training_sample_respects_limits(spark, bound, size):
    docs_df = documents(spark, [(doc_id, f"{doc_id:0100}") for doc_id in range(1000)])
    texts, _ = sample_labelled_texts(
        docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS label"), bound
    )
    assert len(texts) == size


def test_long_texts_do_not_displace_short_texts_in_training_sample(spark):
    rows = [
        (doc_id, f"{doc_id:0{3000 if doc_id % 2 else 10}}") for doc_id in range(100)
    ]
    docs_df = documents(spark, [*rows, (100, "x" * 6000)])
    texts, _ = sample_labelled_texts(
        docs_df, docs_df.selectExpr("doc_id", "1 AS label"), SampleLimits(200, 5000)
    )
    assert sorted(map(len, texts.to_pylist())) == [10] * 50 + [3000]


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(predictions_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.02
