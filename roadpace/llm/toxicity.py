"""Detect toxic documents and their toxic spans with a conditional random field (CRF).

Labels are usually only available per document, so token labels are derived from them first. A *cue*
is a word, prefix or suffix that occurs mostly in toxic documents, more often than expected by
chance. Words in toxic documents that match a cue become the positive tokens for CRF training. The
CRF marginals identify the toxic spans, and their sum of squares determines the document score.
Squaring prevents many small probabilities from inflating the score of a long, non-toxic text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from roadpace.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    mix64,
    offsets_to_sequence_ids,
    sort_and_deduplicate,
    segment_sums,
)
from roadpace.llm.chain_crf import TaggedBatch, fit_chain_crf, forward_backward
from roadpace.llm.shingles import hash_shingles
from roadpace.llm.tasks import make_text_udf, iter_text_slices
from roadpace.llm.training import (
    SampleLimits,
    sample_labelled_texts,
    fit_platt_scaling,
    sigmoid,
)
from roadpace.llm.words import (
    WordBatch,
    alphabetic,
    split_words,
    utf8_bytes,
    hash_words,
)

_PREFIX_BYTES = (3, 4, 5, 6, 7)
_SUFFIX_BYTES = (5,)
_CUE_PRECISION = 0.75
# Tolerated expected number of false-positive cues.
_FALSE_CUE_RATE = 0.05
_L2_PENALTY = 0.3
_MIN_EVIDENCE = 0.01
_SKETCH_SIZE = 4
_PREDICTION_SCHEMA = "struct<score: double, spans: array<struct<start: int, end: int, probability: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights and the calibration slope and intercept that map evidence to a score.

    The model size is bounded by the vocabulary of the training sample.
    """

    features: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float
    calibration: tuple[float, float] = (0.0, -50.0)

    def judge(self, text: Column | str) -> Column:
        """Return a struct with the full text's ``score`` (0 to 1) and its toxic ``spans``."""
        return make_text_udf(self._judge, _PREDICTION_SCHEMA)(text)

    def marginals(self, words: WordBatch) -> np.ndarray:
        """Return each word's marginal probability of being toxic."""
        weights = np.append(self.weights, 0.0)
        feature_indices = map(self.features.get_indexer, _features(words.distinct))
        scores = self.bias + sum(weights[indices] for indices in feature_indices)
        return forward_backward(
            scores[words.codes], words.bounds, self.coupling
        ).marginals

    def _judge(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, alphabetic)
        marginals = self.marginals(words)
        first, last = words.runs(marginals >= 0.5)
        start, end = words.offsets(first, last)
        # Words between spans have lower probabilities than those inside, so the max is unaffected.
        spans = to_struct_array(
            start=start, end=end, probability=np.maximum.reduceat(marginals, first)
        )
        score = sigmoid(_compute_evidence_features(marginals, words) @ self.calibration)
        return to_struct_array(
            score=np.where(np.diff(words.bounds) > 0, score, 0.0),
            spans=to_list_array(spans, np.searchsorted(first, words.bounds)),
        )


_EMPTY_MODEL = ToxicityModel(
    pd.Index([], "uint64"), np.empty(0), bias=-50.0, coupling=0.0
)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents that have a ``toxic`` label of 0 or 1.

    Null ids, labels and texts are excluded, and a document with both labels is treated as toxic. If
    the sample yields no cues (e.g. no labels or only one class), the model always scores 0.
    """
    labels = labels.select("doc_id", (col("toxic").cast("int") == 1).alias("label"))
    texts, is_toxic = _drop_near_duplicate_texts(
        *sample_labelled_texts(documents, labels, limits)
    )
    if is_toxic.all() or not is_toxic.any():
        return _EMPTY_MODEL
    vocabulary, batches = _with_document_tags(texts, is_toxic)
    feature_ids, feature_keys = _index_features(vocabulary)
    has_cue = _find_cue_words(batches, feature_ids)
    batches, is_usable = zip(*(_with_word_tags(batch, has_cue) for batch in batches))
    if not any(batch.tags.any() for batch in batches):
        return _EMPTY_MODEL

    # A feature is only relevant if it occurs on a cue word or a word sharing a feature with one.
    is_similar = np.isin(feature_ids, feature_ids[has_cue]).any(axis=1)
    is_relevant = (
        np.bincount(feature_ids[is_similar].ravel(), minlength=len(feature_keys)) > 0
    )
    feature_ids = (np.cumsum(is_relevant) * is_relevant)[feature_ids]
    weights, bias, coupling = fit_chain_crf(feature_ids, batches, _L2_PENALTY)
    model = ToxicityModel(
        pd.Index(feature_keys[is_relevant]), weights[1:], bias, coupling
    )
    word_batches = (
        split_words(texts[batch_slice], alphabetic)
        for batch_slice in iter_text_slices(texts)
    )
    evidence = np.concatenate(
        [
            _compute_evidence_features(model.marginals(words), words)
            for words in word_batches
        ]
    )
    is_usable = np.concatenate(is_usable)
    return replace(
        model,
        calibration=tuple(fit_platt_scaling(evidence[is_usable], is_toxic[is_usable])),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of every row. Duplicate rows and rows with null ids are preserved.

    Returns:
        ``doc_id``; ``score``, the probability of being toxic, which is 0 for a text that is null
        or has no words; and ``spans``, each with zero-based ``start`` and ``end`` code point
        offsets and the maximum ``probability`` of its words.
    """
    scored_df = documents.select("doc_id", model.judge("text").alias("judgement"))
    return scored_df.select("doc_id", "judgement.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold unchanged, including null and empty texts."""
    return documents.where(model.judge("text")["score"] < threshold)


def _features(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield a column of hash keys per feature type: the whole word, each prefix and each suffix."""
    data, offsets = utf8_bytes(words)
    byte_windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, 8), 8)
    head = byte_windows[offsets[:-1] + 8].view("<u8").ravel()
    tail = byte_windows[offsets[1:]].view(">u8").ravel().astype(np.uint64)
    lengths = np.diff(offsets).astype(np.uint64)
    affixes = [*((head, n) for n in _PREFIX_BYTES), *((tail, n) for n in _SUFFIX_BYTES)]
    yield hash_words(words)
    for affix_type, (packed_bytes, size) in enumerate(affixes):
        mask = (np.uint64(1) << 8 * np.minimum(lengths, size)) - 1
        yield mix64(packed_bytes & mask | np.uint64(affix_type << 56))


def _index_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of feature ids with one row per word, and the hash key of each id."""
    feature_ids, keys = [], np.empty(0, np.uint64)
    for column in _features(vocabulary):
        distinct_keys, inverse = np.unique(column, return_inverse=True)
        feature_ids.append((len(keys) + inverse).astype(np.int32))
        keys = np.append(keys, distinct_keys)
    return np.array(feature_ids).T, keys


def _with_document_tags(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, list[TaggedBatch]]:
    """Return the vocabulary and batches in which each word is tagged with its document's label."""
    encoded, tags_and_offsets = [], []
    for batch_slice in iter_text_slices(texts):
        words = split_words(texts[batch_slice], alphabetic)
        encoded.append(pa.DictionaryArray.from_arrays(words.codes, words.distinct))
        tags_and_offsets.append(
            (is_toxic[batch_slice][offsets_to_sequence_ids(words.bounds)], words.bounds)
        )
    encoded = pa.chunked_array(encoded).unify_dictionaries().chunks
    batches = [
        TaggedBatch(chunk.indices.to_numpy(), *fields)
        for chunk, fields in zip(encoded, tags_and_offsets)
    ]
    return encoded[0].dictionary, batches


def _with_word_tags(
    batch: TaggedBatch, has_cue: np.ndarray
) -> tuple[TaggedBatch, np.ndarray]:
    """Restrict positive tags to cue words, returning the new batch and a mask of retained texts.

    Toxic texts without a cue are dropped because their toxic words cannot be identified.
    """
    tags = batch.tags & has_cue[batch.kinds]
    is_usable = (segment_sums(batch.tags, batch.bounds) == 0) | (
        segment_sums(tags, batch.bounds) > 0
    )
    token_mask = is_usable[offsets_to_sequence_ids(batch.bounds)]
    return (
        TaggedBatch(
            batch.kinds[token_mask],
            tags[token_mask],
            lengths_to_offsets(np.diff(batch.bounds)[is_usable]),
        ),
        is_usable,
    )


def _find_cue_words(batches: list[TaggedBatch], feature_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the vocabulary words that match a cue. Words count once per document."""
    doc_counts = np.zeros(2 * len(feature_ids), np.int64)
    for batch in batches:
        word_label_keys, _ = sort_and_deduplicate(
            2 * batch.kinds + batch.tags, batch.bounds
        )
        doc_counts += np.bincount(word_label_keys, minlength=len(doc_counts))
    clean_counts, toxic_counts = doc_counts.reshape(-1, 2).T
    true_positives, false_positives = (
        sum(
            np.bincount(column, counts, feature_ids.max() + 1)
            for column in feature_ids.T
        )
        for counts in (toxic_counts, clean_counts)
    )
    base_rate = (toxic_counts.sum() + 1) / (doc_counts.sum() + 2)
    min_precision = base_rate + _CUE_PRECISION * (1 - base_rate)
    log_likelihood_ratio = true_positives * np.log(
        min_precision / base_rate
    ) + false_positives * np.log(1 - _CUE_PRECISION)
    # Among n features at least as frequent, a log-likelihood ratio of about log n occurs by chance.
    frequency = (true_positives + false_positives).astype(np.int64)
    num_comparisons = np.cumsum(np.bincount(frequency)[::-1])[::-1][frequency]
    is_cue = (log_likelihood_ratio > np.log(num_comparisons / _FALSE_CUE_RATE)) & (
        true_positives >= min_precision * frequency
    )
    return is_cue[feature_ids].any(axis=1)


def _drop_near_duplicate_texts(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Drop near-duplicate texts, whose rare words would otherwise be mistaken for cues.

    A text is dropped if most of its smallest shingle hashes were already seen with the same label.
    """
    seen_by_label: tuple[set[int], set[int]] = (set(), set())
    keep_mask = np.ones(len(texts), bool)
    for batch_slice in iter_text_slices(texts):
        hashes, offsets = hash_shingles(texts[batch_slice], 3)
        for index, text_hashes in enumerate(
            np.split(hashes, offsets[1:-1]), batch_slice.start
        ):
            sketch = set(text_hashes[:_SKETCH_SIZE].tolist())
            seen = seen_by_label[int(is_toxic[index])]
            keep_mask[index] = 2 * len(sketch & seen) <= len(sketch)
            seen |= sketch
    return texts.filter(keep_mask), is_toxic[keep_mask].astype(bool)


def _compute_evidence_features(marginals: np.ndarray, words: WordBatch) -> np.ndarray:
    """Return each text's log sum of squared marginals, with an intercept column of ones."""
    evidence = np.log(segment_sums(marginals**2, words.bounds) + _MIN_EVIDENCE)
    return np.column_stack([evidence, np.ones(len(evidence))])
