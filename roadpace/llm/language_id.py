"""Hierarchical language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over the byte n-grams
of a text's words. The SVMs within a family are trained only on that family's examples, so they
learn the features that distinguish related languages rather than those they share.

Voting picks a class even for out-of-distribution text, so the score is scaled by the fraction of
the text's letters that belong to a script seen in training.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from roadpace.llm.arrays import to_struct_array, concat_ranges, segment_sums
from roadpace.llm.tasks import make_text_udf, iter_text_slices
from roadpace.llm.training import SampleLimits, sample_labelled_texts, fit_platt_scaling
from roadpace.llm.words import alphabetic, split_words, utf8_bytes

UNDETERMINED = "und"

# Groups of related languages, by ISO 639-1 code. Any other language is a family of its own.
FAMILIES: Mapping[str, Collection[str]] = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 16
_MAX_NGRAM_SIZE = 4
# Knuth's multiplier for hashing 32-bit values.
_HASH_MULTIPLIER = np.uint32(2654435761)
_SVM_COST = 10.0
_EPOCHS = 12
_PHRASE_WORDS = 4
_NUM_CODE_POINTS = 0x110000
# Approximate a script by the code point blocks that exceed a minimum share of a language's letters.
_BLOCK_BITS = 7
_MIN_BLOCK_SHARE = 0.001

SparseVector = tuple[np.ndarray, np.ndarray]


class _HashedNgrams:
    """Hashed n-gram features for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, alphabetic)
        self._codes = words.codes
        self._bounds = words.bounds
        data, offsets = utf8_bytes(words.distinct)
        # Pad each word with a space on both sides. N-grams are truncated at the trailing space.
        padded = np.insert(data, np.repeat(offsets, 2)[1:-1], 0x20).astype(np.uint32)
        self._word_bounds = offsets + 2 * np.arange(len(offsets))
        ngrams, feature_rows = padded, []
        for length in range(1, _MAX_NGRAM_SIZE + 1):
            hashed = (ngrams + length) * _HASH_MULTIPLIER
            feature_rows.append(
                ((hashed ^ (hashed >> 15)) * _HASH_MULTIPLIER) >> (32 - _FEATURE_BITS)
            )
            suffixes = np.roll(ngrams, -1)
            suffixes[self._word_bounds[1:] - 1] = 0
            ngrams = suffixes << 8 | padded
        self._features = np.array(feature_rows, np.intp)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of the weights and each text's vector over sqrt(word count)."""
        return self._margins_within(self._bounds, weights)

    def phrase_margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the margin of each chunk of ``_PHRASE_WORDS`` consecutive words in the batch."""
        starts = np.arange(0, len(self._codes), _PHRASE_WORDS)
        return self._margins_within(np.append(starts, len(self._codes)), weights)

    def _margins_within(self, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
        word_scores = segment_sums(
            sum(weights[row] for row in self._features), self._word_bounds
        )
        total = segment_sums(
            (word_scores / np.diff(self._word_bounds))[self._codes], offsets
        )
        return total / np.sqrt(np.maximum(np.diff(offsets), 1))

    def counts(self) -> list[SparseVector]:
        """Return a sparse count vector per text, weighting words equally regardless of length."""
        lengths, vectors = np.diff(self._word_bounds), []
        for codes in np.split(self._codes, self._bounds[1:-1]):
            ngrams = self._features[
                :, concat_ranges(self._word_bounds[codes], lengths[codes])
            ]
            ngram_weights = np.tile(
                np.repeat(1 / lengths[codes], lengths[codes]), _MAX_NGRAM_SIZE
            )
            counts = np.bincount(ngrams.ravel(), ngram_weights)
            features = np.flatnonzero(counts > 0)
            vectors.append(
                (features.astype(np.uint16), counts[features].astype(np.float32))
            )
        return vectors


@dataclass(frozen=True)
class _Vote:
    """A one-vs-one classifier with a weight vector for each pair of classes.

    Margins are calibrated to log odds, and a positive margin favours the pair's first class.
    """

    classes: np.ndarray
    weights: Sequence[np.ndarray]

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> "_Vote":
        classes = np.unique(labels)
        pair_masks = (np.isin(labels, pair) for pair in combinations(classes, 2))
        return cls(
            classes,
            [
                _fit_svm(texts.filter(mask), labels[mask] == labels[mask].min())
                for mask in pair_masks
            ],
        )

    def decide(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class and its probability, breaking ties by probability."""
        votes = np.zeros((len(self.classes), len(texts)))
        odds_against = np.zeros_like(votes)
        ngrams = _HashedNgrams(texts) if self.weights else None
        for (first, second), weights in zip(
            combinations(range(len(votes)), 2), self.weights
        ):
            margin = ngrams.margins(weights).clip(-30, 30)
            votes[first] += margin >= 0
            votes[second] += margin < 0
            odds_against[first] += np.exp(-margin)
            odds_against[second] += np.exp(margin)
        probability = 1 / (1 + odds_against)
        best_idx = np.argmax(2 * votes + probability, axis=0)
        return self.classes[best_idx], probability[best_idx, np.arange(len(texts))]


def _fit_svm(texts: pa.Array, is_positive: np.ndarray) -> np.ndarray:
    """Fit a binary SVM and return weights that apply directly to unscaled counts."""
    vectors = [
        vector
        for batch in iter_text_slices(texts)
        for vector in _HashedNgrams(texts[batch]).counts()
    ]
    totals = np.ones(1 << _FEATURE_BITS)
    for features, counts in vectors:
        totals[features] += counts
    # Downweight frequent features so unigrams don't dominate rarer, more informative long n-grams.
    scale = totals**-0.35
    for features, counts in vectors:
        counts *= scale[features]
        counts /= max(np.linalg.norm(counts), 1e-9)
    weights = (_solve_svm_dual(vectors, is_positive) * scale).astype(np.float32)
    return weights * np.float32(_fit_log_odds_scale(texts, is_positive, weights))


def _fit_log_odds_scale(
    texts: pa.Array, is_positive: np.ndarray, weights: np.ndarray
) -> float:
    """Fit the Platt scaling factor that converts an SVM's margins to log odds.

    Calibration uses short phrases. Full texts are rarely ambiguous, so they say little about how
    reliable the small margin of a short text is.
    """
    pos_margins, neg_margins = (
        np.concatenate(
            [
                _HashedNgrams(subset[batch]).phrase_margins(weights)
                for batch in iter_text_slices(subset)
            ]
        )
        for subset in (texts.filter(is_positive), texts.filter(~is_positive))
    )
    margins = np.append(pos_margins, neg_margins).astype(float)
    (slope,) = fit_platt_scaling(
        margins[:, None], np.arange(len(margins)) < len(pos_margins)
    )
    return max(slope, 1e-6)


def _solve_svm_dual(vectors: list[SparseVector], is_positive: np.ndarray) -> np.ndarray:
    """Minimise the squared hinge loss over unit-norm vectors by dual coordinate descent.

    Based on Hsieh et al., "A dual coordinate descent method for large-scale linear SVM" (2008).
    """
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = np.zeros(len(vectors))
    signs = np.where(is_positive, 1.0, -1.0)
    regularization = 1 / (2 * _SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(vectors)):
            features, values = vectors[i]
            neg_gradient = (
                1 - signs[i] * (weights[features] @ values) - regularization * duals[i]
            )
            step = max(neg_gradient / (1 + regularization), -duals[i])
            if step:
                duals[i] += step
                weights[features] += step * signs[i] * values
    return weights


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier, per-family language classifiers and a mask of known code point blocks.

    Each pairwise SVM takes 256 KB.
    """

    families: _Vote
    within: Mapping[str, _Vote]
    known_blocks: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the ``lang_pred`` and ``score`` of the full text."""
        return make_text_udf(
            self._identify, "struct<lang_pred: string, score: double>"
        )(text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(_has_letter(texts))
        if self.within and len(valid_idx):
            families, scores[valid_idx] = self.families.decide(texts.take(valid_idx))
            for family in set(families):
                row_idx = valid_idx[families == family]
                languages[row_idx], probability = self.within[family].decide(
                    texts.take(row_idx)
                )
                scores[row_idx] *= probability
            for i, blocks in enumerate(_iter_letter_blocks(texts)):
                scores[i] *= np.count_nonzero(self.known_blocks[blocks]) / max(
                    len(blocks), 1
                )
        return to_struct_array(lang_pred=pa.array(languages, pa.string()), score=scores)


def fit_language_identifier(
    documents: DataFrame,
    families: Mapping[str, Collection[str]] = FAMILIES,
    sample_limits: SampleLimits = SampleLimits(rows=3_000, text_bytes=8 << 20),
) -> LanguageIdentifier:
    """Fit an identifier on the ``text`` and ``lang`` columns of a bounded sample of documents.

    Rows with a null id, a null language or no letters are excluded. If no rows remain, the
    identifier has no languages and labels every text as undetermined.
    """
    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    texts, languages = sample_labelled_texts(documents, labels, sample_limits)
    texts, languages = texts.filter(_has_letter(texts)), languages[_has_letter(texts)]
    lang_to_family = {
        language: name for name, members in families.items() for language in members
    }
    family_labels = np.array(
        [lang_to_family.get(language, language) for language in languages], object
    )
    classifiers_by_family = {
        name: _Vote.fit(
            texts.filter(family_labels == name), languages[family_labels == name]
        )
        for name in set(family_labels)
    }
    return LanguageIdentifier(
        _Vote.fit(texts, family_labels),
        classifiers_by_family,
        _find_known_blocks(texts, languages),
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Predict each row's language from its full text alone. Duplicate rows and null ids are kept.

    Returns:
        ``doc_id``; ``lang_pred``, with exact ties going to the name that sorts first; and
        ``score``, the joint probability of the family and language times the fraction of letters
        in a known script. A text that is null or has no letters gets ``und`` with score 0.
    """
    predictions = documents.select(
        "doc_id", identifier.identify("text").alias("identified")
    )
    return predictions.select("doc_id", "identified.*")


def filter_by_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows that score at least ``min_score`` for one of ``languages`` (any language if None).

    Texts that are null or have no letters are always dropped. An identifier with no trained
    languages cannot classify the remaining texts, so all of them are kept.
    """
    if not identifier.within:
        return documents.filter(col("text").rlike(r"\p{L}"))
    lang_pred = col("identified.lang_pred")
    is_allowed = (
        lang_pred != UNDETERMINED if languages is None else lang_pred.isin(*languages)
    )
    return (
        documents.select(
            struct("*").alias("row"), identifier.identify("text").alias("identified")
        )
        .filter(is_allowed & (col("identified.score") >= min_score))
        .select("row.*")
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _find_known_blocks(texts: pa.Array, languages: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the code point blocks used by at least one of the languages."""
    is_known = np.zeros(_NUM_CODE_POINTS >> _BLOCK_BITS, bool)
    for language in set(languages):
        language_blocks = _iter_letter_blocks(texts.filter(languages == language))
        counts = sum(
            np.bincount(blocks, minlength=len(is_known)) for blocks in language_blocks
        )
        is_known |= counts > _MIN_BLOCK_SHARE * counts.sum()
    return is_known


def _iter_letter_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield one array per text with the code point block of each letter."""
    for text in texts.cast(pa.large_binary()):
        code_points = np.frombuffer(
            text.as_py().decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        yield code_points[_get_letter_mask()[code_points]] >> _BLOCK_BITS


@cache
def _get_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(_NUM_CODE_POINTS, dtype="<u4").view("<U1"))
