"""Extract word shingle sets from a batch of texts.

Words are split on ASCII whitespace, and only A-Z is lowercased. A shingle is ``size`` consecutive
words, or all the words of a shorter text. A text with no words has no shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from roadpace.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    factorize_rows,
    mix64,
    concat_ranges,
    sort_and_deduplicate,
)
from roadpace.llm.words import not_blank, split_words, hash_words


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
    words = split_words(texts, not_blank)
    columns, offsets = _sliding_windows(
        hash_words(words.distinct)[words.codes], words.bounds, size
    )
    hashes = next(columns)
    for column in columns:
        hashes = hashes * GOLDEN_RATIO_64 + column
    return sort_and_deduplicate(mix64(hashes), offsets)


def factorize_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``hash_shingles``, but return collision-free codes that are only valid within this batch."""
    words = split_words(texts, not_blank)
    columns, offsets = _sliding_windows(words.codes + 1, words.bounds, size)
    return sort_and_deduplicate(factorize_rows(*columns)[1], offsets)


def _sliding_windows(
    values: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return one column per shingle position, zero-padded for short texts, and per-text offsets."""
    lengths = np.diff(offsets)
    window_counts = np.where(lengths > 0, np.maximum(lengths - size + 1, 1), 0)
    padded = np.insert(values, np.repeat(offsets[1:], size - 1), 0)
    starts = concat_ranges(
        offsets[:-1] + (size - 1) * np.arange(len(lengths)), window_counts
    )
    return (padded[position:][starts] for position in range(size)), lengths_to_offsets(
        window_counts
    )
