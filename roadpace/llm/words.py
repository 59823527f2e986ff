"""Tokenise batches of texts into words by operating directly on their UTF-8 bytes."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WordRule = Callable[[np.ndarray], np.ndarray]


def not_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of lowercase ASCII letters, digits and non-ASCII bytes."""
    return (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )


def alphabetic(data: np.ndarray) -> np.ndarray:
    """Return a mask of lowercase ASCII letters and non-ASCII bytes, except common punctuation."""
    is_word_byte = _in_char_range(data, "a", "z") | (data >= 0x80)
    # UTF-8 lead bytes and sequence lengths for U+0080 to U+00BF and U+2000 to U+2FFF.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        punctuation_indices = np.flatnonzero(data == lead_byte)[:, None] + np.arange(
            length
        )
        is_word_byte.put(punctuation_indices, False, mode="clip")
    return is_word_byte


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded, ASCII-lowercased words of a batch of texts.

    Attributes:
        distinct: The unique words in the batch.
        codes: The index into ``distinct`` of each word, in text order.
        bounds: The offsets of each text's words in ``codes``.
        edges: The start (inclusive) and end (exclusive) byte offsets of each word in ``data``.
        data: The concatenated bytes of all texts.
        byte_bounds: The byte offsets of each text in ``data``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    data: np.ndarray
    byte_bounds: np.ndarray

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each run of true ``mask`` values in a text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
            mask & ~continues_run[1:]
        )

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based start and end code point offsets of each word run in its text."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self.byte_bounds[self.text_of(first)],
                self.edges[first, 0],
                self.edges[last, 1],
            )
        )
        return start - text_start, end - text_start


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across processes."""
    digests = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(words))


def split_words(texts: pa.Array, rule: WordRule) -> WordBatch:
    """Split texts into maximal runs of bytes matching ``rule``. Texts must not be null."""
    texts = pc.ascii_lower(texts.cast(pa.string()))
    # Prepend a space to each text so that words do not merge across text boundaries.
    data, byte_offsets = utf8_bytes(pc.binary_join_element_wise("", texts, " "))
    is_word_byte = rule(data)
    word_spans = np.flatnonzero(
        np.diff(is_word_byte, prepend=False, append=False)
    ).reshape(-1, 2)
    words_and_separators = to_binary_array(data, np.append(word_spans, len(data)))
    encoded = words_and_separators.take(
        np.arange(0, word_spans.size, 2)
    ).dictionary_encode()
    word_offsets = np.searchsorted(word_spans[:, 0], byte_offsets)
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_offsets,
        word_spans,
        data,
        byte_offsets + 1,
    )
