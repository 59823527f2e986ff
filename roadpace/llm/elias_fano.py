"""A trie with Elias-Fano encoded levels that can be searched without decompressing them.

Based on Pibiri and Venturini, "Efficient data structures for massive n-gram datasets" (2017). Each
structure is serialized to a flat buffer of 64-bit words and read through views, so it can be
memory-mapped. All lookups are vectorized over arrays of queries. Sparse queries use random access,
while dense queries scan only the range they cover.
"""

from collections.abc import Sequence

import numpy as np

from roadpace.llm.arrays import lengths_to_offsets, take_unchecked, run_start_mask

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# Select lookup table: entry 8 * byte + rank is the position of the byte's set bit with that rank.
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_SELECT_IN_BYTE = (
    np.argsort(-_BYTE_BITS, axis=1, kind="stable").astype(np.uint64).ravel()
)
# Scan a range if it has at most this many values, or high bits, per query.
_SCAN_VALUES, _SCAN_BITS = 8, 32


def pack_arrays(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Pack arrays of any dtype into one buffer, padding each to a 64-bit word boundary."""
    padded = [
        np.pad(array.view(np.uint8), (0, -array.nbytes % 8)).view("<u8")
        for array in arrays
    ]
    return np.concatenate([np.array([len(padded), *map(len, padded)], "<u8"), *padded])


def unpack_arrays(buffer: np.ndarray) -> list[np.ndarray]:
    """Return a uint64 view of each array in a packed buffer."""
    count = int(buffer[0])
    return np.split(buffer[count + 1 :], np.cumsum(buffer[1:count].astype(np.int64)))


class EliasFano:
    """A non-decreasing integer sequence stored in about 2 + log2(mean gap) bits per value.

    The low bits of each value are stored verbatim. The high bits are unary coded: each bucket of
    equal high bits is a 0 followed by a 1 per value.
    """

    def __init__(self, buffer: np.ndarray):
        header, lows, self._highs, rank_directory = unpack_arrays(buffer)
        self._low_bits, self._last = header.tolist()
        self._word_at_byte = np.ndarray(lows.nbytes - 7, "<i8", lows, strides=(1,))
        self._ones_before = rank_directory.view("<u4")[: len(self._highs)].astype(
            np.int64
        )
        self._zeros_before = 64 * np.arange(len(self._highs)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty, sorted array of values from 0 to 2**56 into a buffer."""
        count, max_value = len(values), int(values[-1])
        low_bits = (max_value // count).bit_length()
        value_bytes = values.astype("<i8").view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
        highs = np.zeros((count + (max_value >> low_bits)) // 64 * 64 + 128, bool)
        highs[(values >> low_bits) + np.arange(1, count + 1)] = True
        high_words = np.packbits(highs, bitorder="little").view("<u8")
        return pack_arrays(
            [
                np.array([low_bits, max_value], "<u8"),
                np.pad(np.packbits(lows, bitorder="little"), (0, 16)),
                high_words,
                lengths_to_offsets(np.bitwise_count(high_words))[:-1].astype("<u4"),
            ]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        highs = self._select(indices, ones=True) - indices - 1
        return (highs << self._low_bits) | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self._last + 1)
        if len(targets):
            buckets = (np.array([targets.min(), targets.max()]) >> self._low_bits) + [
                0,
                1,
            ]
            start, end = self._select(buckets, ones=False) - buckets
            if 0 < end - start <= _SCAN_VALUES * len(targets):
                decoded = self[np.arange(start, end)]
                indices = np.searchsorted(decoded, targets)
                return start + indices, decoded.take(indices, mode="clip") == targets
        return self._search(targets)

    def _search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = targets >> self._low_bits
        target_lows = targets & ((1 << self._low_bits) - 1)
        start = self._select(bucket, ones=False) - bucket
        end = self._select(bucket + 1, ones=False) - bucket - 1
        # Binary search the low bits of each bucket, using decreasing power-of-two steps.
        for power in reversed(range(int((end - start).max(initial=0)).bit_length())):
            active = np.flatnonzero(end - start >= 1 << power)
            next_start = start[active] + (1 << power)
            below_target = np.flatnonzero(
                self._low(next_start - 1) < target_lows[active]
            )
            start[active[below_target]] = next_start[below_target]
        return start, (start < end) & (self._low(start) == target_lows)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        if not self._low_bits:
            return np.zeros_like(indices)
        bit_offset = indices * self._low_bits
        return self._word_at_byte[bit_offset >> 3] >> (bit_offset & 7) & (
            (1 << self._low_bits) - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return select1 (select0 if ``ones`` is false) of each rank over the high bits."""
        block_ranks = self._ones_before if ones else self._zeros_before
        if len(ranks):
            first, last = (
                np.searchsorted(block_ranks, [ranks.min(), ranks.max()], "right") - 1
            )
            if 64 * (last + 1 - first) <= _SCAN_BITS * len(ranks):
                span = self._highs[first : last + 1].view(np.uint8)
                is_set = np.unpackbits(span if ones else ~span, bitorder="little").view(
                    bool
                )
                return (
                    take_unchecked(np.flatnonzero(is_set), ranks - block_ranks[first])
                    + first * 64
                )
        word_idx = np.searchsorted(block_ranks, ranks, "right") - 1
        bits = self._highs[word_idx] if ones else ~self._highs[word_idx]
        rank = (ranks - block_ranks[word_idx]).view(np.uint64)
        # Each byte of the product holds the cumulative popcount up to and including that byte.
        counts = np.bitwise_count(bits.view(np.uint8)).view("<u8") * _BYTE_LSB_MASK
        byte_idx = np.bitwise_count(
            ((rank * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - counts) & _BYTE_MSB_MASK
        )
        shift = byte_idx.astype(np.uint64) << 3
        table_idx = (
            ((bits >> shift) & 0xFF) * 8 + rank - ((counts << 8 >> shift) & 0xFF)
        )
        return word_idx * 64 + (shift + _SELECT_IN_BYTE[table_idx.view(np.int64)]).view(
            np.int64
        )


class TrieLevel:
    """The trie nodes at one depth, sorted by parent id and then by word id.

    ``pointers`` gives each parent's range of children. ``keys`` holds each child's word id offset
    by the last key of the previous range, which makes the whole level one increasing sequence.
    """

    def __init__(self, buffer: np.ndarray):
        self._pointers, self._keys = map(EliasFano, unpack_arrays(buffer))

    @staticmethod
    def encode(
        parents: np.ndarray, word_ids: np.ndarray, parent_count: int
    ) -> np.ndarray:
        """Encode sorted, distinct (parent id, word id) pairs into a buffer."""
        gaps = np.where(
            run_start_mask(parents), word_ids + 1, np.diff(word_ids, prepend=0)
        )
        pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
        return pack_arrays(
            [EliasFano.encode(pointers), EliasFano.encode(lengths_to_offsets(gaps))]
        )

    def find(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child id for each (parent, word) pair, or -1 if absent or the parent is -1."""
        valid_idx = np.flatnonzero(parents >= 0)
        parents = take_unchecked(parents, valid_idx)
        is_run_start = run_start_mask(parents)
        bases, ends = self._ranges(
            take_unchecked(parents, np.flatnonzero(is_run_start))
        )
        run_ids = np.cumsum(is_run_start) - 1
        non_leaf_idx = np.flatnonzero(take_unchecked(ends > 0, run_ids))
        query_idx = take_unchecked(valid_idx, non_leaf_idx)
        run_ids = take_unchecked(run_ids, non_leaf_idx)
        key_idx, is_match = self._keys.successor(
            take_unchecked(bases, run_ids) + take_unchecked(word_ids, query_idx) + 1
        )
        children = np.full(len(word_ids), -1)
        children[query_idx] = (
            key_idx * (is_match & (key_idx <= take_unchecked(ends, run_ids))) - 1
        )
        return children

    def _ranges(self, parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the base key and end offset of each parent's children. Both are 0 for a leaf."""
        start, end = self._pointers[np.concatenate([parents, parents + 1])].reshape(
            2, -1
        )
        non_leaf_idx = np.flatnonzero(start < end)
        bases = np.zeros_like(start)
        bases[non_leaf_idx] = self._keys[take_unchecked(start, non_leaf_idx)]
        return bases, end * (start < end)
