"""NumPy helpers for ragged arrays: many short sequences stored in one flat array.

An *offsets* array holds the start index of each sequence, followed by the total length.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
# Chunks of this many rows fit in the CPU cache, which makes processing several times faster.
CHUNK_SIZE = 1 << 14


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values bijectively, so that each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence. Empty sequences sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` without the cost of bounds checks. Indices must be in range."""
    return values.take(indices, mode="clip")


def apply_in_chunks(
    function: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Apply a row-wise function to ``CHUNK_SIZE`` rows at a time and concatenate the results."""
    starts = range(0, max(len(columns[0]), 1), CHUNK_SIZE)
    return np.concatenate(
        [
            function(*(column[start : start + CHUNK_SIZE] for column in columns))
            for start in starts
        ]
    )


def iter_sequence_chunks(
    offsets: np.ndarray, chunk_size: int = CHUNK_SIZE
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the element slice and chunk-relative offsets for each chunk of whole sequences.

    A chunk exceeds ``chunk_size`` by at most one sequence. Empty input yields one empty chunk.
    """
    chunk_starts = np.flatnonzero(run_start_mask(offsets[:-1] // chunk_size)).tolist()
    for start, end in pairwise([0, *chunk_starts[1:], len(offsets) - 1]):
        yield slice(offsets[start], offsets[end]), offsets[start : end + 1] - offsets[
            start
        ]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign an integer code to each distinct row of the columns, in sorted order.

    Values must be non-negative integers whose product with the row count fits in 63 bits.

    Returns:
        The index of one occurrence of each distinct row, and the code of every row.
    """
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(key.max(initial=0)) + 1) * radix >= 2**63:
            key = factorize_rows(key)[1]
        key *= radix
        key += column
    order = np.argsort(key)
    is_run_start = run_start_mask(key[order])
    key[order] = np.cumsum(is_run_start) - 1
    return np.compress(is_run_start, order), key


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative 64-bit integers.

    Sorting values is much faster than an argsort, so this uses a least-significant-digit radix
    sort. Each row's bits are split into digits that leave the low bits free for a row index.
    """
    order = indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    digits, used_bits = [], 64
    for column in reversed(columns):
        bit_offset = 0
        column_bits = int(column.max(initial=0)).bit_length()
        while bit_offset < column_bits:
            if used_bits >= 64:
                digits.append(np.zeros(len(indices), np.uint64))
                used_bits = index_bits
            digits[-1] |= column.view(np.uint64) >> bit_offset << used_bits
            bit_offset, used_bits = (
                bit_offset + 64 - used_bits,
                used_bits + column_bits - bit_offset,
            )
    for digit in digits:
        keys = digit if order is indices else take_unchecked(digit, order)
        keys |= indices.view(np.uint64)
        keys.sort()
        keys &= (1 << index_bits) - 1
        order = (
            keys.view(np.int64)
            if order is indices
            else take_unchecked(order, keys.view(np.int64))
        )
    return order


def group_rows(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the sorted distinct rows, the ``argsort_rows`` order, and group offsets into it."""
    order = argsort_rows(*columns)
    columns = [take_unchecked(column, order) for column in columns]
    starts = np.flatnonzero(run_start_mask(*columns))
    return (
        [take_unchecked(column, starts) for column in columns],
        order,
        np.append(starts, len(order)),
    )


def sort_and_deduplicate(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning the new values and offsets."""
    values = values.copy()
    for sequence in np.split(values, offsets[1:-1]):
        sequence.sort()
    keep_mask = run_start_mask(values)
    keep_mask[offsets[offsets < len(values)]] = True
    return values[keep_mask], lengths_to_offsets(segment_sums(keep_mask, offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
