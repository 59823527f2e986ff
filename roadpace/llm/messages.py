"""Serialise rows of integers into compact binary messages.

A shuffled Spark row takes about twenty bytes even after compression, several times the size of the
word it represents. Jobs that shuffle every word of a corpus instead send one *message* per sender
and receiver, at about two bytes per integer. Small messages are encoded in batches, so the cost per
integer is independent of the number of receivers.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadpace.llm.arrays import (
    lengths_to_offsets,
    downcast_unsigned,
    take_unchecked,
    run_start_mask,
    iter_sequence_chunks,
)
from roadpace.llm.words import to_binary_array, utf8_bytes

_CONTINUATION_BIT = 0x80
_ROW_COUNT_DTYPE = np.dtype("<u4")
# Approximate number of rows to encode or decode at a time, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class VarintCodec:
    """Base-128 varint codec for rows of ``width`` integers in the range 0 to 2**63 - 1.

    The first ``sorted_by`` columns are delta-encoded, so each message's rows must be sorted by them.

    A message contains its row count followed by each column as *byte planes*: the lowest byte of
    every value, then the second byte of the values that have one, and so on. This lets each plane
    be processed without scanning for value boundaries.
    """

    width: int
    sorted_by: int = 0

    def pack(
        self, columns: Sequence[np.ndarray], offsets: np.ndarray | None = None
    ) -> pa.Array:
        """Encode one message per row range in ``offsets``, or a single message if it is omitted."""
        offsets = np.array([0, len(columns[0])]) if offsets is None else offsets
        return pa.concat_arrays(
            self._pack([column[chunk_slice] for column in columns], chunk_offsets)
            for chunk_slice, chunk_offsets in iter_sequence_chunks(offsets, _CHUNK_SIZE)
        )

    def unpack(
        self, messages: pa.Array | pa.ChunkedArray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Decode messages into concatenated columns and per-message row offsets."""
        data, byte_offsets = _get_message_bytes(messages)
        header_indices = np.arange(_ROW_COUNT_DTYPE.itemsize)
        offsets = lengths_to_offsets(
            data[byte_offsets[:-1, None] + header_indices]
            .view(_ROW_COUNT_DTYPE)
            .ravel()
        )
        columns = [np.empty(offsets[-1], np.int64) for _ in range(self.width)]
        payload_starts = byte_offsets[:-1] + len(header_indices)
        for chunk_slice, chunk_offsets in iter_sequence_chunks(offsets, _CHUNK_SIZE):
            starts, payload_starts = np.split(payload_starts, [len(chunk_offsets) - 1])
            read_bytes = _make_byte_reader(data, starts)
            restart_mask = _message_start_mask(chunk_offsets)
            for column_index, column in enumerate(
                column[chunk_slice] for column in columns
            ):
                column[:] = _decode_column(read_bytes, chunk_offsets)
                if column_index < self.sorted_by:
                    prefix_sums = np.cumsum(column)
                    last_restart = np.maximum.accumulate(
                        np.arange(len(column)) * restart_mask
                    )
                    np.subtract(
                        prefix_sums,
                        take_unchecked(prefix_sums - column, last_restart),
                        out=column,
                    )
                    restart_mask |= run_start_mask(column)
        return columns, offsets

    def _pack(self, columns: list[np.ndarray], offsets: np.ndarray) -> pa.Array:
        parts = [
            pack_plain(
                np.diff(offsets).astype(_ROW_COUNT_DTYPE), np.arange(len(offsets))
            )
        ]
        restart_mask = _message_start_mask(offsets)
        for column in columns[: self.sorted_by]:
            deltas = column.copy()
            deltas[1:] -= column[:-1] * ~restart_mask[1:]
            restart_mask |= run_start_mask(column)
            parts += _encode_column(deltas, offsets)
        for column in columns[self.sorted_by :]:
            parts += _encode_column(column, offsets)
        return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))


def pack_varints(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode a single unsorted column as varint messages."""
    return VarintCodec(1).pack([values], offsets)


def unpack_varints(messages: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode messages from ``pack_varints`` into a single array."""
    return VarintCodec(1).unpack(messages)[0][0]


def pack_plain(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack values into messages as raw bytes. Suitable for hashes, which compress poorly."""
    return to_binary_array(values.view(np.uint8), offsets * values.itemsize)


def unpack_plain(
    messages: pa.Array | pa.ChunkedArray, dtype: type[np.number]
) -> tuple[np.ndarray, np.ndarray]:
    """Decode messages from ``pack_plain`` into concatenated values and per-message offsets."""
    data, byte_offsets = _get_message_bytes(messages)
    values = data.view(dtype)
    return values, byte_offsets // values.itemsize


def partition_by_receiver(
    receivers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices stably sorted by receiver, the distinct receivers, and their offsets."""
    sizes = np.bincount(receivers)
    distinct = np.flatnonzero(sizes)
    return (
        np.argsort(downcast_unsigned(receivers), kind="stable"),
        distinct,
        lengths_to_offsets(sizes[distinct]),
    )


def _get_message_bytes(
    messages: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(messages, pa.ChunkedArray):
        messages = messages.combine_chunks()
    return utf8_bytes(messages)


def _message_start_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each message."""
    is_start = np.zeros(offsets[-1] + 1, bool)
    is_start[offsets] = True
    return is_start[:-1]


def _encode_column(values: np.ndarray, offsets: np.ndarray) -> Iterator[pa.Array]:
    """Yield a column's byte planes, split by message. Each byte's high bit marks continuation."""
    values = downcast_unsigned(values)
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        yield to_binary_array(
            values.astype(np.uint8) | has_more.view(np.uint8) * _CONTINUATION_BIT,
            offsets,
        )
        continuation_indices = np.flatnonzero(has_more)
        values = take_unchecked(values, continuation_indices) >> 7
        offsets = np.searchsorted(continuation_indices, offsets)


def _decode_column(
    read_bytes: Callable[[np.ndarray], np.ndarray], offsets: np.ndarray
) -> np.ndarray:
    """Read and decode the next column from its byte planes."""
    planes = []
    while offsets[-1]:
        plane = read_bytes(np.diff(offsets))
        continuation_indices = np.flatnonzero(plane >= _CONTINUATION_BIT)
        planes.append((plane, continuation_indices))
        offsets = np.searchsorted(continuation_indices, offsets)
    values = np.zeros(0, np.min_scalar_type((1 << 7 * len(planes)) - 1))
    for plane, continuation_indices in reversed(planes):
        high_bits = values
        values = np.zeros(len(plane), values.dtype)
        values[continuation_indices] = high_bits << 7
        values |= plane & 0x7F
    return values


def _make_byte_reader(
    data: np.ndarray, starts: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Create a reader with one cursor per start offset.

    Each call consumes the requested number of bytes at each cursor and returns them concatenated.
    """
    range_offsets = np.repeat(starts, 2)
    range_indices = pa.array(np.arange(0, len(range_offsets), 2))

    def read_bytes(lengths: np.ndarray) -> np.ndarray:
        range_offsets[::2] = range_offsets[1::2]
        range_offsets[1::2] += lengths
        return utf8_bytes(to_binary_array(data, range_offsets).take(range_indices))[0]

    return read_bytes
