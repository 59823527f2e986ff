"""Write a corpus as token id matrices that a trainer can memory-map.

Each task packs the documents it reads into *shards* of several million tokens, using best-fit
decreasing as in Ding et al., "Fewer truncations improve language modeling" (2024). No shuffle is
needed. A shard is a directory of NumPy files, in which a *segment* is one piece of a document:

- ``input_ids``: one row per sequence, padded with the EOS token id;
- ``cu_seqlens``: for each sequence in turn, 0 followed by the end offsets of its segments;
- ``cu_seqlens_bounds``: the offsets of each sequence's entries in ``cu_seqlens``;
- ``position_resets``: one bit per token, set where a segment or the padding starts;
- ``segments``: for each segment in order, its ``doc_id``, ``piece`` and ``start`` in the document.

The ``manifest`` Parquet table lists the shards. Unlisted directories are left over from failed
task attempts and must be ignored.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadpace.llm.array_files import load_array, save_array
from roadpace.llm.arrays import lengths_to_offsets, offsets_to_sequence_ids
from roadpace.llm.tasks import (
    Columns,
    select_id_and_text,
    map_partitions,
    map_rows,
    iter_text_slices,
)
from roadpace.llm.tokens import TokenPieces, TokenizationSettings, compute_checksums
from roadpace.sources.scratch import materialize_to_parquet

MANIFEST_SCHEMA = "shard string, sequences long, segments long, tokens long"

_SEGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("piece", "<i4"), ("start", "<i8")]
)


class _CapacityTree:
    """Open sequences bucketed by remaining capacity and indexed by a range-maximum segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence: int, remaining: int) -> None:
        """Add a sequence with the given remaining capacity."""
        self._sequences[remaining].append(sequence)
        self._refresh(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and its remaining capacity, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        sequence = self._sequences[remaining].pop()
        self._refresh(remaining)
        return sequence, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        max_remaining = remaining if self._sequences[remaining] else 0
        while node and self._largest[node] != max_remaining:
            self._largest[node] = max_remaining
            node, max_remaining = node // 2, max(max_remaining, self._largest[node ^ 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and offset. Equal-length pieces are placed in input order."""
    sequences = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    tree, num_sequences = _CapacityTree(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        sequence, remaining = tree.take(length) or (num_sequences, capacity)
        num_sequences += sequence == num_sequences
        sequences[piece], offsets[piece] = sequence, capacity - remaining
        tree.put(sequence, remaining - length)
    return sequences, offsets


@dataclass(frozen=True)
class TokenShard:
    """The arrays of one shard. See the module docstring for the format."""

    input_ids: np.ndarray
    cu_seqlens: np.ndarray
    cu_seqlens_bounds: np.ndarray
    position_resets: np.ndarray
    segments: np.ndarray

    @classmethod
    def open(cls, shard_dir: str) -> "TokenShard":
        """Memory-map a shard's files."""
        return cls(
            *(load_array(f"{shard_dir}/{name}.npy") for name in cls.__annotations__)
        )

    def save(self, shard_dir: str) -> None:
        """Write each array to a ``.npy`` file in ``shard_dir``."""
        for name, array in vars(self).items():
            save_array(f"{shard_dir}/{name}.npy", array)

    def position_ids(self, sequence: int) -> np.ndarray:
        """Return each token's position within its segment."""
        positions = np.arange(self.input_ids.shape[1])
        resets = np.unpackbits(self.position_resets[sequence], count=len(positions))
        return positions - np.maximum.accumulate(positions * resets)


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    tokenization: TokenizationSettings,
    tokens_per_shard: int = 16_000_000,
) -> DataFrame:
    """Tokenise, pack and write every row's full text to a new directory, and return the manifest.

    Long texts are split rather than truncated. A null or empty text becomes a single EOS token.
    Duplicate rows and rows with null ids are all written. Empty input produces an empty manifest.

    Args:
        output_dir: A directory that all executors can write to.
        tokens_per_shard: A shard is flushed once it has this many tokens, which bounds task memory.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for token_ids, lengths, segments in _iter_shards(
            batches, tokenization, tokens_per_shard
        ):
            shard = _pack(token_ids, lengths, segments, tokenization)
            shard_name = uuid.uuid4().hex
            shard.save(f"{output_dir}/{shard_name}")
            counts = {"sequences": [len(shard.input_ids)], "segments": [len(segments)]}
            yield {"shard": [shard_name], **counts, "tokens": [len(token_ids)]}

    manifest = map_partitions(
        select_id_and_text(documents), write_partition, MANIFEST_SCHEMA
    )
    return materialize_to_parquet(manifest, f"{output_dir}/manifest")


def read_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the metadata of every segment, using only the written files.

    Returns:
        ``doc_id``, ``piece``, ``start``, ``length``, the ``ids_crc32`` checksum of the segment's
        token ids in the matrix, and its location: ``shard``, ``sequence`` and ``offset``.
    """

    def read_shard_segments(manifest_row: pa.RecordBatch) -> Columns:
        shard_name = manifest_row["shard"][0].as_py()
        shard = TokenShard.open(f"{input_dir}/{shard_name}")
        end_indices = np.flatnonzero(shard.cu_seqlens)
        offset = shard.cu_seqlens[end_indices - 1]
        sequence = offsets_to_sequence_ids(shard.cu_seqlens_bounds)[end_indices]
        length = shard.cu_seqlens[end_indices] - offset
        flat_offset = sequence * shard.input_ids.shape[1] + offset
        doc_id, has_id, piece, start = (
            shard.segments[field].copy() for field in _SEGMENT_DTYPE.names
        )
        return {
            "doc_id": pa.array(doc_id, mask=~has_id),
            "piece": piece,
            "start": start,
            "length": length,
            "ids_crc32": compute_checksums(
                shard.input_ids.ravel(), flat_offset, length
            ),
            "shard": [shard_name] * len(end_indices),
            "sequence": sequence,
            "offset": offset,
        }

    shard_names = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{input_dir}/manifest")
        .select("shard")
    )
    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long,"
        " shard string, sequence long, offset long"
    )
    return map_rows(
        shard_names.repartition(spark.sparkContext.defaultParallelism),
        read_shard_segments,
        schema,
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
    tokenization: TokenizationSettings,
    tokens_per_shard: int,
) -> Iterator[list[np.ndarray]]:
    """Yield the token ids, piece lengths and segment records of each shard."""
    buffer, num_tokens = [], 0
    for batch in batches:
        doc_ids, texts = batch.columns
        for row_slice in iter_text_slices(texts):
            pieces = tokenization.pieces(texts[row_slice])
            token_ids = pieces.ids.astype(tokenization.id_type())
            buffer.append(
                (
                    token_ids,
                    np.diff(pieces.bounds),
                    _build_segment_records(doc_ids[row_slice], pieces),
                )
            )
            num_tokens += len(token_ids)
            if num_tokens >= tokens_per_shard:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer, num_tokens = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _build_segment_records(doc_ids: pa.Array, pieces: TokenPieces) -> np.ndarray:
    piece_doc_ids = doc_ids.take(pieces.text)
    has_id = piece_doc_ids.is_valid().to_numpy(zero_copy_only=False)
    fields = [piece_doc_ids.fill_null(0).to_numpy(), has_id, pieces.piece, pieces.start]
    return np.asarray(np.rec.fromarrays(fields, dtype=_SEGMENT_DTYPE), _SEGMENT_DTYPE)


def _pack(
    token_ids: np.ndarray,
    lengths: np.ndarray,
    segments: np.ndarray,
    tokenization: TokenizationSettings,
) -> TokenShard:
    sequence_length = tokenization.sequence_length
    sequences, offsets = best_fit_decreasing(lengths, sequence_length)
    ends = offsets + lengths
    input_ids = np.full(
        (sequences.max() + 1, sequence_length), tokenization.end_id, token_ids.dtype
    )
    for piece, sequence, offset in zip(
        np.split(token_ids, np.cumsum(lengths)), sequences, offsets
    ):
        input_ids[sequence, offset : offset + len(piece)] = piece

    resets = np.zeros((len(input_ids), sequence_length + 1), bool)
    resets[:, 0] = resets[sequences, ends] = True
    order = np.lexsort((offsets, sequences))
    segment_counts = np.bincount(sequences)
    return TokenShard(
        input_ids=input_ids,
        cu_seqlens=np.insert(
            ends[order], lengths_to_offsets(segment_counts)[:-1], 0
        ).astype("<i4"),
        cu_seqlens_bounds=lengths_to_offsets(segment_counts + 1),
        position_resets=np.packbits(resets[:, :sequence_length], axis=1),
        segments=segments[order],
    )
