"""Tokenise texts and split the token ids into pieces that fit in a training sequence."""

import os
import zlib
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from roadpace.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from roadpace.llm.words import to_binary_array, utf8_bytes

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHE_BYTES = 24 << 20
_CHUNKS_PER_CALL = 500


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class TokenPieces:
    """The token ids of a batch of texts, split into pieces.

    Attributes:
        ids: The concatenated token ids of all pieces.
        bounds: The offsets of the pieces in ``ids``.
        text: The index of each piece's source text.
        piece: The zero-based index of each piece within its text.
        start: The token offset of each piece within its text.
    """

    ids: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    start: np.ndarray


@dataclass(frozen=True)
class TokenizationSettings:
    """Settings for tokenising texts and splitting them into pieces.

    Attributes:
        file: The path of a ``tokenizers`` JSON file, which must exist on every executor.
        end_id: The EOS token id. It is appended to every text, so an empty text has one token.
        sequence_length: The maximum number of tokens in a piece.
    """

    file: str = field(default_factory=default_tokenizer_file)
    end_id: int = 2
    sequence_length: int = 1024

    def __post_init__(self) -> None:
        if self.sequence_length < 1:
            raise ValueError("sequence_length must be positive")

    def pieces(self, texts: pa.Array) -> TokenPieces:
        """Encode texts in full, splitting those longer than ``sequence_length``.

        Only a text's first piece can be shorter than ``sequence_length``. Special token strings
        in the input are encoded as ordinary text.
        """
        token_ids, offsets = _load_encoder(self.file).encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], self.end_id)
        lengths = np.diff(offsets) + 1
        piece_counts = -(-lengths // self.sequence_length)
        text_indices = np.repeat(np.arange(len(texts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            lengths[text_indices]
            - (piece_counts[text_indices] - 1 - piece_indices) * self.sequence_length
        )
        starts = np.maximum(ends - self.sequence_length, 0)
        return TokenPieces(
            token_ids,
            lengths_to_offsets(ends - starts),
            text_indices,
            piece_indices,
            starts,
        )

    def id_type(self) -> np.dtype:
        """Return uint16 if it can hold every token id, otherwise uint32."""
        max_id = max(_load_encoder(self.file).highest_id, self.end_id)
        return np.dtype("<u2") if max_id < 2**16 else _TOKEN_ID_DTYPE


def compute_checksums(
    token_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[int]:
    """Compute the CRC-32 of each range of token ids, encoded as little-endian uint32."""
    return [
        zlib.crc32(
            token_ids[start : start + length].astype(_TOKEN_ID_DTYPE, copy=False)
        )
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]


class _Encoder:
    """Encodes each text independently. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self.highest_id = max(tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with per-text offsets."""
        decoded = [
            raw.decode(errors="replace")
            for raw in texts.cast(pa.large_binary()).to_pylist()
        ]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), _TOKEN_ID_DTYPE
        )
        return token_ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))


class _ChunkEncoder(_Encoder):
    """Encodes each distinct word once, which is several times faster and gives the same token ids.

    The byte-level pre-tokenizer always splits between a printable ASCII character and a space, and
    never looks across that boundary. Texts can therefore be split into *chunks* there, and such
    chunks can be concatenated in any order without changing their tokens.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        tokens = map(tokenizer.id_to_token, range(self.highest_id + 1))
        self._token_bytes = np.array([len(token or "") for token in tokens])

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Return whether the tokenizer is plain byte-level BPE with a token for every byte."""
        pre_tokenizer = tokenizer.pre_tokenizer
        model = tokenizer.model
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and isinstance(model, BPE)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = utf8_bytes(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        encoded = self._look_up(chunks.dictionary).take(chunks.indices)
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return encoded.values.to_numpy(), token_offsets.astype(np.int64)

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct chunks, encoding those that are not cached.

        The cache keeps the first chunks it sees, since those tend to be the frequent ones.
        """
        # Build the hash table on the requested chunks, not on the cache, to keep it small.
        matches = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        is_cache_miss = cache_indices < 0
        new_chunks = chunks.filter(is_cache_miss)
        new_ids = self._encode_chunks(new_chunks)
        token_ids = pa.concat_arrays(
            [self._known_ids.take(cache_indices[~is_cache_miss]), new_ids]
        )
        if self._known.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, new_chunks])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return token_ids.take(np.argsort(np.argsort(is_cache_miss, kind="stable")))

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Return each chunk's token ids, concatenating chunks before encoding where that is safe."""
        data, offsets = utf8_bytes(chunks)
        is_boundary = ~_safe_split_mask(data)[offsets] | run_start_mask(
            np.arange(len(offsets)) // _CHUNKS_PER_CALL
        )
        token_ids, _ = super().encode(to_binary_array(data, offsets[is_boundary]))
        return to_list_array(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag each offset from 0 to ``len(data)`` where a space follows a printable ASCII character."""
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    return is_safe


@lru_cache(maxsize=1)
def _load_encoder(file: str) -> _Encoder:
    # Disable tokenizer parallelism, since Spark allocates one core per task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(file)
    return (
        _ChunkEncoder(tokenizer)
        if _ChunkEncoder.suits(tokenizer)
        else _Encoder(tokenizer)
    )
