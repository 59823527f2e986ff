"""Build a frequency-ranked vocabulary and encode a corpus as word ids.

The vocabulary grows with the corpus, so it is kept as a table sharded by word. Documents are
batched into *blocks* of a few megabytes, and each block sends one lookup request per shard for its
distinct words. Words are identified by a 63-bit hash.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from roadpace.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    factorize_rows,
    group_rows,
    downcast_unsigned,
    take_unchecked,
)
from roadpace.llm.messages import (
    partition_by_receiver,
    pack_varints,
    pack_plain,
    unpack_varints,
    unpack_plain,
)
from roadpace.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_cogroups,
    map_groups,
    map_rows,
    map_texts,
    choose_shard_count,
)
from roadpace.llm.words import not_blank, split_words, hash_words
from roadpace.operators.ordered import sum_before, with_running_aggregates
from roadpace.sources.scratch import ScratchSpace

VOCABULARY_SCHEMA = "word long, count long, word_id long"

_TEXTS_SCHEMA = "doc_ids array<long>, lengths binary, tokens binary"
_END_TOKEN = 0
_WORDS_PER_SHARD = 1_000_000
# The top words cover most tokens, so their counts use a lookup array instead of a binary search.
_NUM_COMMON_WORDS = 1 << 16


@dataclass(frozen=True)
class WordCounts:
    """A mapping from word id to count that is compact enough to send to every task.

    Ids are ordered by descending frequency, so ids with equal counts form a contiguous range. A
    corpus of N tokens has at most sqrt(2N) distinct counts. The id after the last represents all
    out-of-vocabulary words and has count 0.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame) -> "WordCounts":
        """Build the mapping from a DataFrame with a ``count`` per word."""
        histogram = (
            word_counts.groupBy("count").agg(count("*").alias("words")).toArrow()
        )
        histogram = histogram.sort_by([("count", "descending")])
        return cls(
            lengths_to_offsets(histogram["words"].to_numpy()),
            np.append(histogram["count"], 0),
        )

    @property
    def distinct(self) -> int:
        """The vocabulary size, which is also the id for out-of-vocabulary words."""
        return int(self.first_ids[-1])

    @property
    def total(self) -> int:
        """The total number of tokens."""
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def __getitem__(self, word_ids: np.ndarray) -> np.ndarray:
        counts = self._common.take(word_ids, mode="clip")
        rare_indices = np.flatnonzero(word_ids >= _NUM_COMMON_WORDS)
        counts[rare_indices] = self._search(word_ids[rare_indices])
        return counts

    @cached_property
    def _common(self) -> np.ndarray:
        return self._search(np.arange(_NUM_COMMON_WORDS))

    def _search(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, word_ids, "right") - 1]


def tokenize_into_blocks(documents: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Tokenise each document on whitespace and append an end token.

    Each row is a ``block`` with its ``doc_ids`` and their ``lengths``, its sorted, distinct
    ``words`` and their ``counts``, and its ``tokens``. Tokens are block-local ids assigned in order
    of first occurrence, which keeps the varints of frequent words short. ``ranks`` maps each local
    id to its index in ``words``.
    """

    def tokenize_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        words = split_words(texts, not_blank)
        hashes = np.append(_END_TOKEN, (hash_words(words.distinct) >> 1).view(np.int64))
        unique_indices, ranks = factorize_rows(hashes)
        tokens = np.insert(words.codes + 1, words.bounds[1:], 0)
        return {
            "doc_ids": to_list_array(doc_ids, np.array([0, len(doc_ids)])),
            "lengths": pack_varints(np.diff(words.bounds) + 1),
            "tokens": pack_varints(tokens),
            "ranks": pack_varints(ranks),
            "words": pack_plain(
                hashes[unique_indices], np.array([0, len(unique_indices)])
            ),
            "counts": pack_varints(
                np.bincount(ranks, np.bincount(tokens)).astype(np.int64)
            ),
            "word_count": [len(unique_indices)],
        }

    schema = (
        f"{_TEXTS_SCHEMA}, ranks binary, words binary, counts binary, word_count long"
    )
    blocks = map_texts(documents, tokenize_batch, schema, BATCH_BYTES)
    return scratch.materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "word-blocks"
    )


def build_vocabulary(blocks: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and ``word_id`` (0 is the most frequent)."""

    def sum_word_counts(messages: pa.Table) -> Columns:
        (words,), order, group_offsets = group_rows(
            unpack_plain(messages["words"], np.int64)[0]
        )
        counts = take_unchecked(
            downcast_unsigned(unpack_varints(messages["counts"])), order
        )
        return {
            "word": words,
            "count": np.diff(lengths_to_offsets(counts)[group_offsets]),
        }

    shard_width = _shard_width(blocks, known_words=0)
    messages = _words_by_shard(blocks, shard_width, with_counts=True)
    word_counts = map_groups(
        messages, ["shard"], sum_word_counts, "word long, count long"
    )
    word_counts = scratch.materialize(word_counts, "word-counts")
    summary = WordCounts.of(word_counts)
    first_id_by_count = pa.table(
        {"count": summary.counts, "first_id": summary.first_ids}
    )
    shard = expr(f"word div {shard_width}")
    return (
        with_running_aggregates(
            word_counts, ["count"], ["word"], shard, rank=sum_before(lit(1))
        )
        .join(
            broadcast(blocks.sparkSession.createDataFrame(first_id_by_count)), "count"
        )
        .select("word", "count", (col("first_id") + col("rank")).alias("word_id"))
    )


def encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Replace the block-local ids in ``tokens`` with vocabulary word ids."""

    def look_up_word_ids(requests: pa.Table, entries: pa.Table) -> Columns:
        entries = entries.sort_by("word")
        vocab_words = np.append(entries["word"], -1)
        word_ids = np.append(entries["word_id"], unknown_id)
        words, offsets = unpack_plain(requests["words"], np.int64)
        indices = np.searchsorted(vocab_words[:-1], words)
        packed_ids = pack_varints(
            np.where(vocab_words[indices] == words, word_ids[indices], unknown_id),
            offsets,
        )
        return {
            "block": requests["block"],
            "shard": requests["shard"],
            "word_ids": packed_ids,
        }

    def encode_block(block: pa.Table, responses: pa.Table) -> Columns:
        word_ids = downcast_unsigned(
            unpack_varints(responses.sort_by("shard")["word_ids"])
        )
        tokens = take_unchecked(
            word_ids[unpack_varints(block["ranks"])], unpack_varints(block["tokens"])
        )
        return dict(zip(block.column_names, block.columns)) | {
            "tokens": pack_varints(tokens)
        }

    shard_width = _shard_width(blocks, known_words=unknown_id)
    responses = map_cogroups(
        _words_by_shard(blocks, shard_width),
        vocabulary.select(
            expr(f"word div {shard_width}").alias("shard"), "word", "word_id"
        ),
        "shard",
        look_up_word_ids,
        "block long, shard long, word_ids binary",
    )
    return map_cogroups(
        blocks.select("block", "doc_ids", "lengths", "tokens", "ranks"),
        responses,
        "block",
        encode_block,
        f"block long, {_TEXTS_SCHEMA}",
    )


def _shard_width(blocks: DataFrame, known_words: int) -> int:
    """Return the size of the hash range covered by each shard."""
    num_block_words = blocks.agg(zeroifnull(F.sum("word_count"))).first()[0]
    return (2**63 - 1) // choose_shard_count(
        blocks.sparkSession, num_block_words + known_words, _WORDS_PER_SHARD
    )


def _words_by_shard(
    blocks: DataFrame, shard_width: int, with_counts: bool = False
) -> DataFrame:
    def partition_words(block: pa.RecordBatch) -> Columns:
        words, _ = unpack_plain(block["words"], np.int64)
        _, shards, offsets = partition_by_receiver(words // shard_width)
        block_ids = pa.repeat(block["block"][0], len(shards))
        messages = {
            "shard": shards,
            "block": block_ids,
            "words": pack_plain(words, offsets),
        }
        if with_counts:
            messages["counts"] = pack_varints(unpack_varints(block["counts"]), offsets)
        return messages

    payload_columns = ["words", "counts"] if with_counts else ["words"]
    schema = ", ".join(
        ["shard long, block long", *(f"{name} binary" for name in payload_columns)]
    )
    return map_rows(blocks.select("block", *payload_columns), partition_words, schema)
