"""Train a trigram language model on a corpus of any size and score documents with it.

The model is stored as sharded Elias-Fano trie files. Bigrams are hash-partitioned across the tries,
each stored with all the words that follow it. A task holds at most one trie, and no trie is
broadcast: each block of documents sends its distinct trigrams to their shards as lookup requests
and receives quantised probabilities in response.

Probabilities use Witten-Bell interpolation, where ``c`` counts training tokens::

    P(w)     = (c(w) + 1) / (N + V + 1)
    P(w|v)   = (c(vw) + K(v) P(w)) / (c(v) + K(v))
    P(w|u v) = c(uvw) / (c(uv) + T(uv)) + backoff(uv) P(w|v)

``T`` is the number of distinct successor words. The successors of a single word are spread across
all shards, so ``K(v)`` estimates a multiple of their number from ``c(v)`` using Heaps' law.
``backoff`` is the probability mass not assigned to stored trigrams. The first token of a text uses
an end token as its context.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, pmod, xxhash64

from roadpace.llm.array_files import load_array, save_array
from roadpace.llm.arrays import (
    GOLDEN_RATIO_64,
    CHUNK_SIZE,
    lengths_to_offsets,
    group_rows,
    apply_in_chunks,
    mix64,
    downcast_unsigned,
    offsets_to_sequence_ids,
    take_unchecked,
    run_start_mask,
    segment_sums,
    iter_sequence_chunks,
)
from roadpace.llm.elias_fano import TrieLevel, pack_arrays, unpack_arrays
from roadpace.llm.messages import (
    VarintCodec,
    partition_by_receiver,
    pack_varints,
    unpack_varints,
)
from roadpace.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_cogroups,
    map_groups,
    map_partitions,
    map_rows,
    choose_shard_count,
    iter_text_slices,
)
from roadpace.llm.vocabulary import (
    VOCABULARY_SCHEMA,
    WordCounts,
    encode_blocks,
    build_vocabulary,
    tokenize_into_blocks,
)
from roadpace.operators.lookup import broadcast_if_small
from roadpace.sources.scratch import ScratchSpace, materialize, materialize_to_parquet

# Quantisation step in log10 space. Each probability is stored in one byte.
QUANTUM = 0.05

_PROBABILITIES = 10 ** (-QUANTUM * np.arange(255))
_TRIGRAMS = VarintCodec(3, sorted_by=3)
_COUNTED_TRIGRAMS = VarintCodec(4, sorted_by=3)
_HEAPS_FACTOR, _HEAPS_EXPONENT = 3, 0.9
_TRIES = "shard long, shards long, file string, bigrams long, trigrams long, bytes long"
_MESSAGES = "shard long, block long, message binary"
# A message is skewed if its token count exceeds both this multiple of the block's per-shard mean
# and the minimum below.
_CROWDED_SHARE = 4
_MIN_CROWDED_TOKENS = 256
_BLOCKS_PER_MERGE = 6
# Sampling interval for range pivots, dense enough to give roughly equal-sized ranges.
_PIVOT_STEP = 64


@dataclass(frozen=True)
class LanguageModel:
    """A model persisted in a folder, with its vocabulary table and manifest of trie files."""

    folder: str
    vocabulary: DataFrame
    tries: DataFrame
    counts: WordCounts
    shards: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by ``fit_language_model``."""
        vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(
            f"{folder}/vocabulary"
        )
        tries = spark.read.schema(_TRIES).parquet(f"{folder}/manifest")
        shards = tries.agg(F.max("shards")).first()[0] or 1
        return cls(folder, vocabulary, tries, WordCounts.of(vocabulary), shards)


@dataclass(frozen=True)
class _ShardedTrigrams:
    """A block's distinct trigrams for a subset of shards, sorted within each shard.

    Attributes:
        shards: Shard ids in ascending order.
        bounds: Offsets delimiting each shard's trigrams.
        columns: The first two token ids, then the third id plus 1 (or 0 after an end token).
        counts: Number of occurrences of each trigram.
        places: Position in the block of each occurrence's middle token, grouped by trigram.
    """

    shards: np.ndarray
    bounds: np.ndarray
    columns: list[np.ndarray]
    counts: np.ndarray
    places: np.ndarray


def fit_language_model(
    documents: DataFrame,
    folder: str,
    min_trigram_count: int = 2,
    shard_tokens: int = 1_200_000,
) -> LanguageModel:
    """Fit a model on all tokens in the documents and write it to a new folder.

    Text is split on ASCII whitespace, A to Z are lower-cased, and one end token is appended per
    row. A null or empty text yields only the end token, and duplicate rows are counted each time.
    Empty input produces a model with an empty vocabulary that assigns every text probability 1.

    Args:
        folder: Output location, which must be writable by all executors.
        min_trigram_count: Pruning threshold. Less frequent trigrams are still counted, but their
            probability mass backs off to the bigram.
        shard_tokens: Approximate number of tokens per trie, which bounds memory use per task.
    """
    spark = documents.sparkSession
    with ScratchSpace(spark) as scratch:
        blocks = tokenize_into_blocks(documents, scratch)
        vocabulary = materialize_to_parquet(
            build_vocabulary(blocks, scratch), f"{folder}/vocabulary"
        )
        counts = WordCounts.of(vocabulary)
        encoded_blocks = scratch.materialize(
            encode_blocks(blocks, vocabulary, counts.distinct), "ids"
        )
        scratch.release(blocks)
        shards = choose_shard_count(spark, counts.total, shard_tokens)

        def write_trie(messages: pa.Table) -> Columns:
            packed_trie, num_bigrams, num_trigrams = _build_trie(
                *_sum_trigram_counts(messages), counts, min_trigram_count
            )
            shard = messages["shard"][0].as_py()
            relative_path = f"tries/{shard}-{uuid.uuid4().hex}.npy"
            save_array(f"{folder}/{relative_path}", packed_trie)
            stats = {
                "bigrams": [num_bigrams],
                "trigrams": [num_trigrams],
                "bytes": [packed_trie.nbytes],
            }
            return {
                "shard": [shard],
                "shards": [shards],
                "file": [relative_path],
                **stats,
            }

        tries = map_groups(
            _count_trigrams(encoded_blocks, shards), ["shard"], write_trie, _TRIES
        )
        return LanguageModel(
            folder,
            vocabulary,
            materialize_to_parquet(tries, f"{folder}/manifest"),
            counts,
            shards,
        )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each row. Duplicate rows and rows with null ids are preserved.

    Returns:
        A DataFrame with ``doc_id``, ``n_tokens`` (1 for a null or empty text), ``n_known`` (number
        of in-vocabulary tokens), ``base_score`` (the text's unigram log10 probability) and
        ``score`` (its log10 probability under the trigram model).
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        blocks = tokenize_into_blocks(documents, scratch)
        encoded_blocks = encode_blocks(blocks, model.vocabulary, model.counts.distinct)
        encoded_blocks = scratch.materialize(encoded_blocks, "ids")
        scratch.release(blocks)

        # Any task can load any trie, so Spark can split a skewed shard's requests across tasks.
        requests = (
            map_rows(
                encoded_blocks.select("block", "tokens"),
                partial(_build_lookup_requests, model.shards),
                _MESSAGES,
            )
            .join(
                broadcast_if_small(model.tries.select("shard", "file")), "shard", "left"
            )
            .withColumn("file", concat(lit(f"{model.folder}/"), "file"))
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
        )
        scores = map_cogroups(
            encoded_blocks,
            map_partitions(requests, _serve_lookup_requests, _MESSAGES),
            "block",
            partial(_score_block, model.counts, model.shards),
            "doc_id long, n_tokens long, n_known long, base_score double, score double",
        )
        return materialize(scores, "language-model-scores")


def _hash_to_shard(first: np.ndarray, second: np.ndarray, shards: int) -> np.ndarray:
    hashes = mix64(
        (first.astype(np.uint64) + 1) * GOLDEN_RATIO_64 + second.astype(np.uint64)
    )
    return ((hashes >> 32) * shards >> 32).astype(np.min_scalar_type(shards))


def _trigrams_by_shard(
    tokens: np.ndarray, shards: int, skewed: bool | None = None
) -> Iterator[_ShardedTrigrams]:
    """Yield the distinct trigrams centred on a block's tokens, a few shards at a time.

    Partitioning the token positions first keeps sorting and encoding within the CPU cache.
    ``skewed`` selects only skewed shards (True), only non-skewed shards (False), or all (None).
    """
    padded = downcast_unsigned(tokens)
    padded = np.concatenate([padded[-1:], padded, padded[:1]])
    shard = apply_in_chunks(
        partial(_hash_to_shard, shards=shards), padded[:-2], padded[1:-1]
    )
    positions_by_shard, shard_ids, offsets = _partition_positions(shard, shards, skewed)
    for chunk_slice, chunk_offsets in iter_sequence_chunks(offsets):
        positions = positions_by_shard[chunk_slice]
        first, second, third = (
            take_unchecked(padded[shift:], positions).astype(np.int64)
            for shift in range(3)
        )
        third = (third + 1) * (second != tokens[-1])
        (message_ids, *columns), order, group_offsets = group_rows(
            offsets_to_sequence_ids(chunk_offsets), first, second, third
        )
        chunk_shard_ids, shard_ids = np.split(shard_ids, [len(chunk_offsets) - 1])
        message_offsets = np.searchsorted(message_ids, np.arange(len(chunk_offsets)))
        yield _ShardedTrigrams(
            chunk_shard_ids,
            message_offsets,
            columns,
            np.diff(group_offsets),
            take_unchecked(positions, order),
        )


def _partition_positions(
    shard: np.ndarray, shards: int, skewed: bool | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if skewed is None:
        return partition_by_receiver(shard)
    skew_threshold = max(_CROWDED_SHARE * len(shard) / shards, _MIN_CROWDED_TOKENS)
    shard_mask = (np.bincount(shard) > skew_threshold) == skewed
    if shard_mask.all():
        return partition_by_receiver(shard)
    positions = np.flatnonzero(shard_mask[shard])
    order, shard_ids, offsets = partition_by_receiver(shard[positions])
    return positions[order], shard_ids, offsets


def _merge_trigrams(
    trigrams: list[np.ndarray],
) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """Range-partition trigrams by their first word and apply ``group_rows`` to each range."""
    step = CHUNK_SIZE // _PIVOT_STEP
    pivots = np.sort(trigrams[0][::_PIVOT_STEP])[step::step]
    indices_by_range, _, offsets = partition_by_receiver(
        np.searchsorted(pivots, trigrams[0])
    )
    for chunk_slice, _ in iter_sequence_chunks(offsets):
        row_indices = indices_by_range[chunk_slice]
        distinct, order, group_offsets = group_rows(
            *(take_unchecked(column, row_indices) for column in trigrams)
        )
        yield distinct, take_unchecked(row_indices, order), group_offsets


def _count_trigrams(encoded_blocks: DataFrame, shards: int) -> DataFrame:
    """Count the trigrams in each block and return the counts as messages keyed by shard.

    A very frequent bigram produces one large message in every block. These skewed messages are
    pre-aggregated in salted groups so that the bigram's shard receives only a few of them.
    """

    def count_block(skewed: bool, block: pa.RecordBatch) -> Columns:
        messages = [
            (
                chunk.shards,
                _COUNTED_TRIGRAMS.pack([*chunk.columns, chunk.counts], chunk.bounds),
            )
            for chunk in _trigrams_by_shard(
                unpack_varints(block["tokens"]), shards, skewed
            )
        ]
        return _build_message_rows(block, messages)

    def merge_counts(messages: pa.Table) -> Columns:
        merged = _COUNTED_TRIGRAMS.pack(_sum_trigram_counts(messages))
        return {
            "shard": messages["shard"][:1],
            "block": messages["block"][:1],
            "message": merged,
        }

    tokens = encoded_blocks.select("block", "tokens")
    skewed_messages = map_rows(tokens, partial(count_block, True), _MESSAGES)
    num_senders = encoded_blocks.count()
    while num_senders > _BLOCKS_PER_MERGE:
        num_senders = -(-num_senders // _BLOCKS_PER_MERGE)
        salted = skewed_messages.withColumn(
            "block", pmod(xxhash64("block"), lit(num_senders))
        )
        skewed_messages = map_groups(
            salted, ["shard", "block"], merge_counts, _MESSAGES
        )
    return map_rows(tokens, partial(count_block, False), _MESSAGES).union(
        skewed_messages
    )


def _build_message_rows(
    block: pa.RecordBatch, messages: list[tuple[np.ndarray, pa.Array]]
) -> Columns:
    """Build a block's outgoing message rows from ``(shard ids, payloads)`` chunks."""
    shards, payloads = zip(*messages)
    receivers = np.concatenate(shards)
    senders = pa.repeat(block["block"][0], len(receivers))
    return {"shard": receivers, "block": senders, "message": pa.concat_arrays(payloads)}


def _sum_trigram_counts(messages: pa.Table) -> list[np.ndarray]:
    """Return the sorted distinct trigrams in the messages with their total counts."""
    (*trigrams, counts), _ = _COUNTED_TRIGRAMS.unpack(messages["message"])
    chunks = [
        (
            *distinct,
            np.diff(
                take_unchecked(
                    lengths_to_offsets(take_unchecked(counts, row_indices)),
                    group_offsets,
                )
            ),
        )
        for distinct, row_indices, group_offsets in _merge_trigrams(trigrams)
    ]
    return list(map(np.concatenate, zip(*chunks)))


def _unigram_probability(counts: WordCounts, word_count: np.ndarray) -> np.ndarray:
    return (word_count + 1) / (counts.total + counts.distinct + 1)


def _bigram_probability(
    pair_count: np.ndarray | int, context_count: np.ndarray, unigram_prob: np.ndarray
) -> np.ndarray:
    smoothing_weight = 1 + _HEAPS_FACTOR * context_count**_HEAPS_EXPONENT
    return (pair_count + smoothing_weight * unigram_prob) / (
        context_count + smoothing_weight
    )


def _quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    steps = np.rint(-np.log10(probabilities) / QUANTUM)
    return steps.clip(0, len(_PROBABILITIES) - 1).astype(np.uint8)


def _bigram_codes(
    counts: WordCounts, first: np.ndarray, second: np.ndarray, pair_count: np.ndarray
) -> np.ndarray:
    return _quantise_probabilities(
        _bigram_probability(
            pair_count, counts[first], _unigram_probability(counts, counts[second])
        )
    )


def _build_trie(
    first: np.ndarray,
    second: np.ndarray,
    third: np.ndarray,
    count: np.ndarray,
    counts: WordCounts,
    min_trigram_count: int,
) -> tuple[np.ndarray, int, int]:
    """Return a shard's serialised trie and the number of bigrams and trigrams it stores."""
    starts = np.flatnonzero(run_start_mask(first, second))
    offsets = np.append(starts, len(count))
    first = first[starts]
    second = second[starts]
    pair_count = np.diff(lengths_to_offsets(count)[offsets])
    bigram_codes = apply_in_chunks(
        partial(_bigram_codes, counts), first, second, pair_count
    )

    frequent_indices = np.flatnonzero((count >= min_trigram_count) & (third > 0))
    bigram_indices = np.searchsorted(starts, frequent_indices, "right") - 1
    trigram_prob = (
        count[frequent_indices] / (pair_count + np.diff(offsets))[bigram_indices]
    )
    backoff = 1 - np.bincount(bigram_indices, trigram_prob, len(starts))

    is_new_root = run_start_mask(first)
    root_words = first[is_new_root]
    levels = [
        TrieLevel.encode(np.zeros_like(root_words), root_words, 1),
        TrieLevel.encode(np.cumsum(is_new_root) - 1, second, len(root_words)),
        TrieLevel.encode(bigram_indices, third[frequent_indices], len(starts)),
    ]
    # Each table starts with a 0 sentinel for missing nodes, meaning probability 0 and backoff 1.
    codes = (
        bigram_codes + 1,
        apply_in_chunks(_quantise_probabilities, backoff),
        _quantise_probabilities(trigram_prob) + 1,
    )
    tables = [np.insert(table, 0, 0) for table in codes]
    return pack_arrays([*levels, *tables]), len(starts), len(frequent_indices)


def _build_lookup_requests(shards: int, block: pa.RecordBatch) -> Columns:
    messages = [
        (chunk.shards, _TRIGRAMS.pack(chunk.columns, chunk.bounds))
        for chunk in _trigrams_by_shard(unpack_varints(block["tokens"]), shards)
    ]
    return _build_message_rows(block, messages)


@lru_cache(maxsize=1)
def _load_trie(uri: str) -> tuple[list[TrieLevel], list[np.ndarray]]:
    sections = unpack_arrays(load_array(uri))
    return list(map(TrieLevel, sections[:3])), [
        table.view(np.uint8) for table in sections[3:]
    ]


def _serve_lookup_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Serve lookup requests in per-shard batches. A shard with no training bigrams has no trie."""
    for batch in batches:
        starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy())).tolist()
        for shard_requests in (
            batch[start:end] for start, end in pairwise([*starts, len(batch)])
        ):
            uri = shard_requests["file"][0].as_py()
            for chunk_slice in iter_text_slices(shard_requests["message"], BATCH_BYTES):
                requests = shard_requests[chunk_slice]
                trigrams, offsets = _TRIGRAMS.unpack(requests["message"])
                codes = (
                    _look_up(uri, trigrams) if uri else np.zeros(offsets[-1], np.int64)
                )
                responses = pack_varints(codes, offsets)
                yield {
                    "shard": requests["shard"],
                    "block": requests["block"],
                    "message": responses,
                }


def _look_up(uri: str, trigrams: list[np.ndarray]) -> np.ndarray:
    """Return packed one-byte codes for P(v|u), backoff(uv) and the trigram term of each ``u v w``."""
    (root_level, bigram_level, trigram_level), tables = _load_trie(uri)
    results = np.empty(len(trigrams[0]), np.int32)
    for (first, second, third), row_indices, group_offsets in _merge_trigrams(trigrams):
        is_new_root = run_start_mask(first)
        root_words = np.compress(is_new_root, first)
        root_nodes = take_unchecked(
            root_level.find(np.zeros_like(root_words), root_words),
            np.cumsum(is_new_root) - 1,
        )
        bigram_nodes = bigram_level.find(root_nodes, second)
        nodes = bigram_nodes, bigram_nodes, trigram_level.find(bigram_nodes, third)
        codes = (
            take_unchecked(table, node + 1).astype(np.int32)
            for table, node in zip(tables, nodes)
        )
        packed_codes = sum(
            code << 8 * byte_index for byte_index, code in enumerate(codes)
        )
        results[row_indices] = np.repeat(packed_codes, np.diff(group_offsets))
    return results


def _score_block(
    counts: WordCounts, shards: int, block: pa.Table, answers: pa.Table
) -> Columns:
    tokens = unpack_varints(block["tokens"])
    lengths = unpack_varints(block["lengths"])
    codes = _align_codes_to_tokens(
        tokens, shards, unpack_varints(answers.sort_by("shard")["message"])
    )
    word_count = apply_in_chunks(counts.__getitem__, tokens)
    base_scores = apply_in_chunks(
        lambda count: np.log10(_unigram_probability(counts, count)), word_count
    )
    context = np.roll(codes, 1), np.roll(word_count, 1)
    scores = apply_in_chunks(
        partial(_log_probability, counts), codes, word_count, *context
    )
    offsets = lengths_to_offsets(lengths)
    return {
        "doc_id": block["doc_ids"][0].values,
        "n_tokens": lengths,
        "n_known": segment_sums(word_count > 0, offsets),
        "base_score": segment_sums(base_scores, offsets),
        "score": segment_sums(scores, offsets),
    }


def _align_codes_to_tokens(
    tokens: np.ndarray, shards: int, answers: np.ndarray
) -> np.ndarray:
    """Map lookup responses back to token positions.

    Responses have no keys, so they must follow the request order of ``_build_lookup_requests``.
    """
    codes = np.empty(len(tokens), np.int32)
    for chunk in _trigrams_by_shard(tokens, shards):
        chunk_codes, answers = np.split(answers, [len(chunk.counts)])
        codes[chunk.places] = np.repeat(chunk_codes.astype(np.int32), chunk.counts)
    return codes


def _log_probability(
    counts: WordCounts,
    codes: np.ndarray,
    word_count: np.ndarray,
    context_codes: np.ndarray,
    context_count: np.ndarray,
) -> np.ndarray:
    """Compute each token's log10 probability from its own and the previous token's codes and count."""
    decode_table = np.append(0.0, _PROBABILITIES)
    bigram_prob = decode_table.take(codes & 0xFF)
    trigram_prob = decode_table.take(context_codes >> 16)
    unseen = np.flatnonzero(bigram_prob == 0)
    bigram_prob[unseen] = _bigram_probability(
        0, context_count[unseen], _unigram_probability(counts, word_count[unseen])
    )
    return np.log10(
        trigram_prob + _PROBABILITIES.take(context_codes >> 8 & 0xFF) * bigram_prob
    )
