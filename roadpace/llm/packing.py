"""Pack a corpus into as few training sequences as possible, without truncation.

A single packing plan is computed from the histogram of piece lengths, which has at most one entry
per length. Pieces of equal length are interchangeable, so each is assigned a slot by its rank within
that length. Only piece metadata is shuffled, unless token ids are requested.
"""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from roadpace.llm.arrays import to_list_array
from roadpace.llm.linear_grouping import PackingPattern, plan_packing
from roadpace.llm.tasks import Columns, map_texts
from roadpace.llm.tokens import TokenizationSettings, compute_checksums
from roadpace.operators.ordered import sum_before, with_running_aggregates
from roadpace.sources.scratch import ScratchSpace, materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_PIECES_PER_BLOCK_BITS = 20
_MIN_BLOCK_BITS = 8


def split_into_pieces(
    documents: DataFrame, tokenization: TokenizationSettings, with_ids: bool = False
) -> DataFrame:
    """Tokenise each row's full text and split it into pieces that fit within a sequence.

    A null or empty text yields one piece containing only the end token. Duplicate rows and rows
    with null ids each produce their own pieces.

    Returns:
        A DataFrame with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset within
        the text), ``length``, ``ids_crc32`` and, if ``with_ids`` is set, the token ``ids``.
    """

    def split_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        pieces = tokenization.pieces(texts)
        lengths = np.diff(pieces.bounds)
        return {
            "doc_id": doc_ids.take(pieces.text),
            "piece": pieces.piece,
            "start": pieces.start,
            "length": lengths,
            "ids_crc32": compute_checksums(pieces.ids, pieces.bounds[:-1], lengths),
            "ids": to_list_array(pieces.ids.view(np.int32), pieces.bounds),
        }

    return map_texts(
        documents,
        split_batch,
        _PIECES_SCHEMA + (", ids array<int>" if with_ids else ""),
    )


def pack_documents(
    documents: DataFrame,
    tokenization: TokenizationSettings,
    with_ids: bool = False,
    groups: int = 512,
    small_item_ratio: float = 0.25,
) -> DataFrame:
    """Assign each row of ``split_into_pieces`` a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are assigned in
    hash order, so the result does not depend on partitioning. Empty input produces no sequences.
    See ``plan_packing`` for ``groups`` and ``small_item_ratio``.
    """
    spark = documents.sparkSession
    with ScratchSpace(spark) as scratch:
        pieces = scratch.materialize(
            split_into_pieces(documents, tokenization, with_ids), "pieces"
        )
        histogram = dict(pieces.groupBy("length").count().collect())
        patterns = plan_packing(
            histogram, tokenization.sequence_length, groups, small_item_ratio
        )

        # The data is skewed towards full-length pieces, so rank each length across many blocks.
        max_count = max(histogram.values(), default=0)
        block_bits = max(
            max_count.bit_length() - _PIECES_PER_BLOCK_BITS, _MIN_BLOCK_BITS
        )
        ranked = with_running_aggregates(
            pieces.withColumn("draw", xxhash64("doc_id", "piece", "ids_crc32")),
            ["length"],
            ["draw", "doc_id", "piece"],
            shiftright("draw", 64 - block_bits),
            rank=sum_before(lit(1)),
        )
        sequence_id = expr("first_sequence + (rank - first_rank) div per_sequence")
        offset = expr("first_offset + (rank - first_rank) % per_sequence * length")
        packed = (
            ranked.join(broadcast(_build_slot_table(spark, patterns)), "length")
            .filter(
                (col("rank") >= col("first_rank")) & (col("rank") < col("end_rank"))
            )
            .select(
                *pieces.columns,
                sequence_id.alias("sequence_id"),
                offset.alias("offset")
            )
        )
        return materialize(packed, "packed")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with token ``ids`` and piece ``lengths``.

    The pieces must have been packed with ``with_ids=True``.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_slot_table(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table mapping each length's rank ranges to sequences and offsets.

    Like the packing plan, the table does not grow with the corpus.
    """
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for lengths, num_sequences in patterns:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * num_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
