"""Candidate generation for set similarity joins, based on partitioning the element universe.

Follows Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins"
(2015). Two sets with a Jaccard similarity of at least ``t`` differ in at most
``H = (1 - t) / t * s`` elements, where ``s`` is the size of the smaller set. Elements are hashed
into *segments*, whose number depends on the size *band* of the smaller set. Each set allocates
``H + 1`` probe *units* to its segments: one unit finds the sets that match that segment exactly,
and a second finds those that differ in it by one element. By the pigeonhole principle, any
allocation finds every similar set. Each set therefore picks the allocation that yields the fewest
candidates, which skips boilerplate.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from roadpace.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix64,
    offsets_to_sequence_ids,
    concat_ranges,
    segment_sums,
)
from roadpace.llm.bloom import BlockedBloomFilter
from roadpace.llm.shingles import hash_shingles
from roadpace.llm.tasks import Columns, map_texts
from roadpace.sources.scratch import ScratchSpace

# Having more segments than probe units lets most sets skip their few high-frequency segments.
_SEGMENTS_PER_UNIT = 1.15
_MAX_SET_SIZE = 2**31
_PLACEMENT_KEYS = ["doc_id", "band"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if their ``shingle_size``-word shingle sets meet the Jaccard ``threshold``.

    The threshold is treated as an exact decimal and compared using integer arithmetic.
    """

    shingle_size: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_size < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingle_size must be positive, and threshold above 0 and at most 1"
            )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def is_reached(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether pairs with these intersection and union sizes meet the threshold."""
        return (
            intersection_sizes * self.ratio.denominator
            >= union_sizes * self.ratio.numerator
        )

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each set to its own size band, and to the one below if it could have a match there.

        Returns:
            The bands, the probe units the set needs in each, and per-set offsets into both arrays.
        """
        min_match_sizes = -(-sizes * self.ratio.numerator // self.ratio.denominator)
        min_band, own_band = (
            np.searchsorted(self._band_tops, size) for size in (min_match_sizes, sizes)
        )
        band_counts = np.where(sizes > 0, own_band - min_band + 1, 0)
        bands = concat_ranges(min_band, band_counts)
        capped_sizes = np.minimum(np.repeat(sizes, band_counts), self._band_tops[bands])
        return bands, self._units(capped_sizes), lengths_to_offsets(band_counts)

    def segments(self, bands: np.ndarray) -> np.ndarray:
        """Return the number of segments in each band."""
        return (self._units(self._band_tops[bands]) * _SEGMENTS_PER_UNIT).astype(
            np.int64
        ) + 2

    def _units(self, sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            * (self.ratio.denominator - self.ratio.numerator)
            // self.ratio.numerator
            + 1
        )

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The maximum set size of each band. At this growth rate, half the sets are in two bands."""
        growth_rate = max(self.ratio**-2, Fraction(5, 4))
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                min(int(upper_bounds[-1] * growth_rate) + 1, _MAX_SET_SIZE)
            )
        return np.array(upper_bounds)


class _SegmentedBatch:
    """A batch of shingle sets partitioned into segments. A *placement* is a (text, band) pair.

    A set is *resident* in its own band. In the band below, it only probes for that band's residents.
    A segment's signature is the sum of its element hashes and a salt derived from its band and
    index, so deleting an element is a subtraction. Signature collisions only add candidates.
    """

    def __init__(self, texts: pa.Array, similarity: SimilaritySettings):
        hashes, text_offsets = hash_shingles(texts, similarity.shingle_size)
        sizes = np.diff(text_offsets)
        self.bands, self.units, placement_offsets = similarity.bands(sizes)
        self.texts = offsets_to_sequence_ids(placement_offsets)
        self.is_resident = (
            np.arange(len(self.texts)) == placement_offsets[1:][self.texts] - 1
        )
        segment_counts = similarity.segments(self.bands)
        self.bounds = lengths_to_offsets(segment_counts)
        self.places = concat_ranges(np.zeros_like(segment_counts), segment_counts)

        sizes = sizes[self.texts]
        self.elements = hashes[concat_ranges(text_offsets[self.texts], sizes)]
        buckets = (self.elements >> 33).view(np.int64) * np.repeat(
            segment_counts, sizes
        ) >> 31
        self.segment_of_element = np.repeat(self.bounds[:-1], sizes) + buckets
        segment_offsets = lengths_to_offsets(
            np.bincount(self.segment_of_element, minlength=self.bounds[-1])
        )
        salts = mix64(
            (np.repeat(self.bands + 1, segment_counts) << 40 | self.places).view(
                np.uint64
            )
        )
        self.signatures = segment_sums(self.elements, segment_offsets) + salts


def count_unique_segments(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Count the segments that occur in no other set, as ``private`` per ``doc_id`` and ``band``.

    A set with at least as many unique segments as required probe units has no match in that band.
    """

    def compute_signatures(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        batch = _SegmentedBatch(texts, similarity)
        signatures = to_list_array(batch.signatures.view(np.int64), batch.bounds)
        return {
            "doc_id": doc_ids.take(batch.texts),
            "band": batch.bands,
            "signatures": signatures,
        }

    return (
        map_texts(
            documents,
            compute_signatures,
            "doc_id long, band int, signatures array<long>",
        )
        .select("doc_id", "band", explode("signatures").alias("signature"))
        .groupBy("signature")
        .agg(
            count("*").alias("sets"),
            F.min("doc_id").alias("doc_id"),
            F.min("band").alias("band"),
        )
        .filter(col("sets") == 1)
        .groupBy("doc_id", "band")
        .agg(count("*").alias("private"))
    )


def build_candidate_cells(
    documents: DataFrame, similarity: SimilaritySettings, scratch: ScratchSpace
) -> DataFrame:
    """Group candidate documents into cells without enumerating candidate pairs.

    Each probed inverted list is assigned to one cell, and the lists probed by a group of
    near-duplicates usually share a cell. For every matching pair there is a cell in which one
    document has ``probes`` set and the other has ``probed`` set.

    Either document would find the other, so a pair is assigned to the one with the lower total
    probe cost. A very long list then only pairs up the sets that cannot avoid probing such a list.

    Returns:
        ``cell``, ``doc_id``, ``probes``, ``probed`` and the ``total`` cost of the document's
        probes. The row count scales with the index size, not with the number of pairs.
    """
    list_keys = ["signature", "shortened"]
    with ScratchSpace(documents.sparkSession) as local_scratch:
        entries = _build_shared_segment_index(documents, similarity, local_scratch)
        probes = local_scratch.materialize(_select_cheapest_probes(entries), "probes")
        total_cost = col("total")
        is_resident = col("resident")
        probed_lists = probes.groupBy(*list_keys).agg(
            xxhash64(F.min("home"), F.min("band")).alias("cell"),
            F.min(total_cost).alias("cheapest"),
            F.min(when(is_resident, total_cost)).alias("cheapest_resident"),
        )
        columns = [*list_keys, *_PLACEMENT_KEYS, "resident"]
        entries_and_probes = entries.select(*columns, lit(False).alias("probes")).union(
            probes.select(*columns, lit(True))
        )
        list_min_cost = when(is_resident, col("cheapest")).otherwise(
            col("cheapest_resident")
        )
        min_prober_cost = F.min(when(~col("probes"), list_min_cost)).alias("finder")
        cells = (
            entries_and_probes.join(
                local_scratch.materialize(probed_lists, "probed-lists"), list_keys
            )
            .groupBy("cell", *_PLACEMENT_KEYS)
            .agg(F.max("probes").alias("probes"), min_prober_cost)
            .join(
                probes.select(*_PLACEMENT_KEYS, total_cost).distinct(), _PLACEMENT_KEYS
            )
            .withColumn("probed", coalesce(col("finder") <= total_cost, lit(False)))
            .filter("probes OR probed")
            .select("cell", "doc_id", "probes", "probed", total_cost)
        )
        return scratch.materialize(cells, "cells")


def _build_shared_segment_index(
    documents: DataFrame, similarity: SimilaritySettings, scratch: ScratchSpace
) -> DataFrame:
    """Index the segments and their one-deletion neighbourhoods, dropping unmatched entries.

    Each entry includes the number of other ``whole`` and ``partial`` entries it can be paired
    with, and the minimum ``doc_id`` for its signature as ``leader``.
    """

    def build_entries(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        batch = _SegmentedBatch(texts, similarity)
        deletion_signatures = (
            batch.signatures[batch.segment_of_element] - batch.elements
        )
        segment_ids = np.append(
            np.arange(len(batch.signatures)), batch.segment_of_element
        )
        placement_ids = offsets_to_sequence_ids(batch.bounds)[segment_ids]
        return {
            "doc_id": doc_ids.take(batch.texts[placement_ids]),
            "band": batch.bands[placement_ids],
            "resident": batch.is_resident[placement_ids],
            "spare_units": (2 * np.diff(batch.bounds) - batch.units)[placement_ids],
            "segment": batch.places[segment_ids],
            "signature": np.append(batch.signatures, deletion_signatures).view(
                np.int64
            ),
            "shortened": np.arange(len(segment_ids)) >= len(batch.signatures),
        }

    schema = (
        "doc_id long, band int, resident boolean, spare_units int,"
        " segment int, signature long, shortened boolean"
    )
    entries = scratch.materialize(
        map_texts(documents, build_entries, schema), "segment-index"
    )
    # A one-deletion variant can only match a whole segment, so most can be dropped before the shuffle.
    bloom_filter = BlockedBloomFilter.of(
        entries.filter(~col("shortened")).select("signature")
    )
    candidates = scratch.materialize(
        bloom_filter.possible_members(entries), "segment-index"
    )
    scratch.release(entries)

    is_resident = col("resident")
    predicates = {"whole": ~col("shortened"), "partial": col("shortened")}
    list_sizes = (
        candidates.groupBy("signature")
        .agg(
            *(
                count_if(predicate).alias(name)
                for name, predicate in predicates.items()
            ),
            *(
                count_if(predicate & is_resident).alias(f"{name}_here")
                for name, predicate in predicates.items()
            ),
            F.min("doc_id").alias("leader"),
        )
        .filter("whole > 0 AND whole + partial > 1 AND whole_here + partial_here > 0")
    )
    match_counts = {
        name: when(is_resident, col(name) - predicate.cast("int")).otherwise(
            col(f"{name}_here")
        )
        for name, predicate in predicates.items()
    }
    shared_entries = (
        candidates.join(scratch.materialize(list_sizes, "list-sizes"), "signature")
        .withColumns(match_counts)
        .select(*candidates.columns, *predicates, "leader")
    )
    shared_entries = scratch.materialize(shared_entries, "segment-index")
    scratch.release(candidates)
    return shared_entries


def _select_cheapest_probes(entries: DataFrame) -> DataFrame:
    """Allocate each set's probe units by cost and return the inverted lists they probe.

    A set has two units per segment and drops the ``spare_units`` most expensive ones. A second
    unit's cost includes the first's, so it is never selected alone. ``total`` is the cost of all
    the set's probes in the band, and ``home`` is the minimum ``doc_id`` for the probed signatures.
    """

    def build_probe(unit: int, shortened: bool, match_count: Column) -> Column:
        return struct(
            lit(unit).alias("unit"),
            lit(shortened).alias("shortened"),
            match_count.alias("found"),
        )

    whole_count = col("whole")
    partial_count = col("partial")
    probe_options = when(
        col("shortened"), array(build_probe(2, False, whole_count))
    ).otherwise(
        array(build_probe(1, False, whole_count), build_probe(2, True, partial_count))
    )
    placement_window = Window.partitionBy(*_PLACEMENT_KEYS)
    cost = F.sum("found").over(
        Window.partitionBy(*_PLACEMENT_KEYS, "segment").orderBy("unit")
    )
    cost_desc_window = placement_window.orderBy(desc("cost"), "segment", desc("unit"))
    return (
        entries.repartition(*_PLACEMENT_KEYS)
        .select(*entries.drop("shortened").columns, inline(probe_options))
        .withColumn("cost", cost)
        .withColumn("rank", dense_rank().over(cost_desc_window))
        .filter((col("rank") > col("spare_units")) & (col("found") > 0))
        .withColumn("home", F.min("leader").over(placement_window))
        .withColumn("total", F.sum("found").over(placement_window))
        .select(*_PLACEMENT_KEYS, "resident", "signature", "shortened", "home", "total")
    )
