"""Exact Jaccard self-join of documents on their word shingles, and near-duplicate removal.

1. Deduplicate documents with identical shingle sets, using the lowest id as the representative.
2. Count segment signatures once to prune sets that cannot have a match, which is most of them.
3. Index the remaining sets with their one-deletion neighbourhoods and group them into candidate
   cells. See ``pigeonhole``.
4. Split cells into tiles of bounded size and compute intersections on the actual words. Only
   verified pairs are emitted as rows. See ``verification``.

Nothing is capped or sampled, so there are no false negatives. A null or empty text has an empty
set and matches nothing. Rows with a null id are excluded. If an id appears on several rows, only
its largest set is used.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    inline,
    length,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from roadpace.llm.arrays import to_list_array, to_struct_array
from roadpace.llm.pigeonhole import (
    SimilaritySettings,
    build_candidate_cells,
    count_unique_segments,
)
from roadpace.llm.shingles import hash_shingles
from roadpace.llm.tasks import select_id_and_text, make_text_udf
from roadpace.llm.verification import TILE_BYTES, CandidateVerifier, tile_weight
from roadpace.operators.components import connected_components
from roadpace.operators.lookup import broadcast_if_small
from roadpace.operators.ordered import first_per_group
from roadpace.sources.scratch import ScratchSpace, materialize

_ROW_KEY = ["doc_id", "text_hash"]


def find_similar_pairs(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    tile_bytes: int = TILE_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets and map documents to their representatives.

    Returns:
        A ``(pairs, members)`` tuple. ``pairs`` has the representatives ``first_id`` and
        ``second_id``, in ascending order, and the sizes of their ``intersection`` and ``union``.
        ``members`` has one row per document: ``doc_id``, ``n_shingles`` and ``representative_id``.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        members, candidates, cells = _generate_candidates(documents, settings, scratch)
        pairs = CandidateVerifier(candidates, settings, tile_bytes, scratch).links(
            cells, spanning=False
        )
        return materialize(pairs.drop("cell").distinct(), "pairs"), materialize(
            members, "copies"
        )


def link_counts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_links`` to the members returned by ``find_similar_pairs``.

    ``n_links`` is the number of other documents a document matches, including exact duplicates.
    """
    group_sizes = members.groupBy("representative_id").agg(count("*").alias("copies"))
    edges = pairs.select("first_id", "second_id")
    adjacency = edges.union(edges.select("second_id", "first_id")).toDF(
        "representative_id", "partner"
    )
    neighbour_sizes = adjacency.join(
        group_sizes.toDF("partner", "copies"), "partner"
    ).drop("partner")
    totals = group_sizes.unionByName(neighbour_sizes).groupBy("representative_id")
    totals = materialize(
        totals.agg((F.sum("copies") - 1).alias("n_links")), "link-counts"
    )
    return members.join(totals, "representative_id").select(*members.columns, "n_links")


def find_similarity_components(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Find the connected components of the document similarity graph.

    Pairs already known to be connected are skipped, so the number of rows generated for a large
    cluster of near-duplicates is linear in its size.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the component.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        members, candidates, cells = _generate_candidates(documents, settings, scratch)
        pairs = CandidateVerifier(
            candidates, settings, tile_bytes, scratch
        ).connecting_links(cells)
        edges = pairs.select(
            col("first_id").alias("node"), col("second_id").alias("neighbour")
        )
        labels = connected_components(edges)
        min_ids = labels.groupBy("component").agg(F.min("node").alias("lowest"))
        labels = labels.join(scratch.materialize(min_ids, "lowest-ids"), "component")
        labelled = members.join(labels, col("representative_id") == col("node"), "left")
        component_id = coalesce("lowest", "representative_id").alias("component_id")
        return materialize(
            labelled.select("doc_id", "n_shingles", component_id), "similar-documents"
        )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the lowest-id row of each component from ``find_similarity_components``, unchanged.

    Null and empty texts are kept, as are rows with a null id, which cannot be grouped. Rows that
    share an id are deduplicated by keeping the one with the longest text.
    """
    rows = documents.select(struct("*").alias("row"), col("doc_id").cast("long"))
    id_counts = rows.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = broadcast_if_small(
        id_counts.filter(col("count") > 1).select("doc_id")
    )
    if not duplicate_ids.isEmpty():
        order_by = [desc(length("row.text")), to_json("row")]
        deduplicated = first_per_group(
            rows.join(duplicate_ids, "doc_id", "left_semi"), ["doc_id"], order_by
        )
        rows = rows.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)
    components = find_similarity_components(rows.select("doc_id", "row.text"), settings)
    near_duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    return rows.join(
        broadcast_if_small(near_duplicate_ids), "doc_id", "left_anti"
    ).select("row.*")


def _generate_candidates(
    documents: DataFrame, settings: SimilaritySettings, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-representative mapping, the candidate texts and their cells."""
    texts = select_id_and_text(documents).filter(col("doc_id").isNotNull())
    texts = texts.withColumn("text_hash", xxhash64("text"))
    summaries = texts.select(
        *_ROW_KEY, tile_weight(), _summarize_shingle_set(settings).alias("set")
    )
    rows = scratch.materialize(summaries.select(*_ROW_KEY, "weight", "set.*"), "sets")
    shingle_sets = _with_representative_id(rows, scratch)
    representatives = shingle_sets.filter(col("doc_id") == col("lowest"))

    # Anti-join on the few excluded keys: broadcasting them often avoids shuffling the texts.
    excluded_keys = (
        rows.select(*_ROW_KEY).distinct().join(representatives, _ROW_KEY, "left_anti")
    )
    distinct_texts = texts.join(
        broadcast_if_small(excluded_keys), _ROW_KEY, "left_anti"
    )
    candidate_keys = (
        representatives.select(*_ROW_KEY, "weight", inline("needs"))
        .join(
            count_unique_segments(distinct_texts, settings), ["doc_id", "band"], "left"
        )
        .filter(zeroifnull("private") < col("units"))
        .select(*_ROW_KEY, "weight")
        .distinct()
    )
    candidate_keys = scratch.materialize(candidate_keys, "undecided")
    candidates = texts.join(broadcast_if_small(candidate_keys), _ROW_KEY, "left_semi")
    candidates = scratch.materialize(
        candidates.select("doc_id", "text").distinct(), "suspects"
    )

    cells = build_candidate_cells(candidates, settings, scratch)
    cells = scratch.materialize(
        cells.join(candidate_keys.drop("text_hash"), "doc_id"), "cells"
    )
    representative_id = coalesce("lowest", "doc_id").alias("representative_id")
    return (
        shingle_sets.select("doc_id", "n_shingles", representative_id),
        candidates,
        cells,
    )


def _with_representative_id(rows: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep one set per id and add ``lowest``, the minimum id with that set (null if empty)."""
    shingle_sets = first_per_group(rows, ["doc_id"], [desc("n_shingles"), "text_hash"])
    min_ids = (
        shingle_sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("lowest"))
    )
    shingle_sets = shingle_sets.join(
        scratch.materialize(min_ids, "representatives"), "digest", "left"
    )
    return scratch.materialize(shingle_sets.drop("digest"), "sets")


def _summarize_shingle_set(settings: SimilaritySettings) -> Column:
    """Return a struct column of each set's size, 128-bit digest and required units per band."""

    def summarize(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(texts, settings.shingle_size)
        bands, units, band_offsets = settings.bands(np.diff(offsets))
        return to_struct_array(
            n_shingles=np.diff(offsets),
            digest=pa.array(
                map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1]))
            ),
            needs=to_list_array(to_struct_array(band=bands, units=units), band_offsets),
        )

    needs_type = "array<struct<band: int, units: long>>"
    return_type = f"struct<n_shingles: long, digest: binary, needs: {needs_type}>"
    return make_text_udf(summarize, return_type)("text")
