"""Verify the candidate pairs in each cell by exact comparison, using tiles of bounded size.

A cell's probe documents (``probes``) are hash-partitioned into rows and its targets (``probed``)
into columns. Each *tile* of that grid is compared by one task. Most cells fit in a single tile.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadpace.llm.arrays import lengths_to_offsets, concat_ranges
from roadpace.llm.pigeonhole import SimilaritySettings
from roadpace.llm.shingles import factorize_shingles
from roadpace.llm.tasks import Columns, map_groups
from roadpace.operators.lookup import broadcast_if_small
from roadpace.sources.scratch import ScratchSpace

# Approximate text size in bytes per side of a tile. This bounds memory usage per task.
TILE_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 1000
_GROWTH_STEPS = 2


def tile_weight() -> Column:
    """Return ``weight``: the byte length of ``text`` plus an overhead that limits rows per tile."""
    return (octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES).alias("weight")


@dataclass(frozen=True)
class CandidateVerifier:
    """Computes verified links from cells of candidates that include each document's ``weight``."""

    texts: DataFrame
    similarity: SimilaritySettings
    tile_bytes: int
    workspace: ScratchSpace

    def links(self, cells: DataFrame, spanning: bool) -> DataFrame:
        """Return the verified links between each cell's probe and target documents."""

        def count_partitions(role: str) -> Column:
            weight = F.sum(when(col(role), col("weight")))
            return least(ceil(weight / self.tile_bytes), count_if(role))

        grids = (
            cells.groupBy("cell")
            .agg(
                count_partitions("probes").alias("rows"),
                count_partitions("probed").alias("columns"),
            )
            .filter("rows > 0 AND columns > 0")
        )
        cells_with_grid = cells.join(self.workspace.materialize(grids, "grids"), "cell")
        return map_groups(
            _assign_tiles(cells_with_grid.join(self.texts, "doc_id")),
            ["cell", "tile"],
            partial(_find_links_in_tile, self.similarity, spanning),
            "cell long, first_id long, second_id long, intersection long, union long",
        )

    def connecting_links(self, cells: DataFrame) -> DataFrame:
        """Return a subset of the links that preserves the connected components.

        For a cell spanning multiple tiles, a connected *core* is first expanded from the most
        representative document by comparing a tile-sized sample of the core with the non-core
        documents. This takes linear time, and pairs within the core need no further comparison.
        """
        pivots = (
            cells.groupBy("cell")
            .agg(
                F.sum("weight").alias("size"),
                F.max(struct("total", "doc_id")).alias("pivot"),
            )
            .filter(col("size") > self.tile_bytes)
            .select("cell", "pivot")
        )
        pivots = broadcast_if_small(pivots)
        if pivots.isEmpty():
            return self.links(cells, spanning=True)

        large_cells = cells.join(pivots, "cell")
        large_cells = large_cells.select(
            *cells.columns, expr("doc_id = pivot.doc_id AS core")
        )
        core_links = []
        for _ in range(_GROWTH_STEPS):
            links = self.links(self._panel_against_rest(large_cells), spanning=True)
            core_links.append(self.workspace.materialize(links, "core-links"))
            large_cells = self.workspace.materialize(
                _expand_core(large_cells, core_links[-1]), "cells"
            )
        remaining = cells.join(pivots, "cell", "left_anti").unionByName(
            _assign_non_core_probes(large_cells)
        )
        return reduce(DataFrame.union, core_links, self.links(remaining, spanning=True))

    def _panel_against_rest(self, large_cells: DataFrame) -> DataFrame:
        num_tiles = least(ceil(F.sum("weight") / self.tile_bytes), count("*")).alias(
            "tiles"
        )
        core_tile_counts = broadcast_if_small(
            large_cells.filter("core").groupBy("cell").agg(num_tiles)
        )
        in_core_sample = col("core") & (pmod(xxhash64("doc_id", "cell"), "tiles") == 0)
        return large_cells.join(core_tile_counts, "cell").withColumns(
            {"probes": in_core_sample, "probed": ~col("core")}
        )


def _expand_core(large_cells: DataFrame, links: DataFrame) -> DataFrame:
    endpoints = links.select(
        "cell", explode(array("first_id", "second_id")).alias("doc_id")
    )
    with_link_counts = large_cells.join(
        endpoints.groupBy("cell", "doc_id").count(), ["cell", "doc_id"], "left"
    )
    return with_link_counts.withColumn("core", col("core") | isnotnull("count")).drop(
        "count"
    )


def _assign_non_core_probes(large_cells: DataFrame) -> DataFrame:
    """Make non-core documents probe their entire cell when that reduces the number of pairs."""
    is_non_core = ~col("core")
    should_swap = col("swap")
    has_fewer_pairs = count_if(is_non_core) / count_if("probes") < count_if(
        "probed"
    ) / count("*")
    swap_flags = broadcast_if_small(
        large_cells.groupBy("cell").agg(has_fewer_pairs.alias("swap"))
    )
    roles = {
        "probes": when(should_swap, is_non_core).otherwise(col("probes")),
        "probed": should_swap | col("probed"),
    }
    return large_cells.join(swap_flags, "cell").withColumns(roles).drop("core", "swap")


def _assign_tiles(cells_with_grid: DataFrame) -> DataFrame:
    """Replicate each probe to all tiles in its row, and each target to all tiles in its column."""
    num_rows = col("rows")
    num_columns = col("columns")
    tile = col("tile")
    row_start = pmod(xxhash64("doc_id"), num_rows) * num_columns
    column = pmod(xxhash64("doc_id"), num_columns)
    row_tiles = when(col("probes"), sequence(row_start, row_start + num_columns - 1))
    column_tiles = when(
        col("probed"), sequence(column, num_rows * num_columns - 1, num_columns)
    )
    tiles = array_union(row_tiles.otherwise(array()), column_tiles.otherwise(array()))
    return cells_with_grid.withColumn("tile", explode(tiles)).select(
        "cell",
        tile,
        "doc_id",
        "text",
        (col("probes") & (tile - tile % num_columns == row_start)).alias("probes"),
        (col("probed") & (tile % num_columns == column)).alias("probed"),
    )


def _find_links_in_tile(
    similarity: SimilaritySettings, spanning: bool, tile: pa.Table
) -> Columns:
    """Return all links in a tile, or only a spanning forest if ``spanning`` is true."""
    shingles, offsets = factorize_shingles(
        tile["text"].combine_chunks(), similarity.shingle_size
    )
    doc_ids = tile["doc_id"].to_numpy()
    sizes = np.diff(offsets)
    targets = np.flatnonzero(tile["probed"].to_numpy())
    target_shingles = shingles[concat_ranges(offsets[targets], sizes[targets])]
    target_starts = lengths_to_offsets(sizes[targets])[:-1]

    in_probe = np.zeros(len(shingles), np.int32)
    components = np.arange(len(tile))
    links = [np.empty((0, 4), np.int64)]
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_shingles] = 1
        intersection_sizes = np.add.reduceat(
            in_probe.take(target_shingles), target_starts, dtype=np.int32
        )
        in_probe[probe_shingles] = 0
        intersection_sizes = intersection_sizes.astype(np.int64)
        union_sizes = sizes[probe] + sizes[targets] - intersection_sizes
        in_other_component = components[targets] != components[probe]
        matches = np.flatnonzero(
            similarity.is_reached(intersection_sizes, union_sizes) & in_other_component
        )
        if spanning and len(matches):
            matched_components, first_indices = np.unique(
                components[targets[matches]], return_index=True
            )
            matches = matches[first_indices]
            components[np.isin(components, matched_components)] = components[probe]
        endpoints = doc_ids[targets[matches]], doc_ids[probe]
        links.append(
            np.column_stack(
                [
                    np.minimum(*endpoints),
                    np.maximum(*endpoints),
                    intersection_sizes[matches],
                    union_sizes[matches],
                ]
            )
        )
    columns = np.concatenate(links).T
    columns_by_name = dict(
        zip(("first_id", "second_id", "intersection", "union"), columns)
    )
    return {
        "cell": np.full(columns.shape[1], tile["cell"][0].as_py()),
        **columns_by_name,
    }
