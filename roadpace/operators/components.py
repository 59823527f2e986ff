"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from roadpace.sources.scratch import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of its members.

    ``edges`` has the columns ``node`` and ``neighbour``, of any sortable type. Self-loops are
    ignored.

    Uses randomised contraction, following Bögeholz, Brand and Todor, "In-database connected
    component analysis" (2020). Each iteration assigns every node the nearby node with the lowest
    hash as its leader, then contracts the graph onto those leaders. A star collapses in one
    iteration and a path shrinks to about a third, so few iterations are needed. High-degree nodes
    are only ever aggregated or joined to a single row.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        graph = scratch.materialize(_drop_self_loops_and_duplicates(edges), "graph")
        leader_mappings = []
        while not graph.isEmpty():
            leaders = scratch.materialize(
                _select_leaders(graph, len(leader_mappings), scratch), "graph-leaders"
            )
            contracted = scratch.materialize(_contract_graph(graph, leaders), "graph")
            scratch.release(graph)
            graph = contracted
            leader_mappings.append(leaders)

        labels = graph.select("node", col("node").alias("component"))
        for leaders in reversed(leader_mappings):
            labelled = leaders.join(
                labels.withColumnRenamed("node", "leader"), "leader", "left"
            )
            labels = labelled.select(
                "node", coalesce("component", "leader").alias("component")
            )
        return materialize(labels, "components")


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    return (
        edges.filter(col("node") != col("neighbour"))
        .select(
            least("node", "neighbour").alias("node"),
            greatest("node", "neighbour").alias("neighbour"),
        )
        .distinct()
    )


def _select_leaders(graph: DataFrame, seed: int, scratch: ScratchSpace) -> DataFrame:
    """Map each node to the node with the lowest hash within two hops."""
    symmetric_edges = graph.union(graph.select("neighbour", "node"))
    candidates = (
        struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("leader")
        )
        for endpoint in ("node", "neighbour")
    )
    one_hop_min = symmetric_edges.groupBy("neighbour").agg(
        F.min(least(*candidates)).alias("bid")
    )
    # Spark only splits a high-degree node's skewed partition if both join sides are materialized.
    return (
        symmetric_edges.join(
            scratch.materialize(one_hop_min, "graph-bids"), "neighbour"
        )
        .groupBy("node")
        .agg(F.min("bid")["leader"].alias("leader"))
    )


def _contract_graph(graph: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        graph = (
            graph.join(leaders.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return _drop_self_loops_and_duplicates(graph)
