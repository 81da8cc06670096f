"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from codecensus.scaling.joins import salted_join
from codecensus.storage.scratch import materialize, scratch_tables

# Merging into the smallest neighbour collapses stars and cliques immediately, but takes one
# iteration per node on a sorted path graph. After this many iterations, switch to hash ordering,
# which shrinks any graph by a constant factor per iteration.
_ORDERED_STEPS = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node that shares an edge with another node.

    ``component`` is the smallest node in the component. Edges are treated as undirected. The edge
    table never grows, and the edges of high-degree nodes are spread across tasks, which keeps the
    iteration count low and avoids skew.
    """
    edges = edges.filter(col("src") != col("dst"))
    merges = []
    with scratch_tables(edges.sparkSession, "components") as store:
        while not merges or not edges.isEmpty():
            merges.append(materialize(_find_merge_targets(edges, len(merges))))
            edges, previous_edges = store(_contract_edges(edges, merges[-1])), edges
            store.discard(previous_edges)

    roots = reduce(_compose_merges, reversed(merges))
    if len(merges) <= _ORDERED_STEPS:
        return roots
    min_nodes = roots.groupBy("component").agg(F.min("node").alias("smallest"))
    joined = salted_join(roots, min_nodes, ["component"], ["node"])
    return joined.select("node", col("smallest").alias("component"))


def _find_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours in this iteration's ordering."""

    def build_sort_key(node_col: str) -> Column:
        priority = lit(0) if step < _ORDERED_STEPS else xxhash64(node_col, lit(step))
        return struct(priority.alias("priority"), col(node_col).alias("node"))

    min_endpoint = least(build_sort_key("src"), build_sort_key("dst"))
    return (
        edges.select(
            explode(array("src", "dst")).alias("node"), min_endpoint.alias("first")
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Relabel endpoints with their merge targets, dropping self-loops and duplicate edges.

    Endpoints are relabelled one at a time and deduplicated in between, so the edges of a
    high-degree node whose neighbours have merged into it collapse before the second join.
    """
    src_relabelled = materialize(
        salted_join(edges, targets.toDF("src", "a"), ["src"], ["dst"])
        .select("a", "dst")
        .distinct()
    )
    return (
        salted_join(src_relabelled, targets.toDF("dst", "b"), ["dst"], ["a"])
        .filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("src"), least("a", "b").alias("dst"))
        .distinct()
    )


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = salted_join(
        earlier, later.toDF("component", "root"), ["component"], ["node"], "left"
    )
    return materialize(
        joined.select("node", coalesce("root", "component").alias("component"))
    )
