"""Helpers for graphs made of disjoint subgraphs, such as per-repository import graphs.

Most subgraphs are tiny, and iterating over the whole corpus until the deepest one converges would
shuffle all of them on every iteration. Subgraphs are therefore split by size first. Those within
the edge limit are processed locally in a task after a single shuffle. Only the larger ones use
iterative joins, which produce the same result.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list

from codecensus.scaling.joins import salted_join

MAX_EDGES_PER_TASK = 500_000


def split_by_size(
    edges: DataFrame, key_cols: Sequence[str], max_task_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split subgraphs into small and large ones by edge count.

    Return one ``(repo_key, links)`` row per small subgraph, and the edge rows of the large
    subgraphs (``None`` if there are none). ``key_cols`` identifies a subgraph and must include
    ``repo_key``.
    """

    def aggregate_edges(df: DataFrame) -> DataFrame:
        edge_list = collect_list(array("src", "dst")).alias("links")
        return df.groupBy(*key_cols).agg(edge_list).select("repo_key", "links")

    large_keys = (
        edges.groupBy(*key_cols)
        .count()
        .filter(col("count") > max_task_edges)
        .drop("count")
    )
    if large_keys.isEmpty():
        return aggregate_edges(edges), None
    small_graphs = salted_join(edges, large_keys, key_cols, ["src", "dst"], "left_anti")
    large_graphs = salted_join(edges, large_keys, key_cols, ["src", "dst"], "left_semi")
    return aggregate_edges(small_graphs), large_graphs


def build_adjacency_list(
    edges: Iterable[Sequence],
) -> defaultdict[str | None, list[str]]:
    """Map each node of a small subgraph to its successors."""
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    return successors
