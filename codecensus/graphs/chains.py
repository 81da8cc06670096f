"""All-pairs shortest paths in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from codecensus.scaling.joins import fan_out_join
from codecensus.storage.folders import BatchFolder
from codecensus.storage.scratch import materialize, temporary_folder

# Multi-hop expansion generates a pair up to about this many times as often as single-hop does.
_SPARSE_PATHS_PER_EDGE = 4


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, hops)`` for each pair of distinct nodes connected by a path.

    Each iteration extends only the frontier (the longest paths so far) and appends only new pairs.
    A large frontier advances one edge at a time to limit duplicate candidates. A small frontier is
    extended by increasingly long known paths, so a deep, sparse graph needs few iterations.
    """
    with temporary_folder(edges.sparkSession, "chains") as folder:
        return materialize(
            _extend_paths(edges, BatchFolder(edges.sparkSession, folder))
        )


def _extend_paths(edges: DataFrame, path_store: BatchFolder) -> DataFrame:
    direct_paths = (
        edges.filter(col("src") != col("dst")).distinct().withColumn("hops", lit(1))
    )
    new_paths = direct_paths
    max_hops = 1
    stride = 1
    edge_count = None
    while True:
        path_store.append(new_paths)
        known_paths = path_store.read(direct_paths.schema.toDDL())
        frontier = known_paths.filter(col("hops") == max_hops).select("src", "dst")
        frontier_size = frontier.count()
        if not frontier_size:
            return known_paths
        edge_count = edge_count or frontier_size
        is_sparse = frontier_size <= _SPARSE_PATHS_PER_EDGE * edge_count
        stride = min(2 * stride, max_hops) if is_sparse else 1
        extensions = known_paths.filter(col("hops") <= stride).toDF(
            "via", "dst", "hops"
        )
        new_paths = (
            fan_out_join(frontier.toDF("src", "via"), extensions, ["via"], ["src"])
            .filter(col("src") != col("dst"))
            .groupBy("src", "dst")
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(known_paths, ["src", "dst"], "left_anti")
        )
        max_hops += stride
