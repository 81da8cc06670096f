"""Multi-source breadth-first search (BFS) for the distance to the nearest seed, per repository."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from codecensus.graphs.parts import (
    MAX_EDGES_PER_TASK,
    build_adjacency_list,
    split_by_size,
)
from codecensus.scaling.expansion import flat_map_rows
from codecensus.scaling.joins import estimate_hash_table_bytes, lookup_join, salted_join
from codecensus.scaling.measures import stored_and_measured
from codecensus.storage.folders import BatchFolder, new_batch_name
from codecensus.storage.scratch import ScratchTables, materialize, scratch_tables

REACHABILITY_SCHEMA = "repo_key STRING, node STRING, hops INT, seed STRING"

# Double the stride only if that produces at most this many shortcuts per original edge.
_SHORTCUTS_PER_EDGE = 4
# Doubling the stride rewrites all shortcuts, which only pays off on deep searches.
_STEPS_PER_STRIDE = 8

_FROM = ["repo_key", "src"]
_TO = ["repo_key", "dst"]


class _VisitedNodes(NamedTuple):
    nodes: DataFrame  # materialized (repo_key, dst, hops, seed) rows
    size: int  # size in bytes, from estimate_hash_table_bytes

    def union(self, other: Self) -> Self:
        return _VisitedNodes(self.nodes.union(other.nodes), self.size + other.size)


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return a ``REACHABILITY_SCHEMA`` row for each node reachable from a seed.

    ``edges`` has columns ``(repo_key, src, dst)`` and ``seeds`` has ``(repo_key, node)``.
    Ties in distance are broken by the smallest seed.
    """
    # Encode each seed as an edge with a null source.
    links = edges.unionByName(
        seeds.withColumnRenamed("node", "dst"), allowMissingColumns=True
    )
    small_graphs, large_graphs = split_by_size(
        materialize(links), ["repo_key"], max_task_edges
    )
    local_results = flat_map_rows(small_graphs, _run_local_bfs, REACHABILITY_SCHEMA)
    if large_graphs is None:
        return local_results
    with scratch_tables(edges.sparkSession, "reach") as store:
        return local_results.union(
            materialize(_run_distributed_bfs(store(large_graphs), store))
        )


def _run_distributed_bfs(links: DataFrame, store: ScratchTables) -> DataFrame:
    """Run BFS from all seeds at once, using shortcut edges that span ``stride`` hops.

    Each iteration expands the last ``stride`` BFS levels into the next ``stride`` levels.
    Shortcuts into visited nodes are pruned periodically, which removes high-degree nodes and
    limits the visited set each iteration must check. If the remaining graph is deep and sparse,
    the stride then doubles, so long paths need few iterations.
    """
    levels = BatchFolder(links.sparkSession, f"{store.folder}/levels")

    def append_batch(nodes: DataFrame) -> DataFrame:
        batch_name = new_batch_name()
        levels.append(nodes.withColumnRenamed("dst", "node"), batch_name)
        return levels.read(REACHABILITY_SCHEMA, batch_name).withColumnRenamed(
            "node", "dst"
        )

    def save_level(nodes: DataFrame) -> _VisitedNodes:
        return _VisitedNodes(
            *stored_and_measured(nodes, append_batch, estimate_hash_table_bytes(nodes))
        )

    seeds = links.filter(col("src").isNull()).select(*_TO).distinct()
    frontier = save_level(
        seeds.select(*_TO, lit(0).alias("hops"), col("dst").alias("seed"))
    )
    shortcuts = links.filter(col("src").isNotNull())
    stride = 1
    visited = frontier
    for step in count(1):
        new_nodes = save_level(_expand_frontier(frontier, shortcuts, stride, visited))
        if not new_nodes.size:
            return levels.read(REACHABILITY_SCHEMA)
        if step % _STEPS_PER_STRIDE:
            frontier = new_nodes
            visited = visited.union(new_nodes)
            continue
        active_edges, active_count = stored_and_measured(
            _drop_edges_to_visited(visited, shortcuts), store, F.count("*")
        )
        store.discard(shortcuts)
        unexplored_edges = _drop_edges_to_visited(new_nodes, active_edges)
        visited = new_nodes
        unexplored_count = unexplored_edges.count()
        is_deep = unexplored_count > _STEPS_PER_STRIDE * (
            active_count - unexplored_count
        )
        if (
            is_deep
            and _count_two_hop_paths(active_edges, unexplored_edges)
            <= _SHORTCUTS_PER_EDGE * links.count()
        ):
            frontier = frontier.union(new_nodes)
            shortcuts = store(_join_two_hop_paths(active_edges, unexplored_edges))
            stride = 2 * stride
            store.discard(active_edges)
        else:
            frontier, shortcuts = new_nodes, active_edges


def _expand_frontier(
    frontier: _VisitedNodes, shortcuts: DataFrame, stride: int, visited: _VisitedNodes
) -> DataFrame:
    """Return unvisited nodes one shortcut from ``frontier``, with their minimum ``(hops, seed)``."""
    src_nodes = frontier.nodes.withColumnRenamed("dst", "src")
    candidates = lookup_join(
        shortcuts, src_nodes, _FROM, ["dst"], lookup_bytes=frontier.size
    ).select(
        *_TO, (col("hops") + stride).alias("hops"), "seed", lit(True).alias("is_new")
    )
    return (
        candidates.union(visited.nodes.withColumn("is_new", lit(False)))
        .groupBy(*_TO)
        .agg(F.min(struct("is_new", "hops", "seed")).alias("first"))
        .filter("first.is_new")
        .select(*_TO, "first.hops", "first.seed")
    )


def _drop_edges_to_visited(visited: _VisitedNodes, edges: DataFrame) -> DataFrame:
    return lookup_join(
        edges, visited.nodes.select(*_TO), _TO, ["src"], "left_anti", visited.size
    )


def _count_two_hop_paths(first_hop: DataFrame, second_hop: DataFrame) -> int:
    """Count the rows that ``_join_two_hop_paths`` would produce before deduplication."""
    in_degrees = first_hop.groupBy(*_TO).count().toDF(*_FROM, "arriving")
    joined = in_degrees.join(second_hop.groupBy(*_FROM).count(), _FROM)
    return (
        joined.agg(F.sum(col("arriving").cast("double") * col("count"))).first()[0] or 0
    )


def _join_two_hop_paths(first_hop: DataFrame, second_hop: DataFrame) -> DataFrame:
    join_sides = first_hop.withColumnRenamed(
        "dst", "via"
    ), second_hop.withColumnRenamed("src", "via")
    return salted_join(*join_sides, ["repo_key", "via"], ["src"]).drop("via").distinct()


def _run_local_bfs(repo_key: str, links: list[list[str | None]]) -> Iterator[tuple]:
    """Run BFS in memory. Each level stays sorted by seed, so ties go to the smallest seed."""
    successors = build_adjacency_list(links)
    visited = set(successors[None])
    queue = [(seed, 0, seed) for seed in sorted(visited)]
    for node, hops, seed in queue:
        yield repo_key, node, hops, seed
        for successor in successors[node]:
            if successor not in visited:
                visited.add(successor)
                queue.append((successor, hops + 1, seed))
