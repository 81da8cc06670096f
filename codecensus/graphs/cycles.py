"""Strongly connected components (SCCs), computed per repository."""

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from codecensus.graphs.parts import (
    MAX_EDGES_PER_TASK,
    build_adjacency_list,
    split_by_size,
)
from codecensus.scaling.expansion import flat_map_rows
from codecensus.scaling.joins import estimate_hash_table_bytes, lookup_join, salted_join
from codecensus.scaling.measures import stored_and_measured
from codecensus.storage.scratch import ScratchTables, materialize, scratch_tables

SCC_SCHEMA = "repo_key STRING, node STRING, first_node STRING, size BIGINT"

# Keep trimming while each pass removes at least this fraction of the edges.
_MIN_TRIMMED_FRACTION = 0.1
# Pointer jumping requires a self-join of all labels, which only pays off on deep graphs.
_STEPS_BEFORE_JUMPS = 16
# Upper bound on the size of a label row (two numbers and two flags) in a hash table.
_LABEL_BYTES = 96


def find_strongly_connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return an ``SCC_SCHEMA`` row for each node in an SCC of two or more nodes.

    ``edges`` has columns ``(repo_key, src, dst)``. A graph too large for one task is trimmed of
    sources and sinks, then decomposed. Each node is labelled with its minimum ancestor and minimum
    descendant under a random ordering. If both labels are the same node, it belongs to that node's
    SCC. The remaining nodes are grouped into subgraphs by label pair; no cycle spans two
    subgraphs. Subgraphs that are still too large are decomposed again.
    """
    components = []
    links = materialize(edges.withColumn("part", lit(0)))
    while True:
        small_graphs, large_graphs = split_by_size(
            links, ["repo_key", "part"], max_task_edges
        )
        components.append(flat_map_rows(small_graphs, _find_local_sccs, SCC_SCHEMA))
        if large_graphs is None:
            return reduce(DataFrame.union, components)
        with scratch_tables(edges.sparkSession, "cycles") as store:
            trimmed_edges = _trim_sources_and_sinks(store(large_graphs), store)
            nodes = materialize(_label_nodes(trimmed_edges, len(components), store))
            is_resolved = col("part.ancestor") == col("part.descendant")
            components.append(_add_component_stats(nodes.filter(is_resolved)))
            links = materialize(
                _filter_intra_subgraph_edges(trimmed_edges, nodes.filter(~is_resolved))
            )


def _trim_sources_and_sinks(links: DataFrame, store: ScratchTables) -> DataFrame:
    """Remove most edges incident to source or sink nodes from the materialized ``links``."""
    edge_count = links.count()
    while edge_count:
        endpoints = links.select(
            "repo_key", posexplode(array("src", "dst")).alias("end", "node")
        )
        is_source_or_sink = (F.min("end") == F.max("end")).alias("is_outer")
        nodes = endpoints.groupBy("repo_key", "node").agg(is_source_or_sink)
        terminals = nodes.filter("is_outer").drop("is_outer")
        terminals, terminal_bytes = stored_and_measured(
            terminals, store, estimate_hash_table_bytes(terminals)
        )
        if not terminal_bytes:
            break
        trimmed = links
        for endpoint, opposite in (("src", "dst"), ("dst", "src")):
            keys = ["repo_key", endpoint]
            trimmed = lookup_join(
                trimmed,
                terminals.toDF(*keys),
                keys,
                [opposite],
                "left_anti",
                terminal_bytes,
            )
        trimmed, new_count = stored_and_measured(trimmed, store, F.count("*"))
        store.discard(links, terminals)
        links = trimmed
        previous_count = edge_count
        edge_count = new_count
        if edge_count > (1 - _MIN_TRIMMED_FRACTION) * previous_count:
            break
    return links


def _label_nodes(links: DataFrame, seed: int, store: ScratchTables) -> DataFrame:
    """Return ``(repo_key, node, part)``, with ``ancestor`` and ``descendant`` labels in ``part``."""
    node_hash = xxhash64("repo_key", "node", lit(seed))
    nodes = store(
        links.select("repo_key", explode(array("src", "dst")).alias("node"))
        .distinct()
        .repartition(node_hash)
        .sortWithinPartitions(node_hash)
        .withColumn("id", monotonically_increasing_id())
    )
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        keys = ["repo_key", endpoint]
        links = lookup_join(
            links, nodes.toDF(*keys, f"{endpoint}_id"), keys, [opposite]
        )
    labels = _propagate_min_labels(
        nodes.select("id"), links.select("src_id", "dst_id"), store
    )
    subgraph_key = struct(
        F.max(when(col("is_forward"), col("label"))).alias("ancestor"),
        F.max(when(~col("is_forward"), col("label"))).alias("descendant"),
    )
    return nodes.join(labels.groupBy("id").agg(subgraph_key.alias("part")), "id").drop(
        "id"
    )


def _propagate_min_labels(
    ids: DataFrame, edges: DataFrame, store: ScratchTables
) -> DataFrame:
    """Return ``(is_forward, id, label)`` with each node's minimum ancestor and descendant IDs.

    Each node receives messages from neighbours whose label changed in the last iteration. In deep
    graphs it also reads the label of the node its own label points to (pointer jumping), which
    speeds up convergence on long cycles. Both joins avoid skewed tasks, even when a high-degree
    node or a common label has many receivers.
    """

    def build_route(is_forward: bool, receiver_col: str, sender_col: str) -> Column:
        endpoints = col(receiver_col).alias("id"), col(sender_col).alias("speaker")
        return struct(lit(is_forward).alias("is_forward"), *endpoints)

    routes = array(
        build_route(True, "dst_id", "src_id"), build_route(False, "src_id", "dst_id")
    )
    neighbours = store(edges.select(inline(routes)))
    join_keys = ["is_forward", "speaker"]
    direction = explode(lit([True, False])).alias("is_forward")
    labels = ids.select(
        direction, "id", col("id").alias("label"), lit(True).alias("moved")
    )
    changed_bytes = None
    for step in count(1):
        senders = labels.withColumnRenamed("id", "speaker")
        active_senders = senders.filter("moved")
        messages = lookup_join(
            neighbours, active_senders, join_keys, ["id"], lookup_bytes=changed_bytes
        )
        if step > _STEPS_BEFORE_JUMPS:
            receivers = labels.select("is_forward", "id", col("label").alias("speaker"))
            messages = messages.union(
                salted_join(receivers, senders, join_keys, ["id"])
            )
        min_labels = (
            labels.withColumn("before", col("label"))
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("is_forward", "id")
            .agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("before")).alias("moved"),
            )
        )
        updated_labels, changed_count = stored_and_measured(
            min_labels, store, count_if("moved")
        )
        store.discard(labels)
        labels = updated_labels
        changed_bytes = changed_count * _LABEL_BYTES
        if not changed_count:
            return labels


def _add_component_stats(members: DataFrame) -> DataFrame:
    component_stats = (
        members.groupBy("part")
        .agg(F.min("node").alias("first_node"), F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return salted_join(members, component_stats, ["part"], ["node"]).drop("part")


def _filter_intra_subgraph_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep edges whose endpoints are both in ``nodes`` and in the same new subgraph."""
    src_nodes, dst_nodes = (
        nodes.withColumnRenamed("node", endpoint) for endpoint in ("src", "dst")
    )
    src_joined = lookup_join(
        links.drop("part"), src_nodes, ["repo_key", "src"], ["dst"]
    )
    return lookup_join(src_joined, dst_nodes, ["repo_key", "dst", "part"], ["src"])


def _find_local_sccs(repo_key: str, links: list[list[str]]) -> Iterator[tuple]:
    """Find SCCs with Kosaraju's algorithm: search the transposed graph in reverse post-order."""
    successors = build_adjacency_list(links)
    predecessors = build_adjacency_list(link[::-1] for link in links)
    visited = set()
    post_order = [
        node
        for root, _ in links
        for node in _traverse_post_order(root, successors, visited)
    ]
    visited.clear()
    for root in reversed(post_order):
        component = sorted(_traverse_post_order(root, predecessors, visited))
        if len(component) > 1:
            yield from (
                (repo_key, node, component[0], len(component)) for node in component
            )


def _traverse_post_order(
    root: str, successors: dict, visited: set[str]
) -> Iterator[str]:
    """Yield the unvisited nodes reachable from ``root`` in depth-first post-order."""
    stack = [(root, False)]
    while stack:
        node, is_finished = stack.pop()
        if is_finished:
            yield node
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend((successor, False) for successor in successors[node])
