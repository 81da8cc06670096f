"""Exact Jaccard similarity self-join of documents on their word shingles.

Each set is ordered rarest token first (see ``shingles``) and indexed in a prefix tree (see
``prefix_tree``). This module distributes the trees across the cluster. It uses prefix filtering:
two similar sets must share a token in their *prefix*, the tokens with enough remaining weight to
reach the threshold. Each set is indexed once, in the tree of its *family* (a group of sets formed
by shared prefix tokens), and probes only the families that contain one of its prefix tokens. Large
families are split into slices to bound the work per task.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
yields one shingle. Null or blank text yields an empty set and matches nothing. Shingles and whole
sets are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    size,
    to_json,
    when,
    xxhash64,
)

from codecensus.graphs.components import connected_components
from codecensus.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    make_grouped_map_function,
)
from codecensus.llm.prefix_tree import PrefixTree, TokenSets
from codecensus.llm.rows import (
    semi_join_by_identity,
    identity,
    pack_rows,
    unpack_rows,
    anti_join_by_identity,
)
from codecensus.llm.shingles import BucketingSettings, build_ordered_sets
from codecensus.scaling.joins import repartition_fixed, salted_join
from codecensus.scaling.ranks import top_k_per_group
from codecensus.storage.scratch import ScratchTables, materialize, scratch_tables

_EDGES = "src BIGINT, dst BIGINT"
_LINKS = f"{_EDGES}, intersection BIGINT, union BIGINT"

# Fixed overhead added to each set's token count, to bound the number of sets per slice.
_LOAD_PER_SET = 256


class JoinSettings(NamedTuple):
    shingle_words: int = 5
    min_percent: int = 75
    # These two settings only control partitioning and do not affect the result.
    slice_load: int = 500_000
    bucketing: BucketingSettings = BucketingSettings()


class SimilarPairs(NamedTuple):
    members: (
        DataFrame  # (doc_id, n_shingles, representative: smallest id with the same set)
    )
    pairs: DataFrame  # (left_id, right_id, intersection, union) between representatives


class _Candidates(NamedTuple):
    members: DataFrame  # (identity, node, size) per document
    sets: DataFrame  # (node, size, tokens, weights, load, family) per candidate set
    prefixes: DataFrame  # (node, size, token, max_partner)


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarPairs:
    """Return each similar pair of distinct sets once, plus each document's representative."""
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        members, sets, prefixes = _find_candidates(docs, settings, store)
        tiles = _tiles(
            sets, store(_build_probe_rows(sets, prefixes, lit(False))), settings
        )
        edges = tiles.applyInArrow(
            make_grouped_map_function(_build_all_edges, settings.min_percent), _LINKS
        )
        representatives = store(
            members.groupBy("node").agg(F.min("identity.doc_id").alias("name"))
        )
        for join_key, salt_col in (("src", "dst"), ("dst", "src")):
            edges = salted_join(
                store(edges),
                representatives.toDF(join_key, f"{join_key}_id"),
                [join_key],
                [salt_col],
            )
        sorted_ids = array_sort(array("src_id", "dst_id"))
        pairs = edges.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "intersection",
            "union",
        )
        representative_id = when(col("size") > 0, col("name")).otherwise(
            col("identity.doc_id")
        )
        labeled_members = salted_join(
            members, representatives, ["node"], ["identity"]
        ).select(
            "identity.doc_id",
            col("size").alias("n_shingles"),
            representative_id.alias("representative"),
        )
        return SimilarPairs(materialize(labeled_members), materialize(pairs))


def cluster_similar_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``(doc_id, identity, n_shingles, component_id, is_first)`` for each input row.

    A cluster is a connected component of the similarity graph (see ``find_similar_pairs``). Its
    ``component_id`` is its smallest ``doc_id``, null only if all its ids are null, and ``is_first``
    flags that document. Rows with the same id but different text are separate documents.

    The full pair table is never built. Each task emits only a spanning forest of its matches, and
    sets already known to be connected do not probe each other, so the cost of a very large cluster
    of near-duplicates is linear rather than quadratic in its size.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        members, sets, prefixes = _find_candidates(docs, settings, store)
        sets, known_edges = _connect_large_groups(sets, settings, store)
        tiles = _tiles(
            sets,
            store(_build_probe_rows(sets, prefixes, col("is_connected"))),
            settings,
        )
        edges = tiles.applyInArrow(
            make_grouped_map_function(_build_spanning_edges, settings.min_percent),
            _EDGES,
        )
        components = connected_components(store(edges.union(known_edges)))

        clustered = store(
            salted_join(
                members.filter("size > 0"), components, ["node"], ["identity"], "left"
            )
            .withColumn("component", coalesce("component", "node"))
            .drop("node")
        )
        representatives = clustered.groupBy("component").agg(
            F.min("identity").alias("first")
        )
        labeled_members = salted_join(
            clustered, representatives, ["component"], ["identity"]
        ).drop("component")
        empty_docs = (
            members.filter("size = 0").drop("node").withColumn("first", col("identity"))
        )
        return materialize(
            labeled_members.unionByName(empty_docs).select(
                "identity.doc_id",
                "identity",
                col("size").alias("n_shingles"),
                col("first.doc_id").alias("component_id"),
                (col("identity") == col("first")).alias("is_first"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one unchanged row per cluster: a single copy of its first document."""
    duplicate_keys = materialize(
        cluster_similar_documents(docs, settings)
        .groupBy("identity", "is_first")
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    unique_docs = anti_join_by_identity(docs, duplicate_keys)
    repeated_first_keys = duplicate_keys.filter("is_first")
    if repeated_first_keys.isEmpty():
        return unique_docs
    exact_duplicates = pack_rows(
        semi_join_by_identity(docs, repeated_first_keys), identity=identity()
    )
    return unique_docs.union(
        unpack_rows(
            top_k_per_group(exact_duplicates, ["identity"], [to_json("row")], 1)
        )
    )


def _find_candidates(
    docs: DataFrame, settings: JoinSettings, store: ScratchTables
) -> _Candidates:
    """Select candidate sets by prefix and size filtering, and assign each to one family."""
    percent = settings.min_percent
    if not 0 < percent <= 100 or settings.shingle_words < 1:
        raise ValueError(
            "A similarity from 1 to 100 percent and a word per shingle are needed"
        )

    def in_prefix(token: Column) -> Column:
        return 100 * token["remaining"] >= percent * col("size")

    members, sets = build_ordered_sets(
        docs, settings.shingle_words, store, settings.bucketing
    )
    sets = store(sets.filter(in_prefix(col("tokens")[0])))
    # Upper bound on the size of a similar set, assuming this is the first token they share.
    max_partner = expr(f"{100 + percent} * remaining DIV {percent} - size").alias(
        "max_partner"
    )
    prefixes = sets.select(
        "node", "size", inline(F.filter("tokens", in_prefix))
    ).select("node", "size", "token", max_partner)
    token_stats = (
        prefixes.groupBy("token")
        .agg(
            F.min("node").alias("family"), count("*").alias("holders"), *_size_bounds()
        )
        .filter(col("holders") > 1)
    )
    shared_prefixes = store(
        salted_join(prefixes, token_stats, ["token"], ["node"]).filter(
            _fits_size_bounds()
        )
    )
    candidate_sets = sets.join(
        shared_prefixes.groupBy("node").agg(F.min("family").alias("family")), "node"
    ).select(
        "node",
        "size",
        col("tokens.token").alias("tokens"),
        col("tokens.weight").alias("weights"),
        (size("tokens") + _LOAD_PER_SET).alias("load"),
        "family",
    )
    return _Candidates(
        members, store(candidate_sets), shared_prefixes.select(*prefixes.columns)
    )


def _size_bounds() -> list[Column]:
    return [
        F.min("size").alias("their_min_size"),
        F.max("max_partner").alias("their_max_partner"),
    ]


def _fits_size_bounds() -> Column:
    is_large_enough = col("max_partner") >= col("their_min_size")
    return is_large_enough & (col("size") <= col("their_max_partner"))


def _connect_large_groups(
    sets: DataFrame, settings: JoinSettings, store: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return ``sets`` with an ``is_connected`` flag, and the edges connecting the flagged families.

    Each multi-slice family first probes just one of its slices. Any resulting component larger
    than a slice becomes its own family, which needs no further internal comparisons.
    """
    large_families = store(_find_multi_slice_groups(sets, "family", settings))
    if large_families.isEmpty():
        empty_edges = sets.select("node", "family").limit(0)
        return sets.withColumn("is_connected", lit(False)), empty_edges
    large_family_sets = store(salted_join(sets, large_families, ["family"], ["node"]))
    sampled_sets = large_family_sets.filter(
        pmod(xxhash64("family", "node"), col("n_slices")) == 0
    )
    tiles = _tiles(
        sampled_sets, large_family_sets.withColumn("visited", col("family")), settings
    )
    edges = store(
        tiles.applyInArrow(
            make_grouped_map_function(_build_spanning_edges, settings.min_percent),
            _EDGES,
        )
    )

    components = store(
        connected_components(edges).join(
            large_family_sets.select("node", "load"), "node"
        )
    )
    large_components = _find_multi_slice_groups(components, "component", settings)
    connected_nodes = salted_join(
        components.drop("load"), large_components, ["component"], ["node"], "left_semi"
    )
    reassigned_sets = sets.join(connected_nodes, "node", "left").withColumns(
        {
            "family": coalesce(bitwise_not("component"), "family"),
            "is_connected": col("component").isNotNull(),
        }
    )
    return store(reassigned_sets), components.select("node", "component")


def _build_probe_rows(
    sets: DataFrame, prefixes: DataFrame, is_connected: Column
) -> DataFrame:
    """Replicate each set once per family it must probe, with that family's id in ``visited``.

    For any two families, sets in the one with the higher id probe the one with the lower id.
    """
    node_families = sets.select("node", "family", is_connected.alias("is_connected"))
    family_prefixes = prefixes.join(node_families, "node")
    family_bounds = family_prefixes.groupBy(
        "token", col("family").alias("visited")
    ).agg(*_size_bounds())
    should_probe_own_family = (col("visited") == col("family")) & ~col("is_connected")
    probe_targets = (
        salted_join(family_prefixes, family_bounds, ["token"], ["node"])
        .filter(
            ((col("visited") < col("family")) | should_probe_own_family)
            & _fits_size_bounds()
        )
        .select("node", "visited")
        .distinct()
    )
    return sets.join(probe_targets, "node")


def _find_multi_slice_groups(
    sets: DataFrame, key: str, settings: JoinSettings
) -> DataFrame:
    n_slices = ceil(F.sum("load") / settings.slice_load).alias("n_slices")
    return sets.groupBy(key).agg(n_slices).filter(col("n_slices") > 1)


def _tiles(stored: DataFrame, visits: DataFrame, settings: JoinSettings) -> GroupedData:
    """Pair every build-side (``stored``) and probe-side (``visits``) slice of a family in a tile."""
    columns = ["node", "size", "tokens", "weights", "load", "family"]
    both_sides = stored.select(
        *columns, col("family").alias("visited"), lit(True).alias("is_stored")
    ).union(visits.select(*columns, "visited", lit(False)))

    def count_slices(on_side: Column) -> Column:
        return ceil(F.sum(when(on_side, col("load"))) / settings.slice_load)

    def explode_slice_ids(on_side: Column, count_col: str) -> Column:
        hashed_slice = array(pmod(xxhash64("node"), col(count_col)))
        return explode(
            when(on_side, hashed_slice).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    is_stored = col("is_stored")
    slice_counts = both_sides.groupBy("visited").agg(
        count_slices(is_stored).alias("trees"),
        count_slices(~is_stored).alias("parties"),
    )
    tiled = (
        salted_join(both_sides, slice_counts.dropna(), ["visited"], ["node"])
        .withColumn("tree", explode_slice_ids(is_stored, "trees"))
        .withColumn("party", explode_slice_ids(~is_stored, "parties"))
    )
    tile_keys = ["visited", "tree", "party"]
    return repartition_fixed(tiled, *tile_keys).groupBy(*tile_keys)


def _iter_tile_edges(tile: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield edges as ``_LINKS`` column arrays, one build-side set at a time."""

    def extract_side(is_stored: bool) -> tuple[np.ndarray, np.ndarray, TokenSets]:
        rows = tile.filter(pc.equal(tile["is_stored"], is_stored))
        (tokens, lengths), (weights, _) = flatten_lists(rows["tokens"]), flatten_lists(
            rows["weights"]
        )
        sets = TokenSets(
            rows["size"].to_numpy(), lengths_to_offsets(lengths), tokens, weights
        )
        return rows["node"].to_numpy(), rows["family"].to_numpy(), sets

    (build_nodes, build_families, build_sets), (
        probe_nodes,
        probe_families,
        probe_sets,
    ) = extract_side(True), extract_side(False)
    if not len(build_nodes):
        return
    for build_idx, probe_idx, overlaps in PrefixTree(build_sets, percent).matches(
        probe_sets
    ):
        # Sets in one family match themselves and each other, so drop self and mirrored pairs.
        is_new = (probe_families[probe_idx] != build_families[build_idx]) | (
            probe_nodes[probe_idx] > build_nodes[build_idx]
        )
        probe_idx = probe_idx[is_new]
        overlaps = overlaps[is_new]
        unions = build_sets.sizes[build_idx] + probe_sets.sizes[probe_idx] - overlaps
        yield probe_nodes[probe_idx], np.full(
            len(probe_idx), build_nodes[build_idx]
        ), overlaps, unions


def _build_all_edges(percent: int, tile: pa.Table) -> pa.Table:
    columns = np.hstack([np.empty((4, 0), np.int64), *_iter_tile_edges(tile, percent)])
    return pa.table(list(columns), names=["src", "dst", "intersection", "union"])


def _build_spanning_edges(percent: int, tile: pa.Table) -> pa.Table:
    """Return edges linking each node to the smallest node of its component within the tile."""
    nodes = np.unique(tile["node"].to_numpy())
    roots = np.arange(len(nodes))
    for probe_nodes, build_nodes, _, _ in _iter_tile_edges(tile, percent):
        linked_roots = roots[
            np.searchsorted(nodes, np.append(probe_nodes, build_nodes[:1]))
        ]
        if len(linked_roots) and linked_roots.min() < linked_roots.max():
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    is_non_root = nodes != nodes[roots]
    return pa.table({"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]})
