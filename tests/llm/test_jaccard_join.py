"""The prefix-tree join matches a brute-force all-pairs comparison, however it is partitioned."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codecensus.llm import jaccard_join, prefix_tree
from codecensus.llm.jaccard_join import JoinSettings
from codecensus.llm.shingles import BucketingSettings, _build_bucketed_postings
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

COMPONENT_COLUMNS = ["doc_id", "n_shingles", "component_id"]
FINE_GRAINED_SETTINGS = JoinSettings(
    slice_load=3000,
    bucketing=BucketingSettings(bucket_postings=500, fan_out=4, hot_shingle_sets=10),
)


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def find_links_brute_force(shingle_sets, min_percent=75):
    pairs = combinations(sorted(shingle_sets), 2)
    overlaps = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    )
    return [
        link for link in overlaps if link[2] and 100 * link[2] >= min_percent * link[3]
    ]


def find_components_brute_force(docs):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _, _ in find_links_brute_force(shingle_sets):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for _ in range(n_edits):
        i = rng.randrange(len(edited))
        edited[i : i + rng.randint(0, 1)] = [f"edit{rng.randrange(50)}"] * rng.randint(
            0, 1
        )
    return edited


@pytest.fixture(scope="module")
def docs():
    """Small and large near-duplicate clusters, a chain of overlapping texts, and templated texts."""
    rng = random.Random(8)
    texts = [
        apply_random_edits(rng, words(i % 25, 20 + i % 25 * 5), rng.randrange(5))
        for i in range(120)
    ]
    texts += [
        apply_random_edits(rng, words("crowd", 90), rng.randrange(6))
        for _ in range(120)
    ]
    texts += [words("chain", 400)[start : start + 60] for start in range(0, 300, 6)]
    texts += [
        words("template", 60) + words(100 + i, rng.randint(5, 25)) for i in range(60)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@settings(max_examples=300, deadline=None)
@given(
    sides=st.tuples(
        *[st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1)] * 2
    ),
    private=st.integers(0, 2),
    percent=st.integers(1, 100),
)
def test_prefix_tree_matches_brute_force_on_weighted_sets(sides, private, percent):
    def total_weight(tokens):
        return sum(1 + token % 3 for token in tokens)

    def to_token_sets(sets):
        tokens = np.array([token for tokens in sets for token in sorted(tokens)])
        sizes = np.array([total_weight(tokens) + private for tokens in sets])
        return prefix_tree.TokenSets(
            sizes, np.cumsum([0, *map(len, sets)]), tokens, 1 + tokens % 3
        )

    indexed, probes = sides
    expected = [
        (member, probe, total_weight(a & b))
        for member, a in enumerate(indexed)
        for probe, b in enumerate(probes)
        if 100 * total_weight(a & b) >= percent * (total_weight(a | b) + 2 * private)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "CELLS_PER_PASS", 24)
        matches = prefix_tree.PrefixTree(to_token_sets(indexed), percent).matches(
            to_token_sets(probes)
        )
        actual = [
            (member, *pair) for member, *columns in matches for pair in zip(*columns)
        ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    "division", [JoinSettings(), FINE_GRAINED_SETTINGS], ids=["default", "fine"]
)
def test_components_match_brute_force(spark, docs, division):
    result_df = jaccard_join.cluster_similar_documents(
        create_texts_df(spark, docs), division
    )
    assert_same_rows(
        result_df.select(COMPONENT_COLUMNS), find_components_brute_force(docs)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, docs):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    min_id_by_set = {
        shingle_sets[doc_id]: doc_id for doc_id in sorted(shingle_sets, reverse=True)
    }

    join_settings = FINE_GRAINED_SETTINGS._replace(min_percent=60)
    result = jaccard_join.find_similar_pairs(
        create_texts_df(spark, docs), join_settings
    )

    assert_same_rows(
        result.members,
        [(doc_id, len(s), min_id_by_set[s]) for doc_id, s in shingle_sets.items()],
    )
    assert_same_rows(
        result.pairs,
        find_links_brute_force({doc_id: s for s, doc_id in min_id_by_set.items()}, 60),
    )


def test_threshold_boundary_short_texts_and_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    docs = [
        (1, "a b c d e f g"),
        (2, "A\tb c\nd  e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
        (5, "x y"),
        (6, " X  Y "),
        (7, "x y z"),
        (8, "\u00c9"),
        (9, "\u00e9"),
        (10, None),
        (11, None),
        (12, " \n"),
        (13, long_text),
        (14, long_text[100_000:]),
    ]
    id_edge_cases = [
        (5, "x y", 1, 5),
        (5, "other", 1, 5),
        (None, "x y z", 1, 7),
        (None, "lone", 1, None),
    ]
    docs_df = create_texts_df(spark, docs + [row[:2] for row in id_edge_cases])

    expected = find_components_brute_force(docs)
    assert [
        component_id for doc_id, _, component_id in expected if doc_id != component_id
    ] == [1, 5, 13]
    expected += [
        (doc_id, n_shingles, component_id)
        for doc_id, _, n_shingles, component_id in id_edge_cases
    ]
    assert_same_rows(
        jaccard_join.cluster_similar_documents(docs_df).select(COMPONENT_COLUMNS),
        expected,
    )


def test_work_scales_linearly_with_near_duplicate_cluster_size(spark, monkeypatch):
    original = words("crowd", 120)
    texts = [
        [*original[: i % 120], f"own{i}", *original[i % 120 :]] for i in range(2000)
    ]
    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def spy_tiles(*args):
        groups = original_tiles(*args)
        tile_row_counts.extend(row["count"] for row in groups.count().collect())
        return groups

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    docs_df = create_texts_df(spark, enumerate(map(" ".join, texts)))
    result_df = jaccard_join.cluster_similar_documents(
        docs_df, JoinSettings(slice_load=15_000)
    )

    assert result_df.filter("component_id = 0").count() == 2000
    assert max(tile_row_counts) < 150
    # An all-pairs comparison of the 50 slices would take 100 rows per document.
    assert sum(tile_row_counts) < 10 * 2000


def test_multi_stage_bucketing_packs_rows_and_deduplicates_postings(spark):
    texts = [generate_text(i, 24) for i in range(160)] + [
        generate_text("copied", 24)
    ] * 160
    docs_df = create_texts_df(spark, enumerate(texts)).repartition(16, "doc_id")
    no_hot_shingles = spark.sparkContext.broadcast(pa.array([], pa.int64()))

    def flatten_postings(rows):
        return [
            (row.bucket, *pair) for row in rows for pair in zip(row.nodes, row.shingles)
        ]

    single_stage, multi_stage = (
        _build_bucketed_postings(docs_df, 5, 256, fan_out, no_hot_shingles).collect()
        for fan_out in (256, 16)
    )
    assert sorted(flatten_postings(multi_stage)) == sorted(
        set(flatten_postings(single_stage))
    )
    assert len(flatten_postings(multi_stage)) < len(flatten_postings(single_stage))
    assert 5 * len(multi_stage) < len(single_stage)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 80)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (None, text),
        (3, "other"),
        (5, None),
    ]
    deduplicated_df = jaccard_join.drop_near_duplicates(
        with_conflicting_columns(create_texts_df(spark, rows))
    )
    assert_columns_preserved(deduplicated_df)
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(3, text), (3, "other"), (5, None)]
    )


def test_empty_input(spark):
    result = jaccard_join.find_similar_pairs(create_texts_df(spark, []))
    assert result.members.collect() == result.pairs.collect() == []
