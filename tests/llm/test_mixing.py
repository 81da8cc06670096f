"""Per-source mixing targets match hand-computed values, and sampling meets them."""

import random

import pytest

from codecensus.llm import mixing
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    assert_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

SOURCE_DOCS_SCHEMA = f"{TEXTS_SCHEMA}, source STRING"
SOURCE_SIZES = {"small": 1000, "middle": 3000, "large": 12_000, None: 4000}


def make_recipe(spark, weights, volume, max_epochs=2, seed=0):
    weights_df = create_df(spark, weights.items(), "source STRING, weight BIGINT")
    return mixing.MixConfig(weights_df, volume, max_epochs, seed)


@pytest.fixture(scope="module")
def docs(spark):
    """Pairs of documents with a total of 50 words per pair."""
    rng = random.Random(9)
    splits = [
        (source, rng.randint(0, 50))
        for source in SOURCE_SIZES
        for _ in range(SOURCE_SIZES[source] // 50)
    ]
    texts = [
        ("w\n" * size, source)
        for source, first_size in splits
        for size in (first_size, 50 - first_size)
    ]
    return create_df(
        spark, [(i, *row) for i, row in enumerate(texts)], SOURCE_DOCS_SCHEMA
    )


@pytest.mark.parametrize(
    ("weights", "volume", "targets"),
    [
        ((1, 1, 1, 1), 0.2, (1000, 1000, 1000, 1000)),
        ((6, 1, 2, 1), 1.5, (2000, 6000, 44_000 / 3, 22_000 / 3)),
        ((1, 1, 1, 1), 5, (2000, 6000, 24_000, 8000)),
        ((1, 0, None, 1), 0.3, (2000, 0, 0, 4000)),
    ],
    ids=["no-cap", "caps-in-turn", "too-little-text", "no-weight"],
)
def test_targets_are_met_within_half_a_document(spark, docs, weights, volume, targets):
    rows = mixing.compute_mix_counts(
        docs, make_recipe(spark, dict(zip(SOURCE_SIZES, weights)), volume)
    ).collect()
    for (source, size), target in zip(SOURCE_SIZES.items(), targets):
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 25
        assert all(
            target // size <= row.copies <= min(2, target // size + 1)
            for row in source_rows
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, docs):
    def sample_doc_ids(df, seed):
        config = make_recipe(spark, dict.fromkeys(SOURCE_SIZES, 1), 0.5, seed=seed)
        return sorted(row.doc_id for row in mixing.mix_documents(df, config).collect())

    assert (
        sample_doc_ids(docs, 1)
        == sample_doc_ids(docs.repartition(5), 1)
        != sample_doc_ids(docs, 2)
    )


def test_weights_cycle_over_sources_in_code_point_order(spark):
    sources = ["B", "a", "a10", "a2", "\uff5e", "\U0001f600", None]
    docs_df = create_df(
        spark, [(0, "", source) for source in sources[::-1] * 2], SOURCE_DOCS_SCHEMA
    )
    assert_same_rows(
        mixing.assign_cyclic_weights(docs_df, (5, 2, 1)),
        zip(sources, [5, 2, 1, 5, 2, 1, 5]),
    )


def test_edge_case_rows_are_upsampled_unchanged(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 200_000, None),
        (2, None, "x"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, (3, " ", "wordless")], SOURCE_DOCS_SCHEMA)
    )
    mixed_df = mixing.mix_documents(
        docs_df, mixing.MixConfig(mixing.assign_cyclic_weights(docs_df, [1]), 9, 3)
    )
    assert_columns_preserved(mixed_df)
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), rows * 3)


def test_empty_input(spark):
    assert (
        mixing.mix_documents(
            create_df(spark, [], SOURCE_DOCS_SCHEMA), make_recipe(spark, {}, 1)
        ).collect()
        == []
    )
