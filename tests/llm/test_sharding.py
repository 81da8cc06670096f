"""Shards are balanced, sorted by key and have contiguous slots for any key distribution."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, length

from codecensus.llm import sharding
from tests.llm.corpus import (
    assert_columns_preserved,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

RECORDS_SCHEMA = "id BIGINT, name STRING, bytes BIGINT"


def shard(df, n_shards):
    return sharding.with_shards(df, n_shards, col("name"), col("bytes"), col("id"))


def collect_and_validate_shards(sharded_df, records):
    """Return rows grouped by shard, after checking completeness, key order and slot contiguity."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert_same_rows([row[:3] for row in rows], records)
    keys = [(row.name is not None, row.name) for row in rows]
    assert keys == sorted(keys)
    shards = defaultdict(list)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.fixture(scope="module")
def lopsided():
    """Skewed records: a third share one hot key, and low keys have far more bytes than high keys."""
    rng = random.Random(3)
    keys = [rng.randrange(2000) for _ in range(6000)]
    records = [(i, f"k{key:04}", 5 + 2000 // (key + 20)) for i, key in enumerate(keys)]
    return records + [(-i, 'k1000"\u00e9', 10) for i in range(1, 3001)]


def test_shards_are_balanced_and_only_hot_key_is_split(spark, lopsided):
    shards = collect_and_validate_shards(
        shard(create_df(spark, lopsided, RECORDS_SCHEMA), 12), lopsided
    )

    target_bytes = sum(size for *_, size in lopsided) / 12
    assert sorted(shards) == list(range(12))
    assert all(
        abs(sum(row.bytes for row in rows) - target_bytes) < 0.07 * target_bytes
        for rows in shards.values()
    )
    key_shard_pairs = {
        (row.name, shard_id)
        for shard_id, rows in shards.items()
        for row in rows
        if row.id >= 0
    }
    assert len(key_shard_pairs) == len(dict(key_shard_pairs))


def test_sharding_is_independent_of_row_order_and_partitioning(spark, lopsided):
    expected = shard(create_df(spark, lopsided, RECORDS_SCHEMA), 5).collect()
    assert_same_rows(
        shard(create_df(spark, lopsided[::-1], RECORDS_SCHEMA).repartition(7), 5),
        expected,
    )


@pytest.mark.parametrize(
    "records",
    [
        [],
        [(1, "a", 10)],
        [(None, None, None)] * 50 + [(1, None, 0), (2, "", -5), (3, "huge", 10**12)],
        [(1, "same", 7)] * 200 + [(i, None, 7) for i in range(200)],
    ],
    ids=["empty", "one", "nulls", "repeats"],
)
def test_assigns_slot_to_every_edge_case_row(spark, records):
    assert set(
        collect_and_validate_shards(
            shard(create_df(spark, records, RECORDS_SCHEMA), 4), records
        )
    ) <= set(range(4))


def test_conflicting_columns_and_written_shards(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_texts_df(spark, [(i, "x") for i in range(90)])
    )
    sharded_df = sharding.with_shards(
        docs_df, 3, col("doc_id"), length("text"), col("doc_id")
    )
    assert_columns_preserved(sharded_df, ["shard", "slot"])

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    middle_shard_df = spark.read.parquet(str(tmp_path / "shards/shard=1")).select(
        "doc_id", "slot"
    )
    assert_same_rows(middle_shard_df, [(30 + slot, slot) for slot in range(30)])
