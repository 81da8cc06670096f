"""Exact Jaccard set-similarity join that avoids comparing all pairs.

``items`` has one row per member of each set: ``(set_id, size, high, low)``, where ``size`` is the
set size and the last two are hashes that identify the member. It should be materialized, and
``set_id`` should be short because it is shuffled with every member.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from codecensus.scaling.joins import (
    MAX_HOT_KEYS,
    HotKeys,
    fan_out_join,
    lookup_join,
    salted_join,
)
from codecensus.scaling.ranks import with_cumulative_weight
from codecensus.scaling.selection import apply_bloom_filter
from codecensus.storage.scratch import ScratchTables, materialize, scratch_tables

ITEMS_PER_SHARD = 50_000
PAIRS_PER_TASK = 5_000
CROWDED_BUCKET_SETS = 100

# An item in roughly this many sets is a hot key, with too many rows to shuffle to one task.
_COMMON_HOLDERS = 10_000
_ROWS_PER_PROBE = 100
# A bucket ID is the item frequency followed by this many hash bits, so rare buckets sort first.
_BUCKET_HASH_BITS = 40
_BITMAP = [f"bitmap_{word}" for word in range(4)]
_SKETCH = ["shareable", *_BITMAP]


def find_similar_sets(
    items: DataFrame, min_similarity: float, items_per_shard: int = ITEMS_PER_SHARD
) -> DataFrame:
    """Return exact ``(set_a, set_b, shared, similarity)`` rows, one per similar pair."""
    with scratch_tables(items.sparkSession, "sets") as store:
        sets = store(
            _build_prefix_buckets(items, min_similarity, items_per_shard, store)
        )
        candidates = materialize(
            _generate_candidate_pairs(sets, min_similarity).select("a", "b").distinct()
        )
    return _measure(candidates, items, items_per_shard).filter(
        col("similarity") >= min_similarity
    )


def find_spanning_pairs(
    items: DataFrame, min_similarity: float, items_per_shard: int = ITEMS_PER_SHARD
) -> DataFrame:
    """Return enough ``(set_a, set_b)`` pairs to preserve the components of ``find_similar_sets``.

    A cluster of near-duplicates has quadratically many pairs. To avoid that, the sets in a hot
    bucket are first compared with its smallest set, the leader. Two sets that are similar to the
    same leader are already connected, so their pair is skipped.
    """
    with scratch_tables(items.sparkSession, "sets") as store:

        def verify_pairs(candidates: DataFrame) -> DataFrame:
            scored_pairs = _measure(candidates, items, items_per_shard)
            return scored_pairs.filter(col("similarity") >= min_similarity).select(
                "set_a", "set_b"
            )

        sets = store(
            _build_prefix_buckets(items, min_similarity, items_per_shard, store)
        )
        leader_candidates = store(_generate_leader_pairs(sets, min_similarity, store))
        if leader_candidates.isEmpty():
            leader_pairs = leader_candidates.select("a.set_id", "b.set_id")
            remaining_pairs = _generate_candidate_pairs(sets, min_similarity)
        else:
            leader_pairs = store(verify_pairs(leader_candidates))
            sets = store(
                sets.join(leader_pairs.toDF("leader", "set_id"), "set_id", "left")
            )
            leader_a, leader_b = (
                coalesce(f"{side}_leader", f"{side}.set_id") for side in "ab"
            )
            remaining_pairs = _generate_candidate_pairs(sets, min_similarity).filter(
                leader_a != leader_b
            )
        return materialize(
            verify_pairs(store(remaining_pairs.select("a", "b").distinct())).union(
                leader_pairs
            )
        )


def _bucket_shared_items(items: DataFrame) -> DataFrame:
    """Return ``(set_id, size, bucket, bit)`` for each item that occurs in more than one set.

    Items that occur in exactly the same sets share a bucket. Frequencies of the most common
    items are only estimated, which is safe because any bucket order finds the same pairs.
    """

    def build_bucket_id(frequency: Column, hash_value: Column) -> Column:
        rank = least(frequency, lit(2 ** (63 - _BUCKET_HASH_BITS) - 1))
        return shiftleft(rank, _BUCKET_HASH_BITS) + pmod(
            hash_value, lit(2**_BUCKET_HASH_BITS)
        )

    estimated_frequency = count("*") * _ROWS_PER_PROBE
    hot_items = materialize(
        items.filter(xxhash64("set_id", "high") % _ROWS_PER_PROBE == 0)
        .groupBy("high")
        .agg(build_bucket_id(estimated_frequency, col("high")).alias("bucket"))
        .filter(_item_frequency() >= _COMMON_HOLDERS)
        .orderBy(desc("bucket"))
        .limit(MAX_HOT_KEYS)
    )
    window = Window.partitionBy("high")
    bucket_id = build_bucket_id(
        count("*").over(window), bit_xor(xxhash64("set_id")).over(window)
    )
    bit = pmod(F.hash("high"), lit(64 * len(_BITMAP)))
    return (
        items.join(broadcast(hot_items), "high", "left_anti")
        .withColumn("bucket", bucket_id)
        .filter(_item_frequency() > 1)
        .unionByName(items.join(broadcast(hot_items), "high"))
        .select("set_id", "size", "bucket", bit.alias("bit"))
    )


def _item_frequency() -> Column:
    return shiftright("bucket", _BUCKET_HASH_BITS)


def _build_prefix_buckets(
    items: DataFrame, min_similarity: float, items_per_shard: int, store: ScratchTables
) -> DataFrame:
    """Return each set's sketch and its prefix ``buckets``, as ``(bucket, at_most)`` structs.

    This is prefix filtering (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search",
    2007). With items ordered from rare to common, two similar sets must share a prefix bucket.
    ``at_most`` is an upper bound on the overlap of a pair that first matches in that bucket. A set
    is sorted within one row, unless it is larger than a shard, when it gets one row per bucket.
    """
    shared_items = _bucket_shared_items(items)
    is_large = col("size") > items_per_shard
    if items.filter(is_large).isEmpty():
        return _bucket_small_sets(shared_items, min_similarity)
    shared_items = store(shared_items)
    small_sets = _bucket_small_sets(shared_items.filter(~is_large), min_similarity)
    return small_sets.unionByName(
        _bucket_large_sets(shared_items.filter(is_large), min_similarity)
    )


def _bucket_small_sets(shared_items: DataFrame, min_similarity: float) -> DataFrame:
    def build_entry(bucket: Column, index: Column) -> Column:
        return struct(
            bucket.alias("bucket"), (col("shareable") - index).alias("at_most")
        )

    def is_prefix_entry(entry: Column, index: Column) -> Column:
        is_duplicate = entry["bucket"].eqNullSafe(get("buckets", index - 1))
        return (entry["at_most"] / col("size") >= min_similarity) & ~is_duplicate

    return (
        # A task has too few items per set to benefit from partial aggregation before the shuffle.
        shared_items.repartition("set_id")
        .groupBy("set_id", "size")
        .agg(*_sketch_aggregates(), sort_array(collect_list("bucket")).alias("buckets"))
        .filter(col("shareable") / col("size") >= min_similarity)
        .withColumn(
            "buckets", F.filter(transform("buckets", build_entry), is_prefix_entry)
        )
    )


def _bucket_large_sets(shared_items: DataFrame, min_similarity: float) -> DataFrame:
    bucket_counts = materialize(
        shared_items.groupBy("set_id", "size", "bucket").count()
    )
    prefix_entries = (
        with_cumulative_weight(bucket_counts, ["set_id"], ["bucket"], col("count"))
        .withColumn("at_most", col("group_weight") - col("weight_before"))
        .filter(col("at_most") / col("size") >= min_similarity)
    )
    sketches = shared_items.groupBy("set_id").agg(*_sketch_aggregates())
    buckets = array(struct("bucket", "at_most")).alias("buckets")
    joined = HotKeys(bucket_counts, ["set_id"]).join(
        prefix_entries, sketches, ["bucket"]
    )
    return joined.select("set_id", "size", *_SKETCH, buckets)


def _sketch_aggregates() -> list[Column]:
    """Return aggregates of a set's shared items: a count, and a bitmap where each flips one bit."""
    mask = call_function("shiftleft", lit(1).cast("long"), col("bit") % 64)
    words = (
        bit_xor(when(shiftright("bit", 6) == word, mask).otherwise(0)).alias(name)
        for word, name in enumerate(_BITMAP)
    )
    return [count("*").alias("shareable"), *words]


def _explode_buckets(sets: DataFrame) -> DataFrame:
    return sets.select("*", inline("buckets")).drop("buckets")


def _prefix_columns(entries: DataFrame, side: str) -> DataFrame:
    non_key_columns = (name for name in entries.columns if name != "bucket")
    return entries.withColumnsRenamed(
        {name: f"{side}_{name}" for name in non_key_columns}
    )


def _generate_candidate_pairs(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return the pairs that could be similar, once for each bucket in which they match."""
    entries = _explode_buckets(sets)
    # The smaller set's best case is a match of equal size, so this filter can run before the join.
    max_overlap = col("at_most")
    smaller = entries.filter(
        max_overlap / (2 * col("size") - max_overlap) >= min_similarity
    )
    joined = fan_out_join(
        _prefix_columns(smaller, "a"),
        _prefix_columns(entries, "b"),
        ["bucket"],
        ["a_set_id"],
    )
    return _prune_candidate_pairs(joined, min_similarity)


def _generate_leader_pairs(
    sets: DataFrame, min_similarity: float, store: ScratchTables
) -> DataFrame:
    """Pair each set ``b`` with at most one leader ``a``, the smallest set in a shared hot bucket."""
    entries = _explode_buckets(sets).filter(_item_frequency() >= CROWDED_BUCKET_SETS)
    smallest_set = F.min(struct("size", "set_id", "at_most", *_SKETCH))
    leaders = store(
        entries.groupBy("bucket")
        .agg(smallest_set.alias("leader"), count("*").alias("sets"))
        .filter(col("sets") >= CROWDED_BUCKET_SETS)
        .select("bucket", "leader.*")
    )
    joined = lookup_join(
        _prefix_columns(entries, "b"),
        _prefix_columns(leaders, "a"),
        ["bucket"],
        ["b_set_id"],
    )
    return (
        _prune_candidate_pairs(joined, min_similarity)
        .groupBy("b")
        .agg(F.min("a").alias("a"))
    )


def _prune_candidate_pairs(candidates: DataFrame, min_similarity: float) -> DataFrame:
    """Keep pairs of a set ``a`` and a larger set ``b`` whose upper bound meets ``min_similarity``.

    Each bit that differs between two bitmaps implies an item found in only one of the sets (Sandes,
    Teodoro and Melo, "Bitmap filter", 2020). This prunes most pairs before they are shuffled.
    """
    hamming_distance = sum(
        bit_count(col(f"a_{w}").bitwiseXOR(col(f"b_{w}"))) for w in _BITMAP
    )
    bitmap_bound = shiftright(
        col("a_shareable") + col("b_shareable") - hamming_distance, 1
    )
    max_overlap = least("a_at_most", "b_at_most", bitmap_bound)
    size_a, size_b = col("a_size"), col("b_size")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("a_set_id") < col("b_set_id"))
    )
    set_structs = {
        side: struct(
            *(col(f"{side}_{name}").alias(name) for name in ("size", "set_id"))
        )
        for side in "ab"
    }
    max_similarity = max_overlap / (size_a + size_b - max_overlap)
    return candidates.filter(
        is_ordered & (max_similarity >= min_similarity)
    ).withColumns(set_structs)


def _measure(pairs: DataFrame, items: DataFrame, items_per_shard: int) -> DataFrame:
    """Compute ``(set_a, set_b, shared, similarity)`` for the candidate pairs.

    Each set is hash-partitioned into a power-of-two number of shards. If two sets have different
    shard counts, each finer shard lies within exactly one coarser shard, so the result stays exact.
    """

    def get_shard_count(size_column: str) -> Column:
        exponent = greatest(ceil(log2(col(size_column) / items_per_shard)), lit(0))
        return F.pow(2, exponent).cast("bigint")

    candidate_ids = pairs.select(explode(array("a.set_id", "b.set_id")).alias("set_id"))
    items = apply_bloom_filter(items, candidate_ids)
    shards = items.groupBy("set_id", pmod("high", get_shard_count("size"))).agg(
        collect_list("low")
    )
    shard_ids = sequence(
        lit(0), greatest(get_shard_count("a.size"), get_shard_count("b.size")) - 1
    )
    shard_pairs = pairs.withColumn("shard", explode(shard_ids))
    for side in "ab":
        shard_pairs = shard_pairs.withColumn(f"set_{side}", col(f"{side}.set_id"))
        shard_pairs = shard_pairs.withColumn(
            f"shard_{side}", col("shard") % get_shard_count(f"{side}.size")
        )
    joined = shard_pairs
    for side in "ab":
        join_keys = [f"set_{side}", f"shard_{side}"]
        hot_keys = HotKeys(shard_pairs, join_keys, PAIRS_PER_TASK)
        joined = hot_keys.join(
            joined, shards.toDF(*join_keys, f"items_{side}"), ["a", "b"]
        )
    return (
        joined.groupBy("a", "b")
        .agg(F.sum(size(array_intersect("items_a", "items_b"))).alias("shared"))
        .select("a.set_id", "b.set_id", "shared", _jaccard(col("shared")))
        .toDF("set_a", "set_b", "shared", "similarity")
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("a.size") + col("b.size") - overlap)
