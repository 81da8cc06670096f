"""Sample-based range partitioning of a table into key-ordered shards of nearly equal size.

Splitters from a size-weighted sample divide the keys into many more ranges than there are shards.
Range sizes are computed exactly, oversized ranges are resampled and split, and consecutive ranges
are merged into shards. Tasks sort individual ranges, so parallelism stays high with few shards.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from codecensus.llm.arrays import arrow_schema
from codecensus.llm.rows import pack_rows, unpack_rows
from codecensus.scaling.joins import shuffle_partitions
from codecensus.storage.scratch import materialize

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
MAX_WHOLE_GROUP_SHARE = 0.2

# A row's position is (key, tie). These are exclusive bounds on the tiebreaker.
_BEFORE_ALL_TIES, _AFTER_ALL_TIES = -1, 1 << 62

Splitter = tuple[Any, int]


def with_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    row_id: Column,
    ranges_per_shard: int = RANGES_PER_SHARD,
    seed: int = 0,
) -> DataFrame:
    """Add consecutive zero-based ``shard`` and ``slot``, ordered by a string or integer ``key``.

    Rows with equal keys share a shard unless they exceed ``MAX_WHOLE_GROUP_SHARE`` of a shard or
    the size of eight ranges, in which case they may be split by a hash of ``row_id``. Rows with
    the same key and row ID are never split. A shard deviates from its target size by at most two
    ranges or its largest unsplit key group.

    Null keys sort first. A null or non-positive size counts as 1. With fewer rows than shards,
    some shards are empty. The data collected and broadcast scales with the number of shards and
    shuffle partitions, regardless of row count. Rows are shuffled once.
    """
    if min(num_shards, ranges_per_shard) < 1:
        raise ValueError("There must be at least one shard and one range in each")
    tie = shiftrightunsigned(xxhash64(row_id), 2)
    packed_df = pack_rows(
        df,
        position=struct(key.alias("key"), tie.alias("tie")),
        weight=greatest(size.cast("long"), lit(1)),
    )
    target_num_ranges = max(num_shards * ranges_per_shard, 4 * shuffle_partitions(df))
    range_number, range_stats = _compute_ranges(
        materialize(packed_df.drop("row")), num_shards, target_num_ranges, seed
    )
    assignments_df = broadcast(
        df.sparkSession.createDataFrame(
            _assign_ranges_to_shards(range_stats, num_shards)
        )
    )
    offset_in_range = F.count("*").over(
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sharded_df = (
        packed_df.withColumn("range", range_number)
        .join(assignments_df, "range", "left")
        .withColumn("slot", col("first_slot") + offset_in_range)
    )
    return unpack_rows(sharded_df, "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` with files sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_ranges(
    positions_df: DataFrame, num_shards: int, target_num_ranges: int, seed: int
) -> tuple[Column, list[Row]]:
    """Iteratively split oversized ranges, then return the range number column and range stats."""
    splitters: set[Splitter] = set()
    for iteration in count():
        range_number = _range_number(positions_df.sparkSession, splitters)
        ranged_df = positions_df.withColumn("range", range_number)
        range_stats = _measure(ranged_df)
        total_weight = sum(stats.weight for stats in range_stats)
        target_weight = total_weight / target_num_ranges
        range_limit = 2 * target_weight
        group_limit = min(
            MAX_WHOLE_GROUP_SHARE * total_weight / num_shards, 4 * range_limit
        )
        oversized_ranges = {
            stats.range: stats
            for stats in range_stats
            if stats.is_divisible
            and stats.weight > (group_limit if stats.is_group else range_limit)
        }
        if not oversized_ranges:
            return range_number, range_stats
        oversized_df = ranged_df.filter(col("range").isin(list(oversized_ranges)))
        sample = _sample_by_weight(
            oversized_df, target_weight / SAMPLES_PER_RANGE, lit([seed, iteration])
        )
        for quantile_row in _weighted_quantiles(sample, target_weight):
            # Split on both sides to isolate a hot key, or a large row within one, in its own range.
            key, tie = quantile_row.position
            is_single_key = oversized_ranges[quantile_row.range].is_group
            tie_bounds = (
                (tie, tie + 1) if is_single_key else (_BEFORE_ALL_TIES, _AFTER_ALL_TIES)
            )
            splitters.update((key, tie) for tie in tie_bounds)


def _measure(ranged_df: DataFrame) -> list[Row]:
    min_position = F.min("position")
    max_position = F.max("position")
    range_stats_df = ranged_df.groupBy("range").agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("rows"),
        min_position["key"].eqNullSafe(max_position["key"]).alias("is_group"),
        (min_position != max_position).alias("is_divisible"),
    )
    return sorted(range_stats_df.collect())


def _sample_by_weight(
    ranged_df: DataFrame, weight_per_sample: float, seed: Column
) -> list[Row]:
    """Collect a sorted, weight-proportional sample of positions with the weight each represents."""
    uniform = xxhash64(seed, "position") / 2.0**64 + 0.5
    return (
        ranged_df.filter(uniform * weight_per_sample < col("weight"))
        .groupBy("range", "position")
        .agg(F.sum(greatest("weight", lit(weight_per_sample))).alias("weight"))
        .orderBy("position")
        .collect()
    )


def _weighted_quantiles(sample: Sequence[Row], step: float) -> Iterator[Row]:
    """Yield the sampled rows at which the cumulative weight crosses a multiple of ``step``."""
    running_weight = 0.0
    for row in sample:
        steps_crossed, running_weight = divmod(running_weight + row.weight, step)
        if steps_crossed:
            yield row


def _range_number(spark: SparkSession, splitters: set[Splitter]) -> Column:
    """Return a column counting the splitters at or before ``position``."""
    if not splitters:
        return lit(0)
    broadcast_splitters = spark.sparkContext.broadcast(
        sorted(_sort_key(*splitter) for splitter in splitters)
    )

    def find_range_numbers(positions: pa.Array) -> pa.Array:
        keys, tiebreakers = (field.to_pylist() for field in positions.flatten())
        range_numbers = (
            bisect_right(broadcast_splitters.value, position)
            for position in map(_sort_key, keys, tiebreakers)
        )
        return pa.array(range_numbers, pa.int32())

    return arrow_udf(find_range_numbers, "INT")("position")


def _sort_key(key: Any, tie: int) -> tuple:
    """Return a Python sort key that matches Spark's nulls-first ordering."""
    return key is not None, key, tie


def _assign_ranges_to_shards(range_stats: Sequence[Row], num_shards: int) -> pa.Table:
    """Assign each range to the shard containing its midpoint, and compute its first slot."""
    total_weight = sum(stats.weight for stats in range_stats)
    assignments = []
    shard_row_counts = [0] * num_shards
    cumulative_weight = 0
    for stats in range_stats:
        shard = (
            num_shards * (2 * cumulative_weight + stats.weight) // (2 * total_weight)
        )
        assignments.append(
            {
                "range": stats.range,
                "shard": shard,
                "first_slot": shard_row_counts[shard],
            }
        )
        shard_row_counts[shard] += stats.rows
        cumulative_weight += stats.weight
    return pa.Table.from_pylist(
        assignments, arrow_schema("range INT, shard INT, first_slot BIGINT")
    )
