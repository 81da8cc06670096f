"""Word shingle sets encoded as compact, globally ordered lists of weighted tokens.

Shingles that occur in exactly the same sets always match together, so they are merged into one
token weighted by their count. Shingles unique to one set never match and are dropped. This reduces
a near-duplicate pair to about one token while preserving all overlaps. A token is a 64-bit integer
whose high bits increase with its frequency, so rare tokens sort first.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from codecensus.llm import arrays
from codecensus.llm.rows import IDENTITY_TYPE, identity
from codecensus.llm.words import WHITE_SPACE, split_words, window_hashes
from codecensus.scaling.joins import shuffle_partitions
from codecensus.storage.scratch import ScratchTables

# Caps the broadcast size. Any further hot shingle goes unsalted to one bucket, with the same result.
MAX_HOT_SHINGLES = 2_000_000

# Each row describes either a document and its set, or a shingle shared by several sets in a batch.
_SHINGLE_STATS_SCHEMA = f"identity {IDENTITY_TYPE}, node BIGINT, size BIGINT, shingle BIGINT, holders BIGINT"
_POSTINGS_SCHEMA = "bucket BIGINT, nodes ARRAY<BIGINT>, shingles ARRAY<BIGINT>"
_TOKEN_SCHEMA = "node BIGINT, token BIGINT, weight BIGINT"

_SIGNATURE_BITS = 56
_HOT_FREQUENCY_CLASS = 127

_Partitioner = Callable[[np.ndarray, np.ndarray], pa.RecordBatch]


class BucketingSettings(NamedTuple):
    """Settings for partitioning postings, i.e. ``(set, shingle)`` pairs, across tasks."""

    bucket_postings: int = 2_000_000
    fan_out: int = 4_096  # maximum number of splits per shuffle
    hot_shingle_sets: int = (
        50_000  # shingles in more sets than this are salted across all buckets
    )


class OrderedSets(NamedTuple):
    members: DataFrame  # (identity, node, size) per document, where node is a hash of its set
    sets: DataFrame  # (node, size, tokens) with ascending (token, weight, remaining)


class _ShingledTexts(NamedTuple):
    nodes: np.ndarray  # set hash per text
    sizes: np.ndarray  # set size per text
    holders: (
        np.ndarray
    )  # set hash for each entry in shingles; identical sets are deduplicated
    shingles: np.ndarray


def build_ordered_sets(
    docs: DataFrame,
    width: int,
    store: ScratchTables,
    bucketing: BucketingSettings = BucketingSettings(),
) -> OrderedSets:
    """Map each document to its shingle set, and tokenize the distinct sets that share a shingle.

    ``remaining`` is the total weight of a token and all later tokens. The texts are read twice:
    first to find set sizes and hot shingles, then to bucket the shingles for exact counting.
    """
    if bucketing.bucket_postings < 1 or bucketing.fan_out < 2:
        raise ValueError(
            "A bucket needs room for a posting, and a shuffle at least two ways"
        )
    arrays.limit_arrow_batch_size(docs)
    texts_df = docs.select(identity().alias("identity"), "text")
    compute_stats = partial(
        _compute_shingle_stats, arrays.arrow_schema(_SHINGLE_STATS_SCHEMA), width
    )
    stats_df = store(texts_df.mapInArrow(compute_stats, _SHINGLE_STATS_SCHEMA))
    members_df = stats_df.filter(col("node").isNotNull()).select(
        "identity", "node", "size"
    )

    sc = docs.sparkSession.sparkContext
    hot = sc.broadcast(_collect_hot_shingles(stats_df, bucketing.hot_shingle_sets))
    num_postings = members_df.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        shuffle_partitions(docs), num_postings // bucketing.bucket_postings
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("token"))
    sets_df = (
        _build_bucketed_postings(docs, width, num_buckets, bucketing.fan_out, hot)
        .groupBy("bucket")
        .applyInArrow(
            arrays.make_grouped_map_function(_build_weighted_tokens, hot), _TOKEN_SCHEMA
        )
        .groupBy("node", "token")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("remaining", F.sum("weight").over(suffix_window))
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("token", "weight", "remaining"))).alias(
                "tokens"
            )
        )
        .join(members_df.groupBy("node").agg(F.max("size").alias("size")), "node")
    )
    return OrderedSets(members_df, sets_df)


def _collect_hot_shingles(stats_df: DataFrame, frequency_threshold: int) -> pa.Array:
    hot_shingles_df = (
        stats_df.filter(col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter(col("holders") > frequency_threshold)
        .orderBy(desc("holders"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    return hot_shingles_df.toArrow()["shingle"].combine_chunks()


def _build_bucketed_postings(
    docs: DataFrame, width: int, buckets: int, fan_out: int, hot: Broadcast
) -> DataFrame:
    """Return the postings of all texts as ``_POSTINGS_SCHEMA`` rows, each within one bucket.

    Partitioning a batch directly into millions of buckets would produce one row per posting, so
    postings are shuffled by bucket range first and then subdivided. Deduplicating between stages
    keeps the data that exact duplicates send to a bucket from growing with the corpus.
    """
    spans = [1]
    while spans[-1] * fan_out < buckets:
        spans.append(spans[-1] * fan_out)
    coarsest_partitioner, *finer_partitioners = (
        partial(_bucket_postings, buckets, span, hot) for span in reversed(spans)
    )
    postings_df = docs.select("text").mapInArrow(
        partial(_build_postings, width, coarsest_partitioner), _POSTINGS_SCHEMA
    )
    for partitioner in finer_partitioners:
        rebalanced_df = postings_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket"
        )
        postings_df = rebalanced_df.mapInArrow(
            partial(_rebucket_postings, partitioner), _POSTINGS_SCHEMA
        )
    return postings_df


def _shingle_texts(texts: pa.Array, width: int) -> _ShingledTexts:
    words = split_words(texts, WHITE_SPACE, lower_case=True)
    # Pad non-empty texts shorter than the shingle width so they produce one shingle.
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - width + 1, 1), 0
    )
    padded_bounds = arrays.lengths_to_offsets(np.maximum(words.counts, width))
    padded_hashes = np.zeros(padded_bounds[-1], np.int64)
    padded_hashes[arrays.concat_ranges(padded_bounds[:-1], words.counts)] = (
        words.hashes()
    )
    shingles = window_hashes(padded_hashes, width)[
        arrays.concat_ranges(padded_bounds[:-1], shingle_counts)
    ]

    for text_shingles in np.split(shingles, np.cumsum(shingle_counts)[:-1]):
        text_shingles.sort()
    text_indices = arrays.lengths_to_parent_indices(shingle_counts)
    distinct_indices = arrays.find_run_offsets(text_indices, shingles)[:-1]
    text_indices = text_indices[distinct_indices]
    shingles = shingles[distinct_indices]
    sizes = np.bincount(text_indices, minlength=len(texts))
    nodes = arrays.sum_runs(shingles, arrays.lengths_to_offsets(sizes))

    is_first_occurrence = np.zeros(len(texts), bool)
    is_first_occurrence[np.unique(nodes, return_index=True)[1]] = True
    keep_mask = is_first_occurrence[text_indices]
    return _ShingledTexts(
        nodes, sizes, nodes[text_indices[keep_mask]], shingles[keep_mask]
    )


def _compute_shingle_stats(
    schema: pa.Schema, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, arrays.LARGE_SLICE_BYTES):
        nodes, sizes, _, shingles = _shingle_texts(batch["text"], width)
        yield arrays.record_batch(
            schema, identity=batch["identity"], node=nodes, size=sizes
        )
        shingles.sort()
        shared_shingles, duplicate_counts = np.unique(
            shingles[1:][np.diff(shingles) == 0], return_counts=True
        )
        yield arrays.record_batch(
            schema, shingle=shared_shingles, holders=duplicate_counts + 1
        )


def _build_postings(
    width: int, deal: _Partitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, arrays.LARGE_SLICE_BYTES):
        _, _, posting_nodes, shingles = _shingle_texts(batch["text"], width)
        yield deal(posting_nodes, shingles)


def _rebucket_postings(
    deal: _Partitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, shingles, _ = _count_distinct_pairs(*_flatten_postings(batch))
        yield deal(nodes, shingles)


def _bucket_postings(
    buckets: int, span: int, hot: Broadcast, nodes: np.ndarray, shingles: np.ndarray
) -> pa.RecordBatch:
    """Group postings into one row per range of ``span`` consecutive buckets."""
    salt = np.where(_is_in(shingles, hot.value), nodes, 0)
    range_ids = ((shingles ^ salt) % buckets // span).astype(
        np.min_scalar_type(buckets // span)
    )
    order = np.argsort(range_ids, kind="stable")
    bounds = arrays.find_run_offsets(range_ids[order])
    return pa.record_batch(
        {
            "bucket": range_ids[order[bounds[:-1]]].astype(np.int64),
            "nodes": arrays.list_array(nodes[order], bounds),
            "shingles": arrays.list_array(shingles[order], bounds),
        }
    )


def _flatten_postings(postings: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [arrays.flatten_lists(postings[name])[0] for name in ("nodes", "shingles")]


def _build_weighted_tokens(hot: Broadcast, bucket: pa.Table) -> pa.Table:
    nodes, shingles = _flatten_postings(bucket)
    order = np.argsort(shingles)
    nodes, shingles = nodes[order], shingles[order]
    posting_counts = np.diff(arrays.find_run_offsets(shingles))
    may_be_shared = np.repeat(posting_counts > 1, posting_counts) | _is_in(
        shingles, hot.value
    )
    shingles, nodes, _ = _count_distinct_pairs(
        shingles[may_be_shared], nodes[may_be_shared]
    )

    # Hot shingles are salted, so a bucket sees only some of their sets and cannot merge them.
    bounds = arrays.find_run_offsets(shingles)
    set_counts = np.diff(bounds)
    distinct_shingles = shingles[bounds[:-1]]
    is_hot = _is_in(distinct_shingles, hot.value)
    signature = np.where(
        is_hot, distinct_shingles, arrays.sum_runs(arrays.splitmix64(nodes), bounds)
    )
    frequency_class = np.where(
        is_hot, _HOT_FREQUENCY_CLASS, 3 * np.log2(set_counts)
    ).astype(np.int64)
    tokens = frequency_class << _SIGNATURE_BITS | signature & (1 << _SIGNATURE_BITS) - 1
    is_shared = np.repeat(is_hot | (set_counts > 1), set_counts)
    weighted_tokens = _count_distinct_pairs(
        nodes[is_shared], np.repeat(tokens, set_counts)[is_shared]
    )
    return pa.table(list(weighted_tokens), names=["node", "token", "weight"])


def _count_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs from two columns, with their counts."""
    order = np.lexsort([second, first])
    bounds = arrays.find_run_offsets(first[order], second[order])
    return first[order[bounds[:-1]]], second[order[bounds[:-1]]], np.diff(bounds)


def _is_in(shingles: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(shingles, value_set).to_numpy(zero_copy_only=False)
