"""Filter a large table to the repositories or files that a run needs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from codecensus.scaling.joins import (
    MAX_BROADCAST_BYTES,
    can_broadcast,
    estimate_hash_table_bytes,
    salted_join,
)

MAX_LITERAL_KEYS = 10_000
FILES_PER_TASK = 20_000

# Caps the Bloom filter's broadcast size. The false positive rate is 2% at ten million keys.
BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_FILTER_HASHES = 4


@dataclass(frozen=True)
class RowFilter:
    """A callable that filters rows by ``keys``, which stored tables can use for file pruning."""

    keys: DataFrame
    narrow: Callable[[DataFrame], DataFrame]

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.narrow(df)


def build_repo_filter(
    repos: DataFrame,
    may_shuffle: bool = True,
    max_literal_keys: int = MAX_LITERAL_KEYS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> RowFilter:
    """Build a filter that keeps files whose ``repo_key`` is in the materialized table ``repos``.

    The cheapest strategy is chosen from the size of the key set. A small set becomes an ``IN``
    predicate, which lets Parquet skip row groups. A larger set is broadcast. Beyond that, a Bloom
    filter is applied, followed by a shuffle join that salts large repositories by path. Callers
    that can tolerate false positives may skip the shuffle with ``may_shuffle=False``.
    """
    keys = repos.select("repo_key")
    in_predicate, is_broadcastable = _measure(
        keys, max_literal_keys, max_broadcast_bytes
    )

    def apply_filter(files: DataFrame) -> DataFrame:
        if in_predicate is not None:
            return files.filter(in_predicate)
        if is_broadcastable:
            return files.join(broadcast(keys), "repo_key", "left_semi")
        candidates = apply_bloom_filter(files, keys)
        if may_shuffle:
            return salted_join(
                candidates, keys, ["repo_key"], ["path"], "left_semi", FILES_PER_TASK
            )
        return candidates

    return RowFilter(keys, apply_filter)


def build_key_filter(
    keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> RowFilter:
    """Build a filter for a table that is unique on the columns of ``keys``, so has no hot keys.

    Uses a broadcast join if ``keys`` is small enough, and a shuffle join otherwise. If the first
    key column has few distinct values, they are also pushed down to the scan as a predicate.
    """
    in_predicate, is_broadcastable = _measure(
        keys, MAX_LITERAL_KEYS, max_broadcast_bytes
    )
    lookup = broadcast(keys) if is_broadcastable else keys

    def apply_filter(df: DataFrame) -> DataFrame:
        candidates = df if in_predicate is None else df.filter(in_predicate)
        return candidates.join(lookup, keys.columns, "left_semi")

    return RowFilter(keys, apply_filter)


def _measure(
    keys: DataFrame, max_values: int, max_bytes: int
) -> tuple[Column | None, bool]:
    """Return an ``IN`` predicate on the first column, and whether ``keys`` can be broadcast.

    The predicate is None if the column has more than ``max_values`` distinct values.
    """
    name, dtype = keys.dtypes[0]
    hex_key = F.hex(col(name).cast("string"))
    sizes = dict(
        keys.groupBy(hex_key).agg(estimate_hash_table_bytes(keys)).take(max_values + 1)
    )
    if len(sizes) > max_values:
        return None, can_broadcast(keys, max_bytes)
    # A SQL expression needs a single JVM call, whereas ``isin`` needs several per value.
    values = ", ".join(
        f"CAST(STRING(X'{key}') AS {dtype})" for key in sizes if key is not None
    )
    return (
        expr(f"{name} IN ({values})" if values else "false"),
        sum(sizes.values()) <= max_bytes,
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows matching ``keys``, plus false positives. Each key sets bits in one 64-bit word."""
    word_index = pmod(xxhash64(*keys.columns), BLOOM_FILTER_WORDS).alias("word")
    mask = lit(0)
    for seed in range(_BLOOM_FILTER_HASHES):
        bit_index = pmod(F.hash(lit(seed), *keys.columns), 64)
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_filter = keys.groupBy(word_index).agg(bit_or(mask).alias("bits"))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "word")
    return joined.filter(col("bits").bitwiseAND(mask) == mask).select(*df.columns)
