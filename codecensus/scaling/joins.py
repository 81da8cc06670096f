"""Salted joins for skewed keys, and size-checked broadcast joins."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from codecensus.storage.scratch import materialize

# Caps the broadcast size in salted_join. Any key outside the top MAX_HOT_KEYS accounts for
# under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
ROWS_PER_TASK = 200_000
FAN_OUT_ROWS_PER_TASK = 250
MAX_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 64


def estimate_hash_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of ``df`` as an in-memory hash table."""
    row_bytes = sum(
        zeroifnull(octet_length(col(name).cast("string"))) for name in df.columns
    )
    return zeroifnull(F.sum(row_bytes + _ROW_OVERHEAD_BYTES))


def can_broadcast(keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether the estimated size of a materialized key table is within ``max_bytes``."""
    return keys.agg(estimate_hash_table_bytes(keys)).first()[0] <= max_bytes


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to the configured shuffle partition count, without AQE coalescing.

    AQE coalesces partitions by input size, which underestimates small but expensive rows.
    """
    return df.repartition(shuffle_partitions(df), *keys)


class HotKeys:
    """Salts the keys that have more than ``rows_per_task`` rows in a materialized ``df``."""

    def __init__(
        self, df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
    ) -> None:
        self._keys = list(keys)
        self._has_none = False
        self._slices = (
            df.groupBy(*keys)
            .agg(ceil(count("*") / rows_per_task).alias("slices"))
            .filter(col("slices") > 1)
            .orderBy(desc("slices"), *keys)
            .limit(MAX_HOT_KEYS)
        )

    def counted_once(self) -> Self:
        """Materialize the hot key counts so that joins in a loop do not recompute them."""
        self._slices = materialize(self._slices)
        self._has_none = self._slices.isEmpty()
        return self

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A {how} join cannot be salted")
        if self._has_none:
            return df.join(lookup, self._keys, how)
        salted, replicated = self.salted(df, lookup, salt_cols)
        return salted.join(replicated, [*self._keys, "salt"], how).drop("salt")

    def salted(
        self, df: DataFrame, lookup: DataFrame, salt_cols: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return ``df`` with a ``salt`` column, and ``lookup`` replicated for each salt bucket."""
        num_buckets = coalesce("slices", lit(1))

        def with_salt(side: DataFrame, salt: Column) -> DataFrame:
            with_bucket_counts = side.join(broadcast(self._slices), self._keys, "left")
            return with_bucket_counts.select(*side.columns, salt.alias("salt"))

        # Rows with a null join key never match, so they can go to any partition.
        has_null_key = array_max(array(*map(isnull, self._keys)))
        salt_hash = xxhash64(*salt_cols)
        return (
            with_salt(
                df,
                when(has_null_key, salt_hash).otherwise(pmod(salt_hash, num_buckets)),
            ),
            with_salt(lookup, explode(sequence(lit(0), num_buckets - 1))),
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``df.join(lookup, keys, how)``, salting the hot keys of ``df`` to reduce skew.

    A key with more than ``rows_per_task`` rows is split into buckets by a hash of ``salt_cols``,
    and its ``lookup`` rows are replicated for each bucket. ``df`` is scanned twice, first for its
    keys only, so it should be materialized. Right and full outer joins are not supported.
    """
    return HotKeys(df, keys, rows_per_task).join(df, lookup, salt_cols, how)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Broadcast-join a materialized ``lookup``, falling back to ``salted_join`` if it is large.

    Pass ``lookup_bytes`` if the result of ``estimate_hash_table_bytes`` is already known.
    """
    if lookup_bytes is None:
        lookup_bytes = lookup.agg(estimate_hash_table_bytes(lookup)).first()[0]
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, salt_cols, how)


def fan_out_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner-join with small salt buckets, for rows that each match many ``lookup`` rows."""
    salted, replicated = HotKeys(df, keys, FAN_OUT_ROWS_PER_TASK).salted(
        df, lookup, salt_cols
    )
    salted_keys = [*keys, "salt"]
    return (
        repartition_fixed(salted, *salted_keys)
        .join(repartition_fixed(replicated, *salted_keys), salted_keys)
        .drop("salt")
    )
