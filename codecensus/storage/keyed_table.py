"""A Parquet table with atomic upserts by key and data skipping for key lookups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from codecensus.scaling.joins import can_broadcast, shuffle_partitions
from codecensus.scaling.selection import RowFilter
from codecensus.storage.filesystem import FileSystem
from codecensus.storage.folders import BatchFolder, new_batch_name

BUCKET_BYTES = 128 << 20
ROW_GROUP_BYTES = 8 << 20
# Maximum size of each Bloom filter, which lets scans for many scattered keys skip row groups.
KEY_FILTER_BYTES = 128 << 10
# Number of keys a task can deduplicate and sort in memory without spilling.
KEYS_PER_TASK = 1_000_000
KEYS_PER_BUCKET = 5_000_000

_MERGED_FROM = "merged-from-"
_BUCKET_OF = "bucket_of_"


class KeyedTable:
    """A merge-on-read table of batches, with last-write-wins semantics per key.

    Upserts write only their own rows and are atomic, so a failed job leaves the table unchanged.
    Large batches are hash-bucketed by the first key column and sorted, so lookups read only the
    matching buckets and skip most row groups. After ``compact_after`` upserts, the latest batches
    are compacted, excluding any much larger older batch. Superseded batches can be cleaned up by
    a retention policy. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 20,
    ) -> None:
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._folder = BatchFolder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._compact_after = compact_after

    def exists(self) -> bool:
        return bool(self._folder.batches())

    def create(self, df: DataFrame, estimated_bytes: int = 0) -> None:
        """Create the table from ``df`` if it does not exist. Keys in ``df`` must be unique.

        Pass ``estimated_bytes`` to avoid writing a large input twice, once to measure its size.
        """
        if not self.exists():
            self._publish(df, "created", estimated_bytes)

    def has_batch(self, batch: str) -> bool:
        """Return whether an upsert with this batch name has been applied."""
        return any(_parse_batch_label(name) == batch for name in self._folder.batches())

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Upsert ``df``, which must have unique keys. Named batches are idempotent."""
        batch = batch or new_batch_name()
        if self.has_batch(batch):
            return
        self._publish(df, batch)
        self._compact()

    def read(self, key_filter: RowFilter | None = None) -> DataFrame:
        """Read the latest row per key, applying ``key_filter`` at scan time, before any shuffle."""
        return self._current(self._live_batches(), key_filter)

    def _compact(self) -> None:
        live_batches = self._live_batches()
        if len(live_batches) > self._compact_after:
            sizes = [self._size(name) for name in live_batches]
            start = len(live_batches) - 2
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self._merge(live_batches[start:], sum(sizes[start:]))

    def _current(self, batches: list[str], key_filter: RowFilter | None) -> DataFrame:
        base_df = self._scan(batches[:1], key_filter)
        update_batches = batches[1:]
        if not update_batches:
            return base_df.drop("stored_in")
        updates_df = self._scan(update_batches, key_filter)
        updated_keys_df = updates_df.select(*self._keys)
        if key_filter is None and can_broadcast(updated_keys_df):
            updated_keys_df = broadcast(updated_keys_df)
        if len(update_batches) > 1:
            # Batch directories are numbered sequentially, so path order matches write order.
            newest_first = Window.partitionBy(*self._keys).orderBy(desc("stored_in"))
            ranked_df = updates_df.withColumn("age", row_number().over(newest_first))
            updates_df = ranked_df.filter(col("age") == 1).drop("age")
        return updates_df.unionByName(
            base_df.join(updated_keys_df, self._keys, "left_anti")
        ).drop("stored_in")

    def _live_batches(self) -> list[str]:
        """Return the batches not superseded by compaction, oldest first."""
        batches: list[str] = []
        for name in self._folder.batches():
            if _parse_batch_label(name).startswith(_MERGED_FROM):
                first_merged = int(_parse_batch_label(name).removeprefix(_MERGED_FROM))
                batches = [
                    batch
                    for batch in batches
                    if _parse_batch_number(batch) < first_merged
                ]
            batches.append(name)
        return batches

    def _scan(self, batches: list[str], key_filter: RowFilter | None) -> DataFrame:
        paths = [path for name in batches for path in self._folders(name, key_filter)]
        if not paths:
            return self._spark.createDataFrame(
                [], f"{self._schema}, stored_in STRING"
            ).limit(0)
        df = self._spark.read.load(
            paths, "parquet", self._schema, recursiveFileLookup=True
        )
        with_path_df = df.withColumn("stored_in", col("_metadata.file_path"))
        return key_filter(with_path_df) if key_filter else with_path_df

    def _folders(self, batch: str, key_filter: RowFilter | None) -> list[str]:
        """Return the paths to scan for a batch, pruning buckets that cannot match the filter."""
        location = self._folder.location(batch)
        dirs = {
            name
            for name in self._files.names_in(location)
            if name.startswith(_BUCKET_OF)
        }
        if key_filter is None or not dirs:
            return [location]
        bucket_col = min(dirs).partition("=")[0]
        buckets_df = key_filter.keys.select(
            self._bucket(int(bucket_col.removeprefix(_BUCKET_OF)))
        ).distinct()
        candidate_dirs = {
            f"{bucket_col}={bucket}" for (bucket,) in buckets_df.collect()
        }
        return [f"{location}/{name}" for name in sorted(dirs & candidate_dirs)]

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self._keys[0]), num_buckets)

    def _size(self, batch: str) -> int:
        return self._files.size(self._folder.location(batch))

    def _merge(self, batches: list[str], size: int) -> None:
        self._publish(
            self._current(batches, None),
            f"{_MERGED_FROM}{_parse_batch_number(batches[0])}",
            size,
        )

    def _next_name(self, label: str) -> str:
        names = self._folder.batches()
        return f"{_parse_batch_number(names[-1]) + 1 if names else 0:010d}-{label}"

    def _publish(self, df: DataFrame, label: str, estimated_bytes: int = 0) -> None:
        name = self._next_name(label)
        if (num_buckets := 1 + estimated_bytes // BUCKET_BYTES) > 1:
            self._folder.publish(name, self._bucketed(df, num_buckets).parquet)
            return
        self._folder.append(df, name)
        if (size := self._size(name)) > 2 * BUCKET_BYTES:
            self._merge([name], size)

    def _bucketed(self, df: DataFrame, num_buckets: int) -> DataFrameWriter:
        """Return a bucketed writer. Rebalancing splits skewed buckets across tasks and files."""
        bucket_col = f"{_BUCKET_OF}{num_buckets}"
        bucketed_df = df.withColumn(bucket_col, self._bucket(num_buckets))
        return self._sorted_into(bucket_col, bucketed_df.hint("rebalance", bucket_col))

    def _sorted_into(self, bucket_col: str, df: DataFrame) -> DataFrameWriter:
        return (
            df.sortWithinPartitions(bucket_col, *self._keys)
            .write.partitionBy(bucket_col)
            .option("parquet.block.size", ROW_GROUP_BYTES)
            .option(f"parquet.bloom.filter.enabled#{self._keys[0]}", True)
            .option("parquet.bloom.filter.max.bytes", KEY_FILTER_BYTES)
        )


class KeySet(KeyedTable):
    """A key-only table. Keys are deduplicated on write, so reads need no shuffle."""

    def add(
        self,
        keys: DataFrame,
        existing_df: DataFrame,
        batch: str,
        on_new_keys: Callable[[DataFrame], None],
    ) -> None:
        """Insert the ``keys`` not in ``existing_df``, which must include any already stored.

        ``on_new_keys`` receives the new keys before they are published, and may run again on retry.
        A single shuffle deduplicates, drops existing keys and partitions the output. Range
        partitioning splits skewed buckets across tasks. Each batch is applied only once.
        """
        if self.has_batch(batch):
            return
        input_count = keys.count()
        num_buckets = 1 + input_count // KEYS_PER_BUCKET
        num_partitions = max(
            shuffle_partitions(keys),
            (input_count + existing_df.count()) // KEYS_PER_TASK,
        )
        bucket_col = f"{_BUCKET_OF}{num_buckets}"
        new_keys_df = (
            keys.withColumn("is_known", lit(False))
            .unionByName(existing_df.withColumn("is_known", lit(True)))
            .withColumn(bucket_col, self._bucket(num_buckets))
            .repartitionByRange(num_partitions, bucket_col, *self._keys)
            .groupBy(bucket_col, *self._keys)
            .agg(bool_or("is_known").alias("is_known"))
            .filter(~col("is_known"))
            .drop("is_known")
        )

        def write_batch(staging_path: str) -> None:
            self._sorted_into(bucket_col, new_keys_df).parquet(staging_path)
            on_new_keys(
                self._spark.read.load(
                    staging_path, "parquet", self._schema, recursiveFileLookup=True
                )
            )

        self._folder.publish(self._next_name(batch), write_batch)
        self._compact()

    def _current(self, batches: list[str], key_filter: RowFilter | None) -> DataFrame:
        return self._scan(batches, key_filter).drop("stored_in")


def _parse_batch_number(batch_name: str) -> int:
    return int(batch_name.partition("-")[0])


def _parse_batch_label(batch_name: str) -> str:
    return batch_name.partition("-")[2]
