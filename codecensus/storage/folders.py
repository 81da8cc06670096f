"""Append-only directories with atomic, idempotent batch writes.

Each batch is written to a hidden staging directory and then renamed, so readers never see a
partial batch and reruns skip existing batches. Nothing is overwritten or deleted. This requires
a file system with atomic directory renames, such as HDFS or a POSIX mount.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from codecensus.storage.filesystem import FileSystem, unique_path

_BATCH_PREFIX = "batch="


def new_batch_name() -> str:
    return f"run-{uuid.uuid4().hex}"


class BatchFolder:
    """An append-only directory with one ``batch=<name>`` subdirectory per batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)

    def location(self, batch: str) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch}"

    def batches(self) -> list[str]:
        """Return the sorted names of the published batches."""
        names = self._files.names_in(self.path)
        return sorted(
            name.removeprefix(_BATCH_PREFIX)
            for name in names
            if name.startswith(_BATCH_PREFIX)
        )

    def publish(self, batch: str, write_fn: Callable[[str], None]) -> None:
        """Stage a batch with ``write_fn`` and rename it into place, unless it already exists."""
        target_path = self.location(batch)
        if self._files.exists(target_path):
            return
        staging_path = unique_path(self.path, "_staging")
        write_fn(staging_path)
        self._files.rename(staging_path, target_path)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Publish ``df`` as a batch of Parquet files."""
        self.publish(batch or new_batch_name(), df.write.parquet)

    def read(
        self, schema: str, batch: str | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        """Read one batch, or all published batches (an empty DataFrame if there are none)."""
        if batch is None and not self._files.exists(self.path):
            return self.spark.createDataFrame([], schema).limit(0)
        path = self.path if batch is None else self.location(batch)
        return self.spark.read.load(path, file_format, schema, recursiveFileLookup=True)
