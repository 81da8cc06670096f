"""Store repository checkouts and keep them up to date by merging file changes."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from codecensus import schemas
from codecensus.operators.changes import get_latest_changes, change_version
from codecensus.operators.lines import FILE_KEY
from codecensus.scaling.selection import RowFilter, build_key_filter
from codecensus.sources.tables import read_source_files
from codecensus.storage.filesystem import FileSystem
from codecensus.storage.keyed_table import KeyedTable

STORED_FILES_SCHEMA = f"{schemas.SOURCE_FILES}, is_deleted BOOLEAN, changed_at TIMESTAMP, change_id BIGINT"


class FileStore:
    """A table of files, each versioned by the last change applied to it.

    Deleted files are kept as tombstones, so a late-arriving older change cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table = KeyedTable(spark, path, STORED_FILES_SCHEMA, FILE_KEY)

    def create(self, files_path: str) -> Self:
        """Initialize the store from the table at ``files_path``, unless the store already exists."""
        if self._table.exists():
            return self
        metadata_defaults = {
            "is_deleted": lit(False),
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("bigint"),
        }
        files = read_source_files(self._spark, files_path).withColumns(
            metadata_defaults
        )
        self._table.create(files, FileSystem(self._spark, files_path).size(files_path))
        return self

    def files(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return ``(repo_key, path, content, change_id)`` for files that are not deleted."""
        active_files = self._table.read(row_filter).filter(~col("is_deleted"))
        return active_files.select(*FILE_KEY, "content", "change_id")

    def newer_changes(self, changes: DataFrame) -> DataFrame:
        """Return the changes that would take effect, each with the ``old`` row it replaces."""
        stored_files = self._table.read(
            build_key_filter(changes.select(*FILE_KEY).distinct())
        ).select(
            *FILE_KEY,
            struct("content", "is_deleted").alias("old"),
            change_version().alias("old_version"),
        )
        old_version = col("old_version")
        return (
            get_latest_changes(changes)
            .join(stored_files, list(FILE_KEY), "left")
            .filter(
                old_version["change_id"].isNull() | (change_version() > old_version)
            )
            .drop("old_version")
        )

    def apply(self, newer_changes: DataFrame, batch: str | None = None) -> None:
        """Atomically upsert the output of ``newer_changes``."""
        self._table.upsert(newer_changes.drop("old"), batch)

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes idempotently."""
        self.apply(self.newer_changes(changes))
