"""Helpers for reading the file change log.

``changes`` is ``(change_id, repo_key, path, is_deleted, content, changed_at)``. Changes may be
duplicated or arrive out of order; every change is newer than the stored file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from codecensus.operators.lines import FILE_KEY


def change_version() -> Column:
    """Return the sort key for a file's changes: commit time, then arrival order."""
    return struct("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each file, using partial aggregation before the shuffle."""
    change = struct("content", "is_deleted", "changed_at", "change_id")
    return (
        changes.groupBy(*FILE_KEY)
        .agg(max_by(change, change_version()).alias("change"))
        .select(*FILE_KEY, "change.*")
    )


def get_changed_repos(changes: DataFrame) -> DataFrame:
    return changes.select("repo_key").distinct()
