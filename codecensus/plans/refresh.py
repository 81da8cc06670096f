"""Incrementally refresh stored metrics, recomputing only repositories with file changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from codecensus import schemas
from codecensus.functions.metrics import metric_columns
from codecensus.operators.changes import get_changed_repos
from codecensus.operators.totals import repo_metrics, repo_totals, aggregate_files
from codecensus.plans.file_store import FileStore
from codecensus.scaling.selection import build_repo_filter
from codecensus.sources.tables import read_parquet, read_source_files
from codecensus.storage.keyed_table import KeyedTable
from codecensus.storage.scratch import materialize

STORED_METRICS_SCHEMA = f"repo_key STRING, {schemas.METRICS}, is_refreshed BOOLEAN"


def run_merge_files(
    spark: SparkSession, files_path: str, changes_path: str, store_path: str
) -> FileStore:
    """Merge changes into ``<store_path>/files``, initializing it from ``files_path`` on first use."""
    store = FileStore(spark, f"{store_path}/files").create(files_path)
    store.merge(_read_changes(spark, changes_path))
    return store


def run_refresh(
    spark: SparkSession, files_path: str, changes_path: str, store_path: str
) -> KeyedTable:
    """Merge changes, then upsert metrics for changed repositories into ``<store_path>/metrics``.

    Both steps are idempotent, so an interrupted job can safely be rerun.
    """
    metrics = KeyedTable(
        spark, f"{store_path}/metrics", STORED_METRICS_SCHEMA, ["repo_key"]
    )
    if not metrics.exists():
        initial_metrics = repo_metrics(read_source_files(spark, files_path))
        metrics.create(initial_metrics.withColumn("is_refreshed", lit(False)))
    store = run_merge_files(spark, files_path, changes_path, store_path)

    changed_repos = materialize(get_changed_repos(_read_changes(spark, changes_path)))
    totals = repo_totals(aggregate_files(store.files(build_repo_filter(changed_repos))))
    # Left join so that a repository whose files were all deleted gets the empty record.
    refreshed_metrics = changed_repos.join(totals, "repo_key", "left").select(
        "repo_key", *metric_columns()
    )
    metrics.upsert(refreshed_metrics.withColumn("is_refreshed", lit(True)))
    return metrics


def _read_changes(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.FILE_CHANGES)
