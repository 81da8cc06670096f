"""Fetch markers and errors for the report jobs' file tables, which need not come from cloning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from codecensus.functions.urls import Identity
from codecensus.sources.git import FETCHED_FILES_SCHEMA
from codecensus.sources.tables import read_parquet
from codecensus.storage.filesystem import FileSystem


def mark_fetched(spark: SparkSession, path: str, identity: Identity) -> None:
    """Write a marker, ignored by readers, that records how a table of cloned files is keyed."""
    FileSystem(spark, path).make_folder(_marker_path(path, identity))


def read_fetch_errors(
    spark: SparkSession, path: str, identity: Identity = Identity.NAME
) -> DataFrame | None:
    """Return ``(repo_key, fetch_error)`` for failed clones, or None if there is no fetch marker.

    Raises ``ValueError`` if the table is keyed by a different identity, as no files would match.
    """
    fs = FileSystem(spark, path)
    keyed_by = next(
        (kind for kind in Identity if fs.exists(_marker_path(path, kind))), None
    )
    if keyed_by is None:
        return None
    if keyed_by != identity:
        raise ValueError(
            f"{path} was fetched with the identity '{keyed_by}', not '{identity}'"
        )
    return failed_clones(read_parquet(spark, path, FETCHED_FILES_SCHEMA))


def failed_clones(fetched: DataFrame) -> DataFrame:
    return fetched.filter(col("fetch_error").isNotNull()).select(
        "repo_key", "fetch_error"
    )


def _marker_path(path: str, identity: Identity) -> str:
    return f"{path}/_keyed_by_{identity}"
