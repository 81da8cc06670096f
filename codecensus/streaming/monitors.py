"""Running counts over the URL stream. Each batch reads and upserts only the affected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    floor,
    lit,
    min_by,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from codecensus import schemas
from codecensus.functions import urls
from codecensus.operators.packages import external_libraries
from codecensus.plans.file_store import FileStore
from codecensus.scaling.joins import salted_join
from codecensus.scaling.selection import build_key_filter, build_repo_filter
from codecensus.sources.tables import read_parquet
from codecensus.sources.topic import Endpoint
from codecensus.storage.keyed_table import KeyedTable
from codecensus.storage.scratch import materialize
from codecensus.streaming.dedup import stream_dedup
from codecensus.streaming.runtime import deduplicate_by_key, start_stream

INTAKE_COUNTERS = ("messages", "bad_urls", "repos", "new_repos")
_SECONDS_PER_HOUR = 3600


def start_intake_windows(
    spark: SparkSession,
    source: Endpoint,
    table_path: str,
    checkpoint_path: str,
    until_drained: bool = False,
) -> StreamingQuery:
    """Count messages, unusable URLs, and distinct and new repositories per UTC hour of ``sent_at``.

    Windows never close, so a late message updates its event-time window.
    """
    table = _intake_table(spark, table_path)

    def process_batch(events: DataFrame, batch_id: str) -> None:
        count_exprs = (
            count_if(col("counter") == name).alias(name) for name in INTAKE_COUNTERS
        )
        merge_exprs = [F.sum(name).alias(name) for name in INTAKE_COUNTERS]
        _upsert_increments(
            table,
            "hour",
            events.groupBy("hour").agg(*count_exprs),
            merge_exprs,
            batch_id,
        )

    events = _distinct_counter_events(source.read_stream(spark, schemas.REPO_MESSAGES))
    return start_stream(events, process_batch, checkpoint_path, until_drained)


def read_intake_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """Return ``hour_start`` and the ``INTAKE_COUNTERS`` as of the last completed batch."""
    hour_start = timestamp_seconds(col("hour") * _SECONDS_PER_HOUR).alias("hour_start")
    return _intake_table(spark, table_path).read().select(hour_start, *INTAKE_COUNTERS)


def _intake_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = ", ".join(f"{name} BIGINT" for name in ("hour", *INTAKE_COUNTERS))
    return KeyedTable(spark, path, schema, ["hour"])


def _distinct_counter_events(messages: DataFrame) -> DataFrame:
    """Return one ``(counter, hour)`` row per counter and deduplication key."""
    # Use hours since the epoch so the result is independent of the session time zone.
    hour = floor(unix_seconds("sent_at") / _SECONDS_PER_HOUR)
    url = col("repository_url")
    message_id = col("arrival").cast("string")
    repo_key = when(urls.is_usable(url), urls.repo_name(url))
    dedup_keys = {
        "messages": message_id,
        "bad_urls": when(repo_key.isNull(), message_id),
        "repos": concat(hour.cast("string"), lit("/"), repo_key),
        "new_repos": repo_key,
    }
    events = (
        messages.withColumns({"hour": hour, **dedup_keys})
        .unpivot(["arrival", "hour"], list(dedup_keys), "counter", "thing")
        .filter(col("thing").isNotNull())
    )
    first_hour = min_by("hour", "arrival").alias("hour")
    return deduplicate_by_key(events, ["counter", "thing"], first_hour).drop("thing")


def start_library_counts(
    spark: SparkSession,
    source: Endpoint,
    files_path: str,
    stdlib_path: str,
    table_path: str,
    checkpoint_path: str,
    until_drained: bool = False,
) -> StreamingQuery:
    """Count the accepted repositories using each third-party package and record the first one.

    The first run copies the files into the checkpoint directory, in a layout that lets each batch
    skip data files that contain none of its repositories.
    """
    table = _library_table(spark, table_path)
    store = FileStore(spark, f"{checkpoint_path}/files").create(files_path)
    stdlib = read_parquet(spark, stdlib_path, schemas.STDLIB_MODULES)

    def process_batch(repos: DataFrame, batch_id: str) -> None:
        repo_packages = materialize(
            external_libraries(store.files(build_repo_filter(repos)), stdlib)
        )
        counts = (
            salted_join(repo_packages, repos, ["repo_key"], ["package"])
            .groupBy("package")
            .agg(
                count("*").alias("repos"),
                min_by("repo_key", "arrival").alias("first_repo_key"),
                F.min("arrival").alias("first_arrival"),
            )
        )
        merge_exprs = [
            F.sum("repos").alias("repos"),
            min_by("first_repo_key", "first_arrival").alias("first_repo_key"),
            F.min("first_arrival").alias("first_arrival"),
        ]
        _upsert_increments(table, "package", counts, merge_exprs, batch_id)

    repos = stream_dedup(source.read_stream(spark, schemas.REPO_MESSAGES))
    return start_stream(repos, process_batch, checkpoint_path, until_drained)


def read_library_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Return ``(package, repos, first_repo_key)`` as of the last completed batch."""
    return _library_table(spark, table_path).read().drop("first_arrival")


def _library_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "package STRING, repos BIGINT, first_repo_key STRING, first_arrival BIGINT"
    return KeyedTable(spark, path, schema, ["package"])


def _upsert_increments(
    table: KeyedTable,
    key_column: str,
    increments: DataFrame,
    merge_exprs: Sequence[Column],
    batch_id: str,
) -> None:
    """Idempotently merge a batch's increments into the existing rows by key."""
    increments = materialize(increments)
    existing = table.read(build_key_filter(increments.select(key_column)))
    table.upsert(
        existing.unionByName(increments).groupBy(key_column).agg(*merge_exprs), batch_id
    )
