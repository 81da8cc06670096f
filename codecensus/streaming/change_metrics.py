"""Incremental size, nesting and duplication metrics that handle late, duplicate and delete events.

Each change subtracts the old version of its file and adds the new one. Duplication can be updated
incrementally because the store tracks line counts per repository. A batch therefore analyses only
the changed files, never the rest of their repositories.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode_outer, lit
from pyspark.sql.streaming import StreamingQuery

from codecensus import schemas
from codecensus.functions.metrics import duplication_percent, mean_or_zero
from codecensus.operators.lines import FILE_KEY
from codecensus.operators.metrics import with_file_counters
from codecensus.plans.file_store import FileStore
from codecensus.scaling.selection import build_key_filter
from codecensus.session import run_concurrently
from codecensus.sources.tables import read_source_files
from codecensus.sources.topic import Endpoint
from codecensus.storage.filesystem import FileSystem
from codecensus.storage.keyed_table import KeyedTable
from codecensus.storage.scratch import materialize
from codecensus.streaming.runtime import start_stream

_LINE_KEY = ["repo_key", "line"]
_FILE_COUNTERS = ("python_files", "code_lines", "nesting_score")
_SUM_COLUMNS = (*_FILE_COUNTERS, "distinct_lines")


class ChangeMetrics:
    """A metrics store with three tables: ``files``, ``line_counts`` and repository ``totals``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        totals_schema = ", ".join(
            ["repo_key STRING", *(f"{name} BIGINT" for name in _SUM_COLUMNS)]
        )
        line_counts_schema = "repo_key STRING, line STRING, copies BIGINT"
        self._spark = spark
        self._files = FileStore(spark, f"{path}/files")
        self._line_counts = KeyedTable(
            spark, f"{path}/line_counts", line_counts_schema, _LINE_KEY
        )
        self._totals = KeyedTable(spark, f"{path}/totals", totals_schema, ["repo_key"])

    def create(self, files_path: str) -> None:
        """Initialize the store from a source files table, leaving existing tables unchanged."""
        if self._totals.exists():
            return
        files = read_source_files(self._spark, files_path)
        added_files = with_file_counters(files.withColumn("sign", lit(1)))
        size_bytes = FileSystem(self._spark, files_path).size(files_path)
        run_concurrently(
            self._spark,
            lambda: self._files.create(files_path),
            lambda: self._line_counts.create(
                _line_count_deltas(added_files), size_bytes
            ),
        )
        distinct_deltas = self._line_counts.read().select(
            "repo_key", lit(1).alias("distinct_lines")
        )
        self._totals.create(_sum_by_repo(_counter_deltas(added_files), distinct_deltas))

    def apply(self, changes: DataFrame, batch_id: str) -> None:
        """Apply a batch of changes idempotently.

        Each table is written before the tables it is derived from, so after a failure any missing
        writes are recomputed from tables that the batch has not yet modified.
        """
        newer_changes = materialize(self._files.newer_changes(changes))
        signed_files = with_file_counters(_signed_versions(newer_changes))
        line_counts = self._new_line_counts(
            materialize(_line_count_deltas(signed_files))
        )

        existing = self._totals.read(
            build_key_filter(newer_changes.select("repo_key").distinct())
        )
        distinct_deltas = line_counts.select("repo_key", "distinct_lines")
        self._totals.upsert(
            _sum_by_repo(existing, _counter_deltas(signed_files), distinct_deltas),
            batch_id,
        )
        self._line_counts.upsert(line_counts.drop("distinct_lines"), batch_id)
        self._files.apply(newer_changes, batch_id)

    def read(self) -> DataFrame:
        """Return ``(repo_key, python_files, numberOfLines, nestingFactor, codeDuplication)``."""
        file_count = col("python_files")
        line_count = col("code_lines")
        return self._totals.read().select(
            "repo_key",
            file_count,
            line_count.alias("numberOfLines"),
            mean_or_zero(col("nesting_score"), file_count).alias("nestingFactor"),
            duplication_percent(line_count, col("distinct_lines")).alias(
                "codeDuplication"
            ),
        )

    def _new_line_counts(self, deltas: DataFrame) -> DataFrame:
        """Return the updated ``copies`` and the ``distinct_lines`` delta for each changed line."""
        existing = self._line_counts.read(build_key_filter(deltas.select(*_LINE_KEY)))
        old_count = coalesce("before", lit(0))
        new_count = old_count + col("copies")
        distinct_delta = (new_count > 0).cast("bigint") - (old_count > 0).cast("bigint")
        joined = deltas.join(
            existing.withColumnRenamed("copies", "before"), _LINE_KEY, "left"
        )
        return materialize(
            joined.select(
                *_LINE_KEY,
                new_count.alias("copies"),
                distinct_delta.alias("distinct_lines"),
            )
        )


def start_change_metrics(
    spark: SparkSession,
    source: Endpoint,
    files_path: str,
    store_path: str,
    checkpoint_path: str,
    until_drained: bool = False,
) -> StreamingQuery:
    """Apply a change stream to ``ChangeMetrics``, initialized from ``files_path`` on first run."""
    metrics = ChangeMetrics(spark, store_path)
    metrics.create(files_path)
    changes = source.read_stream(spark, schemas.FILE_CHANGES)
    return start_stream(changes, metrics.apply, checkpoint_path, until_drained)


def _signed_versions(changes: DataFrame) -> DataFrame:
    """Return file versions with a ``sign``: -1 if replaced, 1 if new and 0 for a deletion."""
    old_versions = changes.filter(~col("old.is_deleted")).select(
        *FILE_KEY, "old.content", lit(-1).alias("sign")
    )
    sign = (~col("is_deleted")).cast("int")
    return old_versions.unionByName(
        changes.select(*FILE_KEY, "content", sign.alias("sign"))
    )


def _line_count_deltas(signed_files: DataFrame) -> DataFrame:
    return (
        signed_files.select("repo_key", "sign", explode_outer("code").alias("line"))
        .filter(col("line").isNotNull())
        .groupBy(*_LINE_KEY)
        .agg(F.sum("sign").alias("copies"))
        .filter(col("copies") != 0)
    )


def _counter_deltas(signed_files: DataFrame) -> DataFrame:
    deltas = ((col(name) * col("sign")).alias(name) for name in _FILE_COUNTERS)
    return signed_files.select("repo_key", *deltas)


def _sum_by_repo(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum their totals by ``repo_key``, treating missing columns as 0."""
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs
    ).fillna(0)
    return unioned.groupBy("repo_key").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
