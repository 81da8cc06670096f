"""Incremental updates to the six repository metrics as files arrive in any order.

This is the streaming equivalent of ``operators.totals``, deduplicating against a persisted table
of seen keys. The stream itself is stateless. Each batch analyses only its own files and looks up
only the repositories they belong to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    posexplode,
)
from pyspark.sql.streaming import StreamingQuery

from codecensus import schemas
from codecensus.functions.digests import as_compact_key, compact_key
from codecensus.functions.metrics import metric_columns
from codecensus.operators.totals import (
    TOTALS_SCHEMA,
    packed_facts,
    repo_totals,
    aggregate_facts,
)
from codecensus.scaling.selection import build_key_filter
from codecensus.sources.topic import Endpoint
from codecensus.storage.keyed_table import KeyedTable, KeySet
from codecensus.streaming.runtime import start_stream

# Files are keyed by a digest of their path, and lines by a digest of their text.
_SEEN = "repo_key STRING, is_file BOOLEAN, digest BINARY"
_SEEN_KEYS = ["repo_key", "is_file", "digest"]


def start_file_metrics(
    spark: SparkSession,
    source: Endpoint,
    store_path: str,
    checkpoint_path: str,
    until_drained: bool = False,
) -> StreamingQuery:
    """Add each incoming file to its repository's totals, ignoring duplicate deliveries.

    The input is treated as append-only; ``change_metrics`` handles updates and deletes.
    """
    totals = _totals_table(spark, store_path)
    seen = KeySet(spark, f"{store_path}/seen", _SEEN, _SEEN_KEYS)

    def process_batch(facts: DataFrame, batch_id: str) -> None:
        repo_filter = build_key_filter(facts.select("repo_key").distinct())
        # An existing store may have been created with longer digests.
        existing_keys = seen.read(repo_filter).withColumn(
            "digest", as_compact_key(col("digest"))
        )
        files = facts.select(
            "repo_key", compact_key(col("file.path")).alias("digest"), "file"
        )
        new_files = files.join(
            existing_keys.filter("is_file"), ["repo_key", "digest"], "left_anti"
        )

        def upsert_totals(new_keys: DataFrame) -> None:
            new_lines = new_keys.filter(~col("is_file")).withColumnRenamed(
                "digest", "line"
            )
            increments = aggregate_facts(
                new_lines.unionByName(new_files.distinct(), allowMissingColumns=True)
            )
            existing = totals.read(repo_filter)
            totals.upsert(
                repo_totals(existing.union(increments.select(*existing.columns))),
                batch_id,
            )

        # Write the totals first: the batch can be recomputed until its keys are marked as seen.
        seen.add(_seen_keys(facts), existing_keys, batch_id, upsert_totals)

    facts = packed_facts(source.read_stream(spark, schemas.SOURCE_FILES))
    distinct_lines = array_distinct(coalesce("code", array()))
    return start_stream(
        facts.withColumn("code", distinct_lines),
        process_batch,
        checkpoint_path,
        until_drained,
    )


def read_file_metrics(spark: SparkSession, store_path: str) -> DataFrame:
    """Return ``repo_key`` and the six metrics as of the last completed batch."""
    return _totals_table(spark, store_path).read().select("repo_key", *metric_columns())


def _totals_table(spark: SparkSession, store_path: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_path}/totals", TOTALS_SCHEMA, ["repo_key"])


def _seen_keys(facts: DataFrame) -> DataFrame:
    exploded_texts = posexplode(concat(array("file.path"), "code")).alias(
        "place", "text"
    )
    return (
        facts.select("repo_key", exploded_texts)
        .select("repo_key", col("place") == 0, compact_key(col("text")))
        .toDF(*_SEEN_KEYS)
    )
