"""Streaming deduplication that keeps the first message for each repository."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from codecensus import schemas
from codecensus.functions import urls
from codecensus.functions.urls import Identity
from codecensus.operators.intake import repo_keys
from codecensus.sources.topic import DEFAULT_TOPIC, Endpoint, url_stream_source
from codecensus.storage.folders import BatchFolder
from codecensus.streaming.runtime import deduplicate_by_key, start_stream

ACCEPTED_REPOS_SCHEMA = "repo_key STRING, arrival BIGINT, repository_url STRING"
DECODED_RECORDS_SCHEMA = "partition_id BIGINT, record_offset BIGINT, repository_url STRING, logged_at TIMESTAMP"


def deduplicate_messages(
    messages: DataFrame, identity: Identity = Identity.NAME
) -> DataFrame:
    """Return ``(repo_key, arrival, repository_url)`` for each new key or new unusable message.

    Keys never expire and there is no watermark, so late messages are always processed.
    """
    rejected_arrival = when(~urls.is_usable(col("repository_url")), col("arrival"))
    keyed = repo_keys(messages, identity).withColumn(
        "rejected_arrival", rejected_arrival
    )
    first_message = F.min(struct("arrival", "repository_url")).alias("first")
    return deduplicate_by_key(
        keyed, ["repo_key", "rejected_arrival"], first_message
    ).select("repo_key", "first.*")


def stream_dedup(messages: DataFrame, identity: Identity = Identity.NAME) -> DataFrame:
    """Streaming equivalent of ``repo_dedup``. Requires the update output mode."""
    return deduplicate_messages(
        messages.filter(urls.is_usable(col("repository_url"))), identity
    )


def start_dedup(
    spark: SparkSession,
    source: Endpoint,
    output_path: str,
    checkpoint_path: str,
    identity: Identity = Identity.NAME,
    until_drained: bool = False,
) -> StreamingQuery:
    """Append each repository's first message to Parquet, using ``ACCEPTED_REPOS_SCHEMA``."""
    repos = stream_dedup(source.read_stream(spark, schemas.REPO_MESSAGES), identity)
    output = BatchFolder(spark, output_path)
    return start_stream(repos, output.append, checkpoint_path, until_drained)


def start_topic_log(
    spark: SparkSession,
    source: Endpoint,
    output_path: str,
    checkpoint_path: str,
    topic: str = DEFAULT_TOPIC,
    until_drained: bool = False,
) -> StreamingQuery:
    """Append topic records to Parquet, once per offset, using ``DECODED_RECORDS_SCHEMA``."""
    records = url_stream_source(spark, source, topic)
    output = BatchFolder(spark, output_path)
    return start_stream(records, output.append, checkpoint_path, until_drained)
