"""A producer that publishes CSV manifests as messages, and an end-to-end producer/consumer job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    pmod,
    struct,
    xxhash64,
)

from codecensus import schemas
from codecensus.functions import urls
from codecensus.plans.output import ReportOutput
from codecensus.plans.report import write_report
from codecensus.sources.fetched import read_fetch_errors
from codecensus.sources.manifests import (
    manifest_messages,
    read_manifest_lines,
    url_manifest_scan,
)
from codecensus.sources.tables import read_source_files
from codecensus.sources.topic import DEFAULT_TOPIC, Endpoint
from codecensus.storage.folders import BatchFolder, new_batch_name

DEFAULT_BATCHES = 16


def load_manifests(
    spark: SparkSession, lists_path: str, rejected_path: str, lists_format: str = "csv"
) -> DataFrame:
    """Return valid CSV manifest lines and write the rest to ``rejected_path`` with their raw text."""
    manifest_rows = url_manifest_scan(
        read_manifest_lines(spark, lists_path, lists_format)
    )
    is_valid = col("status") == "ok"
    BatchFolder(spark, rejected_path).append(
        manifest_rows.filter(~is_valid).drop("repository_url")
    )
    return manifest_rows.filter(is_valid)


def batch_messages(
    manifest_rows: DataFrame, batches: int, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Build a ``schemas.PUBLISHED_MESSAGES`` row per URL. URLs with the same key share a batch."""
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    batch_no = pmod(xxhash64(urls.repo_name(col("repository_url"))), lit(batches))
    return manifest_rows.select(
        "manifest_id",
        "line_no",
        lit(topic).alias("topic"),
        "repository_url",
        batch_no.cast("int").alias("batch_no"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Build Kafka sink rows: the URL keyed by repository name, with origin and batch in headers."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("manifest_id", "line_no", "batch_no")
    ]
    return messages.select(
        "topic",
        urls.repo_name(col("repository_url")).alias("key"),
        col("repository_url").alias("value"),
        array(*headers).alias("headers"),
    )


def url_batch_publish(messages: DataFrame, sink: Endpoint) -> None:
    """Send ``batch_messages`` rows to Kafka, or append them to a folder partitioned by batch.

    Every task writes its own part of each batch, so an oversized batch does not cause skew.
    Folder writes are atomic and include the ``schemas.TOPIC_RECORDS`` fields, so a consumer can
    read the folder like a topic. Manifests map to partitions and their lines to offsets.
    """
    if sink.is_kafka:
        to_kafka(messages).write.format(sink.format).options(**sink.options).save()
        return
    options = dict(sink.options)
    folder = BatchFolder(messages.sparkSession, options.pop("path"))
    existing_records = folder.read(schemas.TOPIC_RECORDS, file_format=sink.format)
    last_offset = (
        folder.batches() and existing_records.agg(F.max("record_offset")).first()[0]
    )
    records = messages.withColumns(
        {
            "partition_id": col("manifest_id"),
            "record_offset": col("line_no") + (last_offset or 0),
            "record_key": urls.repo_name(col("repository_url")).cast("binary"),
            "record_value": col("repository_url").cast("binary"),
            "logged_at": current_timestamp(),
            "part": col("batch_no"),
        }
    )
    writer = records.write.partitionBy("part").format(sink.format).options(**options)
    folder.publish(new_batch_name(), writer.save)


def read_published(spark: SparkSession, source: Endpoint) -> DataFrame:
    """Read the messages published to a folder endpoint."""
    folder = BatchFolder(spark, source.options["path"])
    return folder.read(schemas.PUBLISHED_MESSAGES, file_format=source.format)


def run_publish(
    spark: SparkSession,
    lists_path: str,
    sink: Endpoint,
    rejected_path: str,
    batches: int = DEFAULT_BATCHES,
    topic: str = DEFAULT_TOPIC,
    lists_format: str = "csv",
) -> None:
    """Publish one message per manifest URL, quarantining malformed lines and invalid URLs."""
    manifest_rows = load_manifests(spark, lists_path, rejected_path, lists_format)
    url_batch_publish(batch_messages(manifest_rows, batches, topic), sink)


def run_manifest_report(
    spark: SparkSession,
    lists_path: str,
    files_path: str,
    output_path: str,
    batches: int = DEFAULT_BATCHES,
    lists_format: str = "csv",
) -> ReportOutput:
    """Publish CSV manifests to a message folder, consume the messages and write the report.

    Also writes ``messages`` and ``rejected_lines`` under ``output_path``.
    """
    broker = Endpoint.folder(f"{output_path}/messages/{new_batch_name()}", "json")
    rejected_path = f"{output_path}/rejected_lines"
    run_publish(
        spark, lists_path, broker, rejected_path, batches, lists_format=lists_format
    )
    messages = manifest_messages(read_published(spark, broker))
    output = ReportOutput(spark, output_path)
    errors = read_fetch_errors(spark, files_path)
    write_report(messages, read_source_files(spark, files_path), output, errors=errors)
    return output
