"""The main streaming job: analyse each newly submitted repository once and append its record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from codecensus import schemas
from codecensus.functions import urls
from codecensus.functions.urls import Identity
from codecensus.operators.report import analyse, with_checkout_key
from codecensus.plans.cloning import clone_and_report
from codecensus.plans.file_store import FileStore
from codecensus.plans.output import ReportOutput
from codecensus.plans.publish import run_publish
from codecensus.scaling.selection import build_repo_filter
from codecensus.sources.fetched import read_fetch_errors
from codecensus.sources.git import FetchOptions
from codecensus.sources.topic import DEFAULT_TOPIC, Endpoint, read_topic, topic_messages
from codecensus.storage.scratch import materialize
from codecensus.streaming.dedup import deduplicate_messages
from codecensus.streaming.runtime import start_stream


def start_repo_report(
    spark: SparkSession,
    source: Endpoint,
    files_path: str,
    output_path: str,
    checkpoint_path: str,
    trailing_commas: bool = False,
    until_drained: bool = False,
) -> StreamingQuery:
    """Report on a stream of messages whose repositories are already in a source files table.

    The first run copies the files into the checkpoint directory, in a layout that lets each batch
    skip data files that contain none of its repositories.
    """
    output = ReportOutput(spark, output_path, trailing_commas)
    fetch_errors = read_fetch_errors(spark, files_path)
    fetch_errors = fetch_errors and materialize(fetch_errors)
    store = FileStore(spark, f"{checkpoint_path}/files").create(files_path)

    def process_batch(messages: DataFrame, batch_id: str) -> None:
        repos = _filter_usable_urls(messages)
        files = store.files(build_repo_filter(repos))
        output.append(
            analyse(messages, with_checkout_key(repos), files, fetch_errors), batch_id
        )

    messages = deduplicate_messages(source.read_stream(spark, schemas.REPO_MESSAGES))
    return start_stream(messages, process_batch, checkpoint_path, until_drained)


def start_clone_report(
    spark: SparkSession,
    source: Endpoint,
    output_path: str,
    checkpoint_path: str,
    topic: str = DEFAULT_TOPIC,
    fetch: FetchOptions = FetchOptions(),
    identity: Identity = Identity.NAME,
    trailing_commas: bool = False,
    until_drained: bool = False,
) -> StreamingQuery:
    """Consume the topic, clone each new repository and append its report record.

    A repository's key is marked as seen even if the clone fails, so later URLs for it are skipped.
    """
    output = ReportOutput(spark, output_path, trailing_commas)

    def process_batch(messages: DataFrame, batch_id: str) -> None:
        clone_and_report(
            messages, _filter_usable_urls(messages), output, fetch, batch_id
        )

    messages = deduplicate_messages(
        topic_messages(read_topic(spark, source, topic), topic), identity
    )
    return start_stream(messages, process_batch, checkpoint_path, until_drained)


def run_publish_and_consume(
    spark: SparkSession,
    lists_path: str,
    broker: Endpoint,
    output_path: str,
    checkpoint_path: str,
    fetch: FetchOptions = FetchOptions(),
) -> ReportOutput:
    """Run end to end: publish the CSV lists, then clone and report until the topic is drained.

    The job is safe to rerun after an interruption. The lists are republished, the consumer treats
    them as redeliveries, and repositories that already have a record are not cloned again.
    """
    run_publish(spark, lists_path, broker, f"{output_path}/rejected_lines")
    start_clone_report(
        spark, broker, output_path, checkpoint_path, fetch=fetch, until_drained=True
    ).awaitTermination()
    return ReportOutput(spark, output_path)


def _filter_usable_urls(messages: DataFrame) -> DataFrame:
    return messages.filter(urls.is_usable(col("repository_url")))
