"""The main batch job, with an entry point per file source: table, Git export or checkouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from codecensus import schemas
from codecensus.functions import urls
from codecensus.functions.urls import Identity
from codecensus.operators.intake import repo_dedup
from codecensus.operators.report import analyse, with_checkout_key
from codecensus.plans.output import ReportOutput
from codecensus.scaling.selection import build_repo_filter
from codecensus.sources.checkouts import source_tree_scan
from codecensus.sources.fetched import read_fetch_errors
from codecensus.sources.git import DEFAULT_BRANCH, hosted_files, public_remotes
from codecensus.sources.tables import read_parquet, read_source_files
from codecensus.sources.topic import DEFAULT_TOPIC, topic_messages
from codecensus.storage.scratch import materialize


def write_report(
    messages: DataFrame,
    files: DataFrame,
    output: ReportOutput,
    identity: Identity = Identity.NAME,
    remotes: DataFrame | None = None,
    errors: DataFrame | None = None,
) -> None:
    """Append a record for each repository in ``messages``, along with the run's diagnostics."""
    repos = materialize(with_checkout_key(repo_dedup(messages, identity), remotes))
    filter_submitted = build_repo_filter(
        repos.select(col("checkout_key").alias("repo_key")), may_shuffle=False
    )
    output.append(analyse(messages, repos, filter_submitted(files), errors))


def run_report(
    spark: SparkSession,
    messages_path: str,
    files_path: str,
    output_path: str,
    identity: Identity = Identity.NAME,
    trailing_commas: bool = False,
) -> ReportOutput:
    """Report on submitted URLs whose files are already in a table."""
    messages = read_parquet(spark, messages_path, schemas.REPO_MESSAGES)
    output = ReportOutput(spark, output_path, trailing_commas)
    errors = read_fetch_errors(spark, files_path, identity)
    write_report(
        messages, read_source_files(spark, files_path), output, identity, errors=errors
    )
    return output


def run_hosted_report(
    spark: SparkSession,
    records_path: str,
    remotes_path: str,
    entries_path: str,
    output_path: str,
    identity: Identity = Identity.NAME,
    topic: str = DEFAULT_TOPIC,
    branch: str = DEFAULT_BRANCH,
) -> ReportOutput:
    """Report on the URLs in a table of broker records, reading files from a Git host's export."""
    records = read_parquet(spark, records_path, schemas.TOPIC_RECORDS)
    remotes = read_parquet(spark, remotes_path, schemas.GIT_REMOTES)
    entries = read_parquet(spark, entries_path, schemas.GIT_ENTRIES)
    messages = topic_messages(records, topic)
    files = hosted_files(entries, branch)
    output = ReportOutput(spark, output_path)
    write_report(messages, files, output, identity, public_remotes(remotes))
    return output


def run_checkout_report(checkouts: DataFrame, output_path: str) -> ReportOutput:
    """Report on repositories checked out on a shared mount, without cloning.

    ``checkouts`` has columns ``(repository_url, folder)``. Repositories are keyed by full URL.
    """
    url = col("repository_url")
    checkout_roots = checkouts.groupBy(
        urls.without_trailing_slashes(url).alias("repo_key")
    ).agg(F.min("folder").alias("folder"))
    messages = checkouts.select(col("folder").alias("arrival"), url)
    output = ReportOutput(checkouts.sparkSession, output_path)
    write_report(
        messages,
        source_tree_scan(checkout_roots).drop("size_bytes"),
        output,
        Identity.URL,
    )
    return output
