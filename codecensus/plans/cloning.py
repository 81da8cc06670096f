"""Batch jobs that clone repositories and report on them."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, pmod, xxhash64, zeroifnull

from codecensus import schemas
from codecensus.functions.urls import Identity
from codecensus.operators.intake import repo_dedup, sample_repos
from codecensus.operators.report import analyse, with_checkout_key
from codecensus.plans.output import ReportOutput
from codecensus.plans.publish import load_manifests
from codecensus.sources.fetched import failed_clones, mark_fetched
from codecensus.sources.git import CLONES_PER_TASK, FetchOptions, repo_fetch
from codecensus.sources.manifests import manifest_messages
from codecensus.sources.tables import read_parquet
from codecensus.storage.scratch import materialize, temporary_folder

PORTION_GROWTH = 8
MAX_SHARES_PER_PORTION = 64


def clone_and_report(
    messages: DataFrame,
    repos: DataFrame,
    output: ReportOutput,
    fetch: FetchOptions,
    batch: str,
) -> None:
    """Clone the materialized ``repos`` accepted from ``messages`` and append their records.

    Repositories are processed in chunks (portions). As each chunk completes, its records are
    committed and its files deleted, which limits disk usage and the work lost on interruption:
    rerunning ``batch`` skips completed chunks. A repository that cannot be cloned gets the empty
    record and a ``fetch_failed`` diagnostic with the error.

    Each chunk has a fixed Spark job overhead, during which cores are idle. Unless ``fetch`` sets
    a fixed size, only the first chunk is small and later ones grow up to a limit.
    """
    spark = repos.sparkSession
    prefix = f"{batch}-portion-"
    completed_chunks = {
        name for name in output.results.batches() if name.startswith(prefix)
    }
    started_chunks = [
        name for name in output.diagnostics.batches() if name.startswith(prefix)
    ]
    bucket_size = (
        fetch.repos_per_portion
        or CLONES_PER_TASK * spark.sparkContext.defaultParallelism
    )
    # A chunk is a range of equal hash buckets (shares), named after its upper bound. A resumed batch
    # reuses its original bucket count and chunk boundaries, even if the cluster size has changed.
    num_buckets = (
        int(started_chunks[0].rpartition("-")[2])
        if started_chunks
        else max(1, -(-repos.count() // bucket_size))
    )
    bounds = [
        0,
        *sorted(
            int(name.removeprefix(prefix).partition("-")[0]) for name in started_chunks
        ),
    ]
    max_buckets_per_chunk = 1 if fetch.repos_per_portion else MAX_SHARES_PER_PORTION
    while bounds[-1] < num_buckets:
        bounds.append(
            min(
                max(1, PORTION_GROWTH * bounds[-1]),
                bounds[-1] + max_buckets_per_chunk,
                num_buckets,
            )
        )
    bucket = pmod(xxhash64("repo_key"), num_buckets)
    for start, end in pairwise(bounds):
        name = f"{prefix}{end}-of-{num_buckets}"
        if name in completed_chunks:
            continue
        chunk = repos.filter((bucket >= start) & (bucket < end))
        resolved_repos = chunk.withColumn("checkout_key", col("repo_key"))
        unreported_messages = messages.limit(0) if start else messages
        with temporary_folder(spark, "fetched") as folder:
            fetched = repo_fetch(chunk, f"{folder}/files", fetch)
            files = fetched.filter(col("fetch_error").isNull())
            output.append(
                analyse(
                    unreported_messages, resolved_repos, files, failed_clones(fetched)
                ),
                name,
            )


def run_clone_report(
    spark: SparkSession,
    lists_path: str,
    output_path: str,
    fetch: FetchOptions = FetchOptions(),
    identity: Identity = Identity.NAME,
    fraction: float = 1.0,
    trailing_commas: bool = False,
) -> ReportOutput:
    """Build the report from CSV manifests of URLs in one batch, without a message broker.

    A ``fraction`` below 1 gives a trial run on a deterministic sample of the repositories. The
    batch name is derived from a hash of its URLs, so rerunning the job resumes where it stopped.
    """
    messages = manifest_messages(
        load_manifests(spark, lists_path, f"{output_path}/rejected_lines")
    )
    repos = materialize(sample_repos(repo_dedup(messages, identity), fraction))
    repo_hash = xxhash64("repo_key", "repository_url", lit(fetch.branch))
    digest = repos.agg(F.hex(zeroifnull(bit_xor(repo_hash)))).first()[0]
    output = ReportOutput(spark, output_path, trailing_commas)
    clone_and_report(messages, repos, output, fetch, f"lists-{digest}")
    return output


def run_fetch(
    spark: SparkSession,
    messages_path: str,
    table: str,
    fetch: FetchOptions = FetchOptions(),
    identity: Identity = Identity.NAME,
) -> None:
    """Clone the submitted repositories into a new table for reports using the same ``identity``."""
    messages = read_parquet(spark, messages_path, schemas.REPO_MESSAGES)
    checkouts = (
        with_checkout_key(repo_dedup(messages, identity))
        .groupBy(col("checkout_key").alias("repo_key"))
        .agg(F.min("repository_url").alias("repository_url"))
    )
    repo_fetch(materialize(checkouts), table, fetch)
    mark_fetched(spark, table, identity)
