"""Build the report, with one record per accepted repository, and its diagnostics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, explode, lit

from codecensus.functions import urls
from codecensus.functions.metrics import metric_columns
from codecensus.operators.lines import FILE_KEY
from codecensus.operators.metrics import with_file_counters
from codecensus.operators.totals import repo_totals, aggregate_files
from codecensus.scaling.joins import salted_join
from codecensus.storage.scratch import materialize


@dataclass(frozen=True)
class Analysis:
    """The output of an analysis run. See ``repo_report`` and ``repo_diagnostics``."""

    records: DataFrame
    diagnostics: DataFrame


def with_checkout_key(repos: DataFrame, remotes: DataFrame | None = None) -> DataFrame:
    """Add ``checkout_key``, the ``repo_key`` under which a repository's files are stored.

    Defaults to the repository's own key. If given, ``remotes`` is used as a lookup table from
    ``remote_url`` to ``checkout_key``.
    """
    if remotes is None:
        return repos.withColumn(
            "checkout_key", urls.without_trailing_slashes(col("repo_key"))
        )
    remote_url = urls.without_trailing_slashes(col("repository_url"))
    # Give unknown URLs distinct, non-matching keys; null keys would all shuffle to one partition.
    checkout_key = coalesce("checkout_key", concat("remote_url", lit("/")))
    return (
        repos.withColumn("remote_url", remote_url)
        .join(remotes, "remote_url", "left")
        .select(*repos.columns, checkout_key.alias("checkout_key"))
    )


def repo_report(repos: DataFrame, files: DataFrame) -> DataFrame:
    """Return a seven-field record per repository, or the empty record if it has no Python files."""
    return _build_records(with_checkout_key(repos), aggregate_files(files))


def repo_diagnostics(
    messages: DataFrame, repos: DataFrame, files: DataFrame
) -> DataFrame:
    """Return ``(reason, arrival, repo_key, path, line_no)`` for issues not visible in the report.

    - ``bad_url``: a message has no usable repository URL.
    - ``fetch_failed``: a repository in ``repos`` has no files of any type.
    - ``bad_import``: an import line in one of ``repos`` has no library name.

    Columns that do not apply to a reason are null.
    """
    checked_files = materialize(
        with_file_counters(files).select(*FILE_KEY, "bad_import_lines")
    )
    resolved_repos = with_checkout_key(repos)
    failed_repos = _find_repos_without_files(resolved_repos, checked_files)
    return _build_diagnostics(
        messages, resolved_repos, checked_files, failed_repos
    ).drop("fetch_error")


def analyse(
    messages: DataFrame,
    resolved_repos: DataFrame,
    files: DataFrame,
    errors: DataFrame | None = None,
) -> Analysis:
    """Compute records and diagnostics in a single pass over the file contents.

    ``resolved_repos`` is ``with_checkout_key`` applied to the repositories accepted from
    ``messages``. ``errors`` lists known clone failures as ``(repo_key, fetch_error)``, keyed like
    ``files``. If omitted, every repository without files counts as failed, with a null error.
    """
    partial_aggs = materialize(aggregate_files(files))
    if errors is None:
        failed_repos = _find_repos_without_files(resolved_repos, partial_aggs)
    else:
        failed_repos = resolved_repos.join(_key_by_checkout(errors), "checkout_key")
    return Analysis(
        _build_records(resolved_repos, partial_aggs),
        _build_diagnostics(messages, resolved_repos, partial_aggs, failed_repos),
    )


def _key_by_checkout(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("repo_key", "checkout_key")


def _build_records(repos: DataFrame, partial_aggs: DataFrame) -> DataFrame:
    # Aggregate to one row per repository first, so large repositories cannot skew the join.
    totals = _key_by_checkout(repo_totals(partial_aggs))
    return repos.join(totals, "checkout_key", "left").select(
        "repository_url", *metric_columns()
    )


def _find_repos_without_files(repos: DataFrame, checked_files: DataFrame) -> DataFrame:
    # Failed clones also have a row in a fetched table, but with a null path.
    checkouts = _key_by_checkout(
        checked_files.filter(col("path").isNotNull()).select("repo_key").distinct()
    )
    unmatched_repos = repos.join(checkouts, "checkout_key", "left_anti")
    return unmatched_repos.withColumn("fetch_error", lit(None).cast("string"))


def _build_diagnostics(
    messages: DataFrame,
    repos: DataFrame,
    checked_files: DataFrame,
    failed_repos: DataFrame,
) -> DataFrame:
    bad_urls = (
        messages.filter(~urls.is_usable(col("repository_url")))
        .select(lit("bad_url").alias("reason"), "arrival")
        .distinct()
    )
    failed_fetches = failed_repos.select(
        lit("fetch_failed").alias("reason"), "arrival", "repo_key", "fetch_error"
    )
    bad_lines = _key_by_checkout(
        checked_files.select(*FILE_KEY, explode("bad_import_lines").alias("line_no"))
    )
    bad_imports = salted_join(
        bad_lines, repos, ["checkout_key"], ["path", "line_no"]
    ).select(
        lit("bad_import").alias("reason"), "arrival", "repo_key", "path", "line_no"
    )
    return bad_urls.unionByName(failed_fetches, allowMissingColumns=True).unionByName(
        bad_imports, allowMissingColumns=True
    )
