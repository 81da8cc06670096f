"""Tests that a repository backlog is cloned in a few portions, starting with a small one."""

import pytest

from codecensus import schemas
from codecensus.plans import cloning
from codecensus.plans.output import ReportOutput
from codecensus.sources.git import FetchOptions, repo_fetch
from codecensus.sources.topic import Endpoint
from codecensus.streaming import report
from tests import repositories
from tests.support import (
    EMPTY_RECORD,
    Stopped,
    assert_same_rows,
    commit_tree,
    timestamp_at_minute,
    inject_failure_before_publish,
    write_parquet,
    write_tree,
)


@pytest.fixture
def backlog(spark, tmp_path, monkeypatch):
    """Return 20 shares of unreachable URLs (20 per core) and write them to ``list.csv``."""
    monkeypatch.setattr(cloning, "CLONES_PER_TASK", 1)
    urls = [f"ann/repo{i}" for i in range(20 * spark.sparkContext.defaultParallelism)]
    write_tree(tmp_path, {"list.csv": "\n".join(["url", *urls])})
    return urls


def get_portion_ids(output):
    return {name.partition("-portion-")[2] for name in output.results.batches()}


def test_published_backlog_is_cloned_in_few_portions(spark, tmp_path, backlog):
    locations = (
        Endpoint.folder(f"{tmp_path}/topic"),
        f"{tmp_path}/out",
        f"{tmp_path}/state",
    )
    output = report.run_publish_and_consume(spark, f"{tmp_path}/list.csv", *locations)

    assert get_portion_ids(output) == {"1-of-20", "8-of-20", "20-of-20"}
    assert_same_rows(output.results.read(), [(url, *EMPTY_RECORD) for url in backlog])


def test_streaming_portion_size_is_capped(spark, tmp_path, backlog, monkeypatch):
    monkeypatch.setattr(cloning, "MAX_SHARES_PER_PORTION", 10)
    records = [
        ("users", 0, offset, None, url.encode(), timestamp_at_minute(0))
        for offset, url in enumerate(backlog)
    ]
    write_parquet(tmp_path / "topic/0.parquet", records, schemas.TOPIC_RECORDS)
    locations = (
        Endpoint.folder(f"{tmp_path}/topic"),
        f"{tmp_path}/out",
        f"{tmp_path}/state",
    )
    report.start_clone_report(spark, *locations, until_drained=True).awaitTermination()

    output = ReportOutput(spark, f"{tmp_path}/out")
    assert get_portion_ids(output) == {"1-of-20", "8-of-20", "18-of-20", "20-of-20"}
    assert_same_rows(output.results.read(), [(url, *EMPTY_RECORD) for url in backlog])


def test_restart_preserves_portion_boundaries(spark, tmp_path, backlog, monkeypatch):
    args = spark, f"{tmp_path}/list.csv", f"{tmp_path}/out"
    inject_failure_before_publish(monkeypatch, "results", "-8-of-20")
    with pytest.raises(Stopped):
        cloning.run_clone_report(*args)
    monkeypatch.setattr(cloning, "PORTION_GROWTH", 3)
    output = cloning.run_clone_report(*args)

    assert get_portion_ids(output) == {"1-of-20", "8-of-20", "20-of-20"}
    assert_same_rows(output.results.read(), [(url, *EMPTY_RECORD) for url in backlog])
    assert output.findings().count() == len(backlog)


def test_streaming_runs_only_git_fetch_per_small_remote(spark, tmp_path, git_calls):
    cores = spark.sparkContext.defaultParallelism
    remote = write_tree(tmp_path / "alpha", repositories.FILES["alpha"])
    commit_tree(remote)
    mirrors = [tmp_path / f"mirror{i}" for i in range(5 * cores)]
    for mirror in mirrors:
        mirror.symlink_to(remote)
    urls = [mirror.as_uri() for mirror in mirrors]
    records = [
        ("users", 0, offset, None, url.encode(), timestamp_at_minute(0))
        for offset, url in enumerate(urls)
    ]
    write_parquet(tmp_path / "topic/0.parquet", records, schemas.TOPIC_RECORDS)
    locations = (
        Endpoint.folder(f"{tmp_path}/topic"),
        f"{tmp_path}/out",
        f"{tmp_path}/state",
    )
    fetch_options = FetchOptions(protocols=("file",), clones_at_once=1)
    report.start_clone_report(
        spark, *locations, fetch=fetch_options, until_drained=True
    ).awaitTermination()

    expected = [(url, *repositories.EXPECTED_METRICS["alpha"]) for url in urls]
    assert_same_rows(ReportOutput(spark, f"{tmp_path}/out").results.read(), expected)
    calls = git_calls()
    assert (calls["fetch"], calls["ls-tree"]) == (len(urls), 0)
    assert calls["cat-file"] <= cores


@pytest.mark.parametrize(("per_core", "waves"), [(100, 1), (350, 1), (1100, 3)])
def test_large_backlog_is_cloned_in_few_full_task_waves(
    spark, tmp_path, per_core, waves
):
    cores = spark.sparkContext.defaultParallelism
    columns = "string(id) AS repo_key", "concat('ann/repo', id) AS repository_url"
    fetched_df = repo_fetch(
        spark.range(per_core * cores).selectExpr(*columns), f"{tmp_path}/files"
    )

    assert len(fetched_df.inputFiles()) == waves * cores
    expected = [(str(i), None, None, "unreachable") for i in range(per_core * cores)]
    assert_same_rows(fetched_df, expected)
