"""End-to-end tests that chain CLI commands as a user would."""

import pytest
from pyspark.errors import StreamingQueryException

from codecensus import cli, schemas
from codecensus.plans import cloning
from codecensus.plans.output import ReportOutput
from codecensus.plans.publish import read_published
from codecensus.sources.topic import Endpoint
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


def run(command_line):
    cli.main(command_line.split())


@pytest.mark.parametrize("sample", [1, 0])
def test_clone_report_from_csv_manifest(spark, tmp_path, sample):
    host = tmp_path / "host"
    urls = [
        commit_tree(write_tree(host / key, files))
        for key, files in repositories.FILES.items()
    ]
    write_tree(tmp_path, {"list.csv": "\n".join(["url", *urls, '"torn', *urls])})

    run(
        f"clone-report --lists {tmp_path}/list.csv --output {tmp_path}/out --protocols file "
        f"--sample {sample}"
    )

    expected = repositories.records(host.as_uri()) if sample else []
    assert_same_rows(ReportOutput(spark, f"{tmp_path}/out").results.read(), expected)


def test_fetch_then_report_then_merge(spark, tmp_path):
    host = tmp_path / "host"
    urls = [
        commit_tree(write_tree(host / "alpha", repositories.FILES["alpha"])),
        "gone",
    ]
    rows = [(i, url, timestamp_at_minute(i)) for i, url in enumerate(urls)]
    messages_path = write_parquet(
        tmp_path / "messages.parquet", rows, schemas.REPO_MESSAGES
    )

    run(f"fetch --messages {messages_path} --output {tmp_path}/files --protocols file")
    run(
        f"report --messages {messages_path} --files {tmp_path}/files --output {tmp_path}/out"
    )
    run(f"merge-results --results {tmp_path}/out/results --output {tmp_path}/all")

    expected = [
        (urls[0], *repositories.EXPECTED_METRICS["alpha"]),
        ("gone", *EMPTY_RECORD),
    ]
    merged_df = spark.read.parquet(f"{tmp_path}/all/merged")
    assert_same_rows(merged_df.select(*schemas.RECORD_FIELDS), expected)
    diagnostics_df = spark.read.parquet(f"{tmp_path}/out/diagnostics")
    assert_same_rows(
        diagnostics_df.select("reason", "repo_key"), [("fetch_failed", "gone")]
    )


@pytest.mark.parametrize(("identity", "other"), [("name", "url"), ("url", "name")])
def test_report_validates_identity_and_includes_fetch_errors(
    spark, tmp_path, identity, other
):
    urls = [
        commit_tree(write_tree(tmp_path / "alpha", repositories.FILES["alpha"])) + "/",
        commit_tree(write_tree(tmp_path / "prose", {"README": "x"})),
        commit_tree(write_tree(tmp_path / "newer", {"a.py": "x"}), "main"),
    ]
    rows = [(i, url, timestamp_at_minute(i)) for i, url in enumerate(urls)]
    messages_path = write_parquet(
        tmp_path / "messages.parquet", rows, schemas.REPO_MESSAGES
    )
    files_args = f"{tmp_path}/files --identity"

    run(
        f"fetch --messages {messages_path} --protocols file --output {files_args} {identity}"
    )
    with pytest.raises(ValueError, match="was fetched with the identity"):
        run(
            f"report --messages {messages_path} --output {tmp_path}/out --files {files_args} {other}"
        )
    run(
        f"report --messages {messages_path} --output {tmp_path}/out --files {files_args} {identity}"
    )

    output = ReportOutput(spark, f"{tmp_path}/out")
    assert output.findings().count() == 1
    assert_same_rows(
        output.records_with_errors(identity),
        [
            (urls[0], *repositories.EXPECTED_METRICS["alpha"], None),
            (urls[1], *EMPTY_RECORD, None),
            (urls[2], *EMPTY_RECORD, "no_branch"),
        ],
    )


def test_resume_continues_after_every_report_type(spark, tmp_path):
    names = ["listed", "cloned", "consumed", "folder", "resumed"]
    write_tree(tmp_path, {f"{name}.csv": f"url\nann/{name}\n" for name in names})
    rows = [(i, f"ann/{name}", timestamp_at_minute(i)) for i, name in enumerate(names)]
    messages_path = write_parquet(
        tmp_path / "messages.parquet", rows, schemas.REPO_MESSAGES
    )
    files_path = write_parquet(tmp_path / "files.parquet", [], schemas.SOURCE_FILES)
    checkouts_path = write_parquet(
        tmp_path / "c.parquet", [("ann/folder", "gone")], schemas.CHECKOUTS
    )
    output_args = f"--output {tmp_path}/out"
    topic_args = f"--format json --option path={tmp_path}/topic"

    run(
        f"report-lists --lists {tmp_path}/listed.csv --files {files_path} {output_args}"
    )
    run(f"clone-report --lists {tmp_path}/cloned.csv {output_args}")
    run(
        f"publish --lists {tmp_path}/consumed.csv --rejected {tmp_path}/rejected {topic_args}"
    )
    run(
        f"consume {topic_args} --checkpoint {tmp_path}/state --until-drained {output_args}"
    )
    run(f"report-folders --checkouts {checkouts_path} {output_args}")
    run(f"resume --messages {messages_path} --files {files_path} {output_args}")

    output = ReportOutput(spark, f"{tmp_path}/out")
    assert_same_rows(
        output.results.read(), [(f"ann/{name}", *EMPTY_RECORD) for name in names]
    )
    findings = {
        row.repo_key: (row.arrival, row.origin) for row in output.findings().collect()
    }
    assert len(findings) == 5
    assert findings["listed"] == (None, '{"manifest_id":1,"line_no":2}')
    assert findings["resumed"] == (4, None)


@pytest.mark.parametrize(
    "command",
    [
        "clone-report",
        "publish-and-consume --format parquet --option path={0}/t --checkpoint {0}/c",
    ],
    ids=["batch", "stream"],
)
def test_restart_does_not_reclone_completed_portions(
    spark, tmp_path, monkeypatch, command
):
    host = tmp_path / "host"
    urls = [
        commit_tree(write_tree(host / key, files))
        for key, files in repositories.FILES.items()
    ]
    write_tree(tmp_path, {"list.csv": "\n".join(["url", *urls])})
    command_line = (
        f"{command} --lists {{0}}/list.csv --output {{0}}/out --protocols file".format(
            tmp_path
        )
    )
    results = ReportOutput(spark, f"{tmp_path}/out").results

    inject_failure_before_publish(monkeypatch, "results", "2-of-2")
    with pytest.raises((Stopped, StreamingQueryException), match="2-of-2"):
        run(f"{command_line} --portion 3")
    committed_urls = [row.repository_url for row in results.read().collect()]

    original_fetch = cloning.repo_fetch
    cloned_after_restart = []

    def fetch_spy(repos_df, *args):
        cloned_after_restart.extend(row.repository_url for row in repos_df.collect())
        return original_fetch(repos_df, *args)

    monkeypatch.setattr(cloning, "repo_fetch", fetch_spy)
    run(command_line)
    assert committed_urls
    assert sorted(committed_urls + cloned_after_restart) == sorted(urls)
    assert_same_rows(results.read(), repositories.records(host.as_uri()))


def test_consume_with_custom_topic_and_branch(spark, tmp_path):
    url = (
        commit_tree(
            write_tree(tmp_path / "hidden", repositories.FILES["hidden"]), "main"
        )
        + "/"
    )
    records = [("urls", 0, 0, None, url.encode(), timestamp_at_minute(0))]
    write_parquet(tmp_path / "topic/0.parquet", records, schemas.TOPIC_RECORDS)

    run(
        f"consume --format parquet --option path={tmp_path}/topic --topic urls --branch main "
        f"--protocols file --identity url --output {tmp_path}/out --checkpoint {tmp_path}/state "
        "--trailing-commas --until-drained"
    )

    output = ReportOutput(spark, f"{tmp_path}/out")
    assert_same_rows(
        output.results.read(), [(url, *repositories.EXPECTED_METRICS["hidden"])]
    )


def test_publish(spark, tmp_path):
    write_tree(tmp_path, {"list.csv": "url\nann/alpha\n"})
    for _ in range(2):
        run(
            f"publish --lists {tmp_path}/list.csv --rejected {tmp_path}/rejected --batches 1 "
            f"--format json --option path={tmp_path}/topic --topic urls"
        )
    published_df = read_published(spark, Endpoint.folder(f"{tmp_path}/topic", "json"))
    assert_same_rows(published_df, [(1, 2, "urls", "ann/alpha", 0)] * 2)
    offsets_df = spark.read.json(f"{tmp_path}/topic").select(
        "partition_id", "record_offset"
    )
    assert_same_rows(offsets_df, [(1, 2), (1, 4)])


def test_query(spark, odd_dir, tmp_path, capsys):
    run(f"query repo_dedup --data {odd_dir}")
    assert "gamma.git" in capsys.readouterr().out
    run(f"query lines_of_code --data {odd_dir} --save {tmp_path}/saved")
    assert spark.read.parquet(f"{tmp_path}/saved").columns == [
        "repo_key",
        "numberOfLines",
    ]


@pytest.mark.parametrize("command_line", ["--help", "query --help", "consume --help"])
def test_help(command_line, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command_line)
    assert "usage: codecensus" in capsys.readouterr().out
