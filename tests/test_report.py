"""Tests for the batch report jobs and their output directory."""

import json
from pathlib import Path

import pytest

from codecensus.functions.urls import Identity
from codecensus.operators.totals import repo_metrics
from codecensus.plans.output import ReportOutput
from codecensus.plans.report import run_hosted_report, run_report
from codecensus.plans.resume import run_resume
from codecensus.queries import reports
from codecensus.schemas import RECORD_FIELDS
from codecensus.sources.tables import table_path
from tests import plain, repositories
from tests.repositories import FILE_ROWS, HOST, EXPECTED_METRICS
from tests.support import (
    EMPTY_RECORD,
    Stopped,
    assert_same_rows,
    create_source_files_df,
    timestamp_at_minute,
    run_sql,
    inject_failure_before_publish,
    write_tables,
)

URLS = [
    *(f"{HOST}/{key}" for key in EXPECTED_METRICS),
    "https://git.example.com/bob/alpha/",
    None,
    "//",
]
FINDINGS = [
    ("fetch_failed", 4, "empty", None, None, None, None),
    ("bad_import", 5, "reloader", "r.py", 2, None, None),
    ("bad_url", 7, None, None, None, None, None),
    ("bad_url", 8, None, None, None, None, None),
]


@pytest.fixture
def tables(tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        repo_messages=[(i, url, timestamp_at_minute(-i)) for i, url in enumerate(URLS)]
        * 2,
        source_files=[*FILE_ROWS, ("unsubmitted", "u.py", "importlib.reload(m)")],
        processed_repos=[("alpha", 1), ("alpha", 2), ("HIDDEN", 1)],
    )
    return lambda *names: [table_path(data_dir, name) for name in names]


def read_output_lines(output_dir):
    part_files = Path(output_dir).glob("results/batch=*/part-*")
    return [line for file in part_files for line in file.read_text().splitlines()]


def test_report_writes_json_lines_and_diagnostics(spark, tables, tmp_path):
    output = run_report(spark, *tables("repo_messages", "source_files"), str(tmp_path))

    assert_same_rows(output.results.read(), repositories.records())
    assert {tuple(json.loads(line)) for line in read_output_lines(tmp_path)} == {
        RECORD_FIELDS
    }
    assert_same_rows(output.findings(), FINDINGS)


def test_rerun_with_trailing_commas_appends_to_existing_output(spark, tables, tmp_path):
    input_paths = tables("repo_messages", "source_files")
    run_report(spark, *input_paths, str(tmp_path))
    output = run_report(spark, *input_paths, str(tmp_path), trailing_commas=True)

    assert_same_rows(output.results.read(), repositories.records() * 2)
    assert (
        '{"repository_url":"https://git.example.com/ann/empty","numberOfLines":0,"libraries":"[]",'
        '"nestingFactor":0.0,"codeDuplication":"NaN","averageParameters":0.0,'
        '"averageVariables":0.0},'
    ) in read_output_lines(tmp_path)


def test_comma_terminated_lines_round_trip_edge_case_urls(spark, odd_dir):
    rows = reports.report_json_sink(spark, odd_dir).collect()

    assert_same_rows(
        [row[:-1] for row in rows], run_sql(reports.REPO_REPORT_SQL, odd_dir)[1]
    )
    for row in rows:
        assert row.line_text.endswith("},")
        assert json.loads(row.line_text[:-1])["repository_url"] == row.repository_url


def test_metrics_ignore_line_endings_and_partitioning_but_count_duplicate_files(spark):
    line_ending_rows = [
        (f"{key}-{style}", path, text.replace("\r\n", "\n").replace("\n", ending))
        for key, path, text in FILE_ROWS
        for style, ending in {"cr": "\r", "crlf": "\r\n"}.items()
    ]
    duplicated_rows = [
        ("doubled", f"{directory}/{path}", text)
        for path, text in repositories.FILES["alpha"].items()
        for directory in "ab"
    ]
    expected = {
        (key, *EXPECTED_METRICS[key.partition("-")[0]])
        for key, _, _ in line_ending_rows
    }
    expected.add(("doubled", 26, "[os,collections,numpy]", 2 / 3, 1600 / 26, 2.5, 0.15))
    assert_same_rows(
        repo_metrics(
            create_source_files_df(
                spark, line_ending_rows + duplicated_rows
            ).repartition(7)
        ),
        expected,
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_report_by_url_distinguishes_remotes_and_url_variants(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    urls = {url for url in plain.read_topic_urls(data_dir) if url and url.strip("/")}
    metrics = plain.compute_remote_metrics(data_dir)
    expected = [(url, *metrics.get(url.rstrip("/"), EMPTY_RECORD)) for url in urls]
    assert_same_rows(reports.repo_report_by_url(spark, data_dir), expected)


def test_report_by_name_keeps_only_first_owner(spark, odd_dir, tmp_path):
    input_paths = [
        table_path(odd_dir, name)
        for name in ("topic_records", "git_remotes", "git_entries")
    ]
    records_df = run_hosted_report(
        spark, *input_paths, str(tmp_path), Identity.NAME
    ).results.read()
    with_code_df = records_df.filter("numberOfLines > 0").select(
        "repository_url", "libraries"
    )
    assert_same_rows(with_code_df, [("https://git.example.com/bob/one", "[]")])


def test_resume_is_idempotent(spark, tables, tmp_path):
    messages_path, files_path, processed_path = tables(
        "repo_messages", "source_files", "processed_repos"
    )
    args = [messages_path, files_path, str(tmp_path), processed_path]
    expected = [
        (key, f"{HOST}/{key}", *EXPECTED_METRICS[key])
        for key in EXPECTED_METRICS
        if key != "alpha"
    ]

    assert_same_rows(run_resume(spark, *args), expected)
    assert run_resume(spark, *args).isEmpty()
    assert len(read_output_lines(tmp_path)) == len(expected)
    finished_rows = spark.read.parquet(f"{tmp_path}/finished").collect()
    assert {row.repo_key for row in finished_rows} == {*EXPECTED_METRICS, "HIDDEN"}


@pytest.mark.parametrize("stop_at", ["results", "finished"])
def test_resume_after_failure_writes_records_exactly_once(
    spark, tables, tmp_path, monkeypatch, stop_at
):
    args = [*tables("repo_messages", "source_files"), str(tmp_path)]
    inject_failure_before_publish(monkeypatch, stop_at)
    with pytest.raises(Stopped):
        run_resume(spark, *args)
    run_resume(spark, *args)

    output = ReportOutput(spark, str(tmp_path))
    assert_same_rows(output.results.read(), repositories.records())
    assert_same_rows(output.findings(), FINDINGS)
