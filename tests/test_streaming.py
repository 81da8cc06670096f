"""Tests that streaming jobs match their batch counterparts across restarts and batch replays."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, unix_seconds

from codecensus import schemas
from codecensus.functions.digests import short_key
from codecensus.plans.output import ReportOutput
from codecensus.queries import intake, libraries, metrics, reports
from codecensus.sources.git import FetchOptions
from codecensus.sources.tables import table_path
from codecensus.sources.topic import Endpoint
from codecensus.storage.folders import BatchFolder
from codecensus.streaming import (
    change_metrics,
    dedup,
    file_metrics,
    monitors,
    report,
    runtime,
)
from tests import odd_tables, plain, repositories
from tests.support import (
    EMPTY_RECORD,
    assert_same_rows,
    commit_tree,
    timestamp_at_minute,
    run_sql,
    inject_failure_before_publish,
    write_parquet,
    write_tree,
)

_SORTED_MESSAGES = sorted(odd_tables.REPO_MESSAGES, key=lambda message: message[0])
# The batches overlap, so some messages are redelivered after a restart.
MESSAGE_BATCHES = [_SORTED_MESSAGES[:9][::-1], _SORTED_MESSAGES[5:]]


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Run a streaming job once per input batch and return its output path.

    For the last batch, inject a failure just before the job publishes to each folder in
    ``fail_before``, then rerun the job to completion.
    """

    def run_job(
        start_job, schema, batches, *inputs, fail_before=("output",), **options
    ):
        source = Endpoint.folder(f"{tmp_path}/inbox")
        output_path = f"{tmp_path}/output"
        job_args = (spark, source, *inputs, output_path, f"{tmp_path}/checkpoint")
        for batch_number, rows in enumerate(batches, 1):
            write_parquet(tmp_path / "inbox" / f"{batch_number}.parquet", rows, schema)
            for folder in fail_before if batch_number == len(batches) else ():
                inject_failure_before_publish(monkeypatch, folder)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start_job(
                        *job_args, until_drained=True, **options
                    ).awaitTermination()
            start_job(*job_args, until_drained=True, **options).awaitTermination()
        return output_path

    return run_job


def test_each_topic_offset_is_decoded_exactly_once(spark, odd_dir, feed):
    batches = [odd_tables.TOPIC_RECORDS[:1], odd_tables.TOPIC_RECORDS[1:]]
    output_path = feed(dedup.start_topic_log, schemas.TOPIC_RECORDS, batches)

    records_df = BatchFolder(spark, output_path).read(dedup.DECODED_RECORDS_SCHEMA)
    expected = [
        (*record[:3], record[3].timestamp()) for record in plain.topic_records(odd_dir)
    ]
    assert_same_rows(
        records_df.withColumn("logged_at", col("logged_at").cast("double")), expected
    )


def test_dedup_emits_each_key_once_in_its_first_batch(spark, odd_dir, feed):
    folder = BatchFolder(
        spark, feed(dedup.start_dedup, schemas.REPO_MESSAGES, MESSAGE_BATCHES)
    )

    expected = run_sql(intake.REPO_DEDUP_SQL, odd_dir)[1]
    assert_same_rows(folder.read(dedup.ACCEPTED_REPOS_SCHEMA), expected)
    first_batch_df = spark.read.parquet(folder.location(folder.batches()[0]))
    assert_same_rows(first_batch_df, [row for row in expected if row[1] <= 9])
    assert all(spark.conf.get(name, None) is None for name in runtime.STATE_SETTINGS)


def test_streaming_report_matches_batch_report(spark, odd_dir, feed):
    files_path = table_path(odd_dir, "source_files")
    output_path = feed(
        report.start_repo_report,
        schemas.REPO_MESSAGES,
        MESSAGE_BATCHES,
        files_path,
        fail_before=["results"],
    )

    output = ReportOutput(spark, output_path)
    assert_same_rows(
        output.results.read(), run_sql(reports.REPO_REPORT_SQL, odd_dir)[1]
    )
    findings_df = output.findings().drop("fetch_error", "origin")
    assert_same_rows(findings_df, run_sql(reports.REPO_DIAGNOSTICS_SQL, odd_dir)[1])


def test_written_but_uncommitted_batch_is_not_duplicated_on_replay(spark, tmp_path):
    write_parquet(
        tmp_path / "inbox/1.parquet",
        [(1, "a", timestamp_at_minute(0))],
        schemas.REPO_MESSAGES,
    )
    messages_df = Endpoint.folder(f"{tmp_path}/inbox").read_stream(
        spark, schemas.REPO_MESSAGES
    )
    output = BatchFolder(spark, f"{tmp_path}/output")
    attempts = []

    def append_and_fail_once(batch_df, batch_id):
        output.append(batch_df, batch_id)
        attempts.append((batch_id, batch_df.count()))
        assert len(attempts) > 1

    def run_stream():
        stream_df = dedup.stream_dedup(messages_df)
        runtime.start_stream(
            stream_df, append_and_fail_once, f"{tmp_path}/c", True
        ).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert attempts[0] == attempts[1]
    assert not attempts[0][0].startswith("None")
    assert_same_rows(output.read(dedup.ACCEPTED_REPOS_SCHEMA), [("a", 1, "a")])


def test_consumer_clones_each_new_repository_once(spark, tmp_path, feed):
    host = tmp_path / "host"
    urls = [
        commit_tree(write_tree(host / key, files))
        for key, files in repositories.FILES.items()
    ]
    missing_url = (tmp_path / "nowhere/late").as_uri()
    duplicate_key_url = commit_tree(write_tree(host / "late", {"a.py": "import never"}))
    records = [
        ("users", offset % 2, offset, None, url.encode(), timestamp_at_minute(offset))
        for offset, url in enumerate([missing_url, *urls, "", duplicate_key_url, *urls])
    ]
    options = FetchOptions(protocols=("file",), work_dir=f"{tmp_path}/work")
    batches = [records[:4], records[3:]]

    output_path = feed(
        report.start_clone_report,
        schemas.TOPIC_RECORDS,
        batches,
        fail_before=["results"],
        fetch=options,
    )

    output = ReportOutput(spark, output_path)
    expected = [*repositories.records(host.as_uri()), (missing_url, *EMPTY_RECORD)]
    assert_same_rows(output.results.read(), expected)
    assert_same_rows(
        output.findings().select("reason", "repo_key", "fetch_error"),
        [
            ("fetch_failed", "late", "unreachable"),
            ("bad_import", "reloader", None),
            ("bad_url", None, None),
        ],
    )
    assert list((tmp_path / "work").iterdir()) == []


def test_late_messages_update_their_event_time_window(spark, feed):
    first_batch = [
        (1, "x/a", timestamp_at_minute(61)),
        (2, "y/a", timestamp_at_minute(5)),
        (3, None, timestamp_at_minute(62)),
    ]
    late_batch = [
        *first_batch[1:],
        (4, "b", timestamp_at_minute(59)),
        (5, "a", timestamp_at_minute(0)),
        (6, "/", timestamp_at_minute(-2000)),
    ]
    output_path = feed(
        monitors.start_intake_windows, schemas.REPO_MESSAGES, [first_batch, late_batch]
    )

    hour_offset = (
        unix_seconds("hour_start") - int(timestamp_at_minute(0).timestamp())
    ) / 3600
    counts_df = monitors.read_intake_windows(spark, output_path).withColumn(
        "hour_start", hour_offset
    )
    assert_same_rows(
        counts_df, [(-34.0, 1, 1, 0, 0), (0.0, 3, 0, 2, 1), (1.0, 2, 1, 1, 1)]
    )


def test_library_counts_include_each_repository_once(spark, odd_dir, feed):
    input_paths = [
        table_path(odd_dir, name) for name in ("source_files", "stdlib_modules")
    ]
    batches = [_SORTED_MESSAGES[:2], _SORTED_MESSAGES]
    output_path = feed(
        monitors.start_library_counts, schemas.REPO_MESSAGES, batches, *input_paths
    )

    arrivals = {
        key: arrival for key, arrival, _ in run_sql(intake.REPO_DEDUP_SQL, odd_dir)[1]
    }
    repos_by_package = {}
    for key, package in run_sql(libraries.EXTERNAL_LIBRARIES_SQL, odd_dir)[1]:
        if key in arrivals:
            repos_by_package.setdefault(package, []).append(key)
    expected = [
        (name, len(keys), min(keys, key=arrivals.get))
        for name, keys in repos_by_package.items()
    ]
    assert_same_rows(monitors.read_library_counts(spark, output_path), expected)


def test_file_metrics_handle_out_of_order_and_duplicate_files(spark, odd_dir, feed):
    files = odd_tables.SOURCE_FILES
    batches = [files[1::2], files[::2] + files[:6]]
    fail_before = ["totals", "seen"]
    output_path = feed(
        file_metrics.start_file_metrics,
        schemas.SOURCE_FILES,
        batches,
        fail_before=fail_before,
    )

    expected = run_sql(metrics.REPO_METRICS_SQL, odd_dir)[1]
    assert_same_rows(file_metrics.read_file_metrics(spark, output_path), expected)


def test_dedup_state_stores_each_entry_once_as_compact_key(spark, feed):
    long_line = "value = " + "1 + " * 20
    files = [
        ("r", f"{i}.py", f"{long_line}\n{long_line}{i}\n{long_line}") for i in range(4)
    ]
    batches = [files[:3], files[2:]]
    output_path = feed(
        file_metrics.start_file_metrics, schemas.SOURCE_FILES, batches, fail_before=()
    )

    seen_df = spark.read.parquet(f"{output_path}/seen", recursiveFileLookup=True)
    assert sorted(len(row.digest) for row in seen_df.collect()) == [4] * 4 + [16] * 5


def test_file_metrics_resume_from_store_with_longer_digests(
    spark, tmp_path, monkeypatch
):
    code = "\n".join("x" * length for length in (1, 16, 17, 31, 32, 33))
    files = [("r", "p" * length + ".py", code) for length in (1, 20, 40, 60)]
    source = Endpoint.folder(f"{tmp_path}/inbox")
    store_path = f"{tmp_path}/store"
    for i, (rows, key_fn) in enumerate(
        [(files[:3], short_key), (files, file_metrics.compact_key)]
    ):
        monkeypatch.setattr(file_metrics, "compact_key", key_fn)
        write_parquet(tmp_path / f"inbox/{i}.parquet", rows, schemas.SOURCE_FILES)
        query = file_metrics.start_file_metrics(
            spark, source, store_path, f"{tmp_path}/c", True
        )
        query.awaitTermination()

    metrics_df = file_metrics.read_file_metrics(spark, store_path)
    assert_same_rows(
        metrics_df.select("numberOfLines", "codeDuplication"), [(24, 75.0)]
    )


def test_changes_are_applied_exactly_once_across_failures(spark, odd_dir, feed):
    batches = [odd_tables.FILE_CHANGES[:8], odd_tables.FILE_CHANGES[4:]]
    output_path = feed(
        change_metrics.start_change_metrics,
        schemas.FILE_CHANGES,
        batches,
        table_path(odd_dir, "source_files"),
        fail_before=["line_counts", "files"],
    )

    _, merged_rows = run_sql(reports.SOURCE_FILES_MERGE_SQL, odd_dir)
    _, refreshed_rows = run_sql(reports.REPORT_REFRESH_SQL, odd_dir)
    files_by_repo = plain.group_python_files_by_repo(row[:3] for row in merged_rows)
    expected = [
        (key, len(files_by_repo[key]), line_count, nesting, duplication)
        for key, line_count, _, nesting, duplication, *_ in refreshed_rows
    ]
    assert_same_rows(change_metrics.ChangeMetrics(spark, output_path).read(), expected)
