"""Tests for repository keys, CSV manifests, sampling and publishing."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from codecensus import schemas
from codecensus.functions.urls import Identity
from codecensus.operators import intake
from codecensus.plans import publish
from codecensus.queries import intake as queries
from codecensus.sources import manifests, topic
from codecensus.sources.text_lines import read_numbered_lines
from tests import repositories
from tests.repositories import HOST
from tests.support import (
    assert_same_rows,
    create_df,
    timestamp_at_minute,
    run_sql,
    write_parquet,
    write_tree,
)

MANIFEST_URLS_SCHEMA = "manifest_id BIGINT, line_no BIGINT, repository_url STRING"

# (URL, expected key, whether it is accepted), in arrival order
MESSAGE_CASES = [
    (f"{HOST}/alpha", "alpha", True),
    (f"{HOST}/alpha", "alpha", False),
    (f"{HOST}/alpha//", "alpha", False),
    ("https://git.example.com/bob/alpha", "alpha", False),
    (f"{HOST}/alpha.git", "alpha.git", True),
    (f"{HOST}/Alpha", "Alpha", True),
    (f"{HOST}/alpha ", "alpha ", True),
    ("beta", "beta", True),
    ("///", "", False),
    ("", "", False),
    (None, None, False),
]

# Manifest line -> expected (URL, status)
MANIFEST_LINE_CASES = {
    "a/b,note": ("a/b", "ok"),
    ' a"b ': (' a"b ', "ok"),
    '"a,b","c': ("a,b", "ok"),
    '"a""b"': ('a"b', "ok"),
    '""""': ('"', "ok"),
    '"' + '""' * 20_000 + '"': ('"' * 20_000, "ok"),
    '"a': (None, "malformed"),
    '"a"b': (None, "malformed"),
    '"a"",b': (None, "malformed"),
    '"a"\u2028': (None, "malformed"),
    "": (None, "bad_url"),
    ",a": (None, "bad_url"),
    '""': (None, "bad_url"),
    '"//",a': (None, "bad_url"),
}


def extract_repo_key(url):
    return url.rstrip("/").rpartition("/")[2]


@pytest.fixture
def messages(spark):
    rows = [
        (i, url, timestamp_at_minute(-i)) for i, (url, _, _) in enumerate(MESSAGE_CASES)
    ]
    return create_df(spark, rows[::-1], schemas.REPO_MESSAGES)


def test_extracts_keys_and_deduplicates_by_first_arrival(messages):
    cases = list(enumerate(MESSAGE_CASES))
    assert_same_rows(
        intake.repo_keys(messages), [(i, url, key) for i, (url, key, _) in cases]
    )
    accepted = [(key, i, url) for i, (url, key, is_accepted) in cases if is_accepted]
    assert_same_rows(intake.repo_dedup(messages), accepted)


def test_url_identity_removes_only_exact_duplicates(messages):
    repos = intake.repo_dedup(messages, Identity.URL).collect()
    assert sorted(row.arrival for row in repos) == [0, 2, 3, 4, 5, 6, 7]


def test_manifest_lines_are_validated_independently(spark):
    lines = [
        (1, line_no, text)
        for line_no, text in enumerate(['"header', *MANIFEST_LINE_CASES], 1)
    ]
    scanned_df = manifests.url_manifest_scan(
        create_df(spark, lines, schemas.MANIFEST_LINES)
    )
    assert_same_rows(
        scanned_df,
        [
            (1, line_no, *MANIFEST_LINE_CASES[text], text)
            for line_no, text in enumerate(MANIFEST_LINE_CASES, 2)
        ],
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no} \u00e9"
        for line_no in range(1, 3000)
    ]
    manifest_files = {
        "b/long.csv": "\r\n".join(lines),
        "a.csv": b"x\n\n\xff\n",
        "c.csv": "z",
    }
    write_tree(tmp_path, manifest_files)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)

    expected = [(1, 1, "x"), (1, 2, ""), (1, 3, "\ufffd"), (3, 1, "z")]
    expected += [(2, line_no, text) for line_no, text in enumerate(lines, 1)]
    assert_same_rows(read_numbered_lines(session, str(tmp_path), "file_id"), expected)


def test_scan_reads_hidden_manifests_but_skips_metadata_and_temp_files(spark, tmp_path):
    manifest_names = [".c.csv", "_a [1]%.csv", "_d/e.csv", "b.csv"]
    ignored_names = [
        "_SUCCESS",
        ".gone.csv.crc",
        "_temporary/0/part-0",
        "_staging-1/part-0",
    ]
    write_tree(
        tmp_path, {name: f"url\r\n{name}\r" for name in manifest_names + ignored_names}
    )

    def scan_manifests(path):
        lines_df = manifests.read_manifest_lines(spark, str(path))
        return manifests.url_manifest_scan(lines_df).select(
            "manifest_id", "line_no", "repository_url"
        )

    assert_same_rows(
        scan_manifests(tmp_path),
        [(i, 2, name) for i, name in enumerate(manifest_names, 1)],
    )
    assert_same_rows(scan_manifests(tmp_path / ".c.csv"), [(1, 2, ".c.csv")])
    assert_same_rows(scan_manifests(tmp_path / "_d"), [(1, 2, "_d/e.csv")])


def test_sampling_depends_only_on_key_and_seed(spark):
    repos_df = spark.range(20_000).select(col("id").cast("string").alias("repo_key"))

    def sample_keys(df, seed):
        return {
            int(row.repo_key) for row in intake.sample_repos(df, 0.1, seed).collect()
        }

    sample = sample_keys(repos_df, 42)
    assert abs(len(sample) - 2000) <= 1.2 * math.sqrt(20_000)
    assert sample_keys(repos_df.filter("id < 500").repartition(3), 42) == {
        key for key in sample if key < 500
    }
    assert len(sample & sample_keys(repos_df, 43)) < 300


def test_sample_keeps_first_url_per_key(spark, sample_dir):
    manifest_rows = sorted(
        run_sql(queries.URL_MANIFEST_SCAN_SQL, sample_dir)[1], reverse=True
    )
    first_urls = {
        extract_repo_key(url): url
        for _, _, url, status in manifest_rows
        if status == "ok"
    }
    sample = dict(queries.manifest_sample(spark, sample_dir).collect())
    assert sample.items() <= first_urls.items()
    assert abs(len(sample) - len(first_urls) / 10) <= 1 + 1.2 * math.sqrt(
        len(first_urls)
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_valid_lines_are_published_once_and_batched_by_key(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    published = queries.url_batch_publish(spark, data_dir).collect()

    manifest_rows = run_sql(queries.URL_MANIFEST_SCAN_SQL, data_dir)[1]
    expected = [
        (manifest_id, line_no, "users", url)
        for manifest_id, line_no, url, status in manifest_rows
        if status == "ok"
    ]
    assert_same_rows([row[:-1] for row in published], expected)
    key_batch_pairs = {
        (extract_repo_key(row.repository_url), row.batch_no) for row in published
    }
    assert len(key_batch_pairs) == len(dict(key_batch_pairs))


def test_batch_sizes_are_balanced(spark):
    urls_df = create_df(
        spark, [(1, i, f"r{i}") for i in range(4000)], MANIFEST_URLS_SCHEMA
    )
    sizes = Counter(
        row.batch_no for row in publish.batch_messages(urls_df, 16).collect()
    )
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) < 4000 / 8


def test_manifest_report_writes_results_and_rejected_lines(spark, tmp_path):
    first_manifest = "url\n" + "".join(
        f'"{HOST}/{key}",x\n' for key in repositories.EXPECTED_METRICS
    )
    manifest_dir = write_tree(
        tmp_path / "lists",
        {"1.csv": first_manifest, "2.csv": 'url\nbob/alpha\n"torn\n\n'},
    )
    files_path = write_parquet(
        tmp_path / "files.parquet", repositories.FILE_ROWS, schemas.SOURCE_FILES
    )

    output = publish.run_manifest_report(
        spark, str(manifest_dir), files_path, f"{tmp_path}/out", batches=3
    )

    assert_same_rows(output.results.read(), repositories.records())
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_lines")
    assert_same_rows(
        rejected_df.drop("batch"), [(2, 3, "malformed", '"torn'), (2, 4, "bad_url", "")]
    )


def test_kafka_round_trip_preserves_url(spark):
    urls_df = create_df(spark, [(7, 2, "a/\u00e9")], MANIFEST_URLS_SCHEMA)
    produced_df = publish.to_kafka(publish.batch_messages(urls_df, 1))
    consumed_df = produced_df.withColumns(
        {
            "key": col("key").cast("binary"),
            "value": col("value").cast("binary"),
            "partition": lit(3),
            "offset": lit(9).cast("bigint"),
            "timestamp": lit(timestamp_at_minute(0)),
        }
    )

    assert [tuple(header) for header in produced_df.first().headers] == [
        ("manifest_id", b"7"),
        ("line_no", b"2"),
        ("batch_no", b"0"),
    ]
    assert produced_df.first().key == "\u00e9"
    records_df = topic.from_kafka(consumed_df)
    assert records_df.dtypes == create_df(spark, [], schemas.TOPIC_RECORDS).dtypes
    assert topic.decode_records(records_df).first()[:3] == (3, 9, "a/\u00e9")


def test_endpoint_repr_hides_options():
    # This is a dummy password used only in this test.
    assert "hunter2" not in repr(
        topic.Endpoint("kafka", {"kafka.sasl.jaas.config": "hunter2"})
    )
