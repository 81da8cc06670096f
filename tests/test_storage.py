"""Tests for atomic folder and table writes, and for the merge and refresh jobs."""

import math
from collections import Counter, defaultdict
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sha2

from codecensus import schemas
from codecensus.plans.refresh import run_merge_files, run_refresh
from codecensus.plans.results import ResultsTable, run_merge_results
from codecensus.queries import reports
from codecensus.scaling.selection import build_key_filter
from codecensus.sources.result_files import parse_result_lines
from codecensus.sources.tables import table_path
from codecensus.storage import keyed_table, scratch
from codecensus.storage.filesystem import to_local_path
from codecensus.storage.folders import BatchFolder
from codecensus.storage.keyed_table import KeyedTable
from tests import odd_tables, plain, repositories
from tests.support import (
    Stopped,
    assert_same_rows,
    create_df,
    read_rows,
    run_sql,
    inject_failure_before_publish,
    write_parquet,
    write_tree,
)

KEY_VALUE_SCHEMA = "key STRING, value BIGINT"

RECORD_JSON = (
    '{"repository_url":"a/b","numberOfLines":3,"libraries":"[os]","nestingFactor":0.5,'
    '"codeDuplication":"NaN","averageParameters":2,"averageVariables":1e-1}'
)
RECORD_VALUES = ("a/b", 3, "[os]", 0.5, math.nan, 2.0, 0.1)

# The malformed lines are synthetic test data.
VALID_LINES = [
    RECORD_JSON,
    RECORD_JSON + ",",
    f" {RECORD_JSON} ,",
    RECORD_JSON.replace("libraries", "\\u006cibraries").replace("a/b", "a\\/b"),
    *(
        RECORD_JSON.replace("{", f'{{"more":{extra_json},')
        for extra_json in (
            '{"a":[1],"a":2}',
            '1,"more":"\\"\\\\"',
            "[" * 2000 + "]" * 2000,
            "9" * 2000,
        )
    ),
]
INVALID_LINES = [
    "",
    ",",
    "null",
    RECORD_JSON[:-1],
    RECORD_JSON + ",,",
    RECORD_JSON + ", ",
    RECORD_JSON + "x",
    RECORD_JSON + "]",
    RECORD_JSON + ',"a"]',
    RECORD_JSON + RECORD_JSON,
    f"{RECORD_JSON},{RECORD_JSON}",
    f"[{RECORD_JSON}]",
    RECORD_JSON.replace('"', "'"),
    RECORD_JSON.replace("}", ",}"),
    RECORD_JSON.replace('"NaN"', "NaN"),
    RECORD_JSON.replace('"NaN"', '"nan"'),
    RECORD_JSON.replace('"NaN"', '"Infinity"'),
    RECORD_JSON.replace("0.5", '"NaN"'),
    RECORD_JSON.replace("0.5", "null"),
    RECORD_JSON.replace("0.5", "true"),
    RECORD_JSON.replace(":3", ":3.5"),
    RECORD_JSON.replace(":3", ":03"),
    RECORD_JSON.replace(":3", ':"3"'),
    RECORD_JSON.replace(":3", f":{2**63}"),
    RECORD_JSON.replace('"[os]"', '["os"]'),
    RECORD_JSON.replace('"a/b"', "7"),
    RECORD_JSON.replace("a/b", "a\tb"),
    RECORD_JSON.replace("libraries", "Libraries"),
    RECORD_JSON.replace(":3", ":3.0"),
    RECORD_JSON.replace(":3", ":3e0"),
    RECORD_JSON.replace("{", '{"more":[1,],'),
    RECORD_JSON.replace("{", '{"more":"\\x",'),
    RECORD_JSON[:20] + '\\"' * 200_000,
]


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    folder = BatchFolder(spark, str(tmp_path / "rows"))
    assert folder.read(KEY_VALUE_SCHEMA).isEmpty()

    inject_failure_before_publish(monkeypatch, "rows")
    with pytest.raises(Stopped):
        folder.append(create_df(spark, [("lost", 0)], KEY_VALUE_SCHEMA), "first")
    assert folder.read(KEY_VALUE_SCHEMA).isEmpty()

    for value in (1, 2):
        folder.append(create_df(spark, [("a", value)], KEY_VALUE_SCHEMA), "first")
    assert folder.batches() == ["first"]
    assert_same_rows(folder.read(KEY_VALUE_SCHEMA), [("a", 1)])


def test_read_returns_latest_upsert_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=3)
    expected = {"kept": 0, "a": 0}
    table.create(create_df(spark, expected.items(), KEY_VALUE_SCHEMA))
    for value in range(1, 5):
        updates = {"a": value, f"new{value // 2}": value}
        table.upsert(
            create_df(spark, updates.items(), KEY_VALUE_SCHEMA), f"batch-{value}"
        )
        expected |= updates
        assert_same_rows(table.read(), expected.items())

    table.create(create_df(spark, [("again", 0)], KEY_VALUE_SCHEMA))
    table.upsert(create_df(spark, [("a", -1)], KEY_VALUE_SCHEMA), "batch-3")
    assert_same_rows(table.read(), expected.items())


def create_key_value_df(spark, row_count):
    return (
        spark.range(row_count).select(sha2(F.hex("id"), 512), "id").toDF("key", "value")
    )


def count_scanned_rows(df):
    """Return the number of rows decoded by the Parquet scans of an executed query."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_key_lookup_prunes_files_and_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 1 << 20)
    monkeypatch.setattr(keyed_table, "ROW_GROUP_BYTES", 1 << 10)
    monkeypatch.setattr(keyed_table, "KEY_FILTER_BYTES", 1 << 10)
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(
        create_key_value_df(spark, 300_000)
    )
    # Disable adaptive query execution, which would hide the scan nodes inside query stages.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = KeyedTable(session, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])

    def look_up_keys(key_count):
        result_df = table.read(
            build_key_filter(create_key_value_df(session, key_count).select("key"))
        )
        assert sorted(row.value for row in result_df.collect()) == list(
            range(key_count)
        )
        return result_df

    assert len(look_up_keys(3).inputFiles()) <= 3 < len(table.read().inputFiles()) / 10
    assert 600 <= count_scanned_rows(look_up_keys(600)) < 300_000 / 4


def test_compacting_small_upserts_does_not_rewrite_large_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    table.create(create_key_value_df(spark, 5000))
    initial_files = set(table.read().inputFiles())
    for i in range(3):
        updates_df = create_key_value_df(spark, 3 - i).withColumn(
            "value", lit(-i).cast("long")
        )
        table.upsert(updates_df)

    current_files = set(table.read().inputFiles())
    assert initial_files < current_files
    assert len({Path(file).parent for file in current_files}) == 2
    assert sorted(row.value for row in table.read().collect()) == [
        -2,
        -1,
        0,
        *range(3, 5000),
    ]


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    old_rows = repositories.records("old")[:2]
    new_rows = repositories.records("new")[1:3]
    table = ResultsTable(spark, str(tmp_path / "table"))
    table.create(spark.createDataFrame(old_rows, schemas.RECORD))
    updates_df = spark.createDataFrame(new_rows, schemas.RECORD)

    inject_failure_before_publish(monkeypatch, "table")
    with pytest.raises(Stopped):
        table.upsert(updates_df)
    assert_same_rows(table.read().select(*schemas.RECORD_FIELDS), old_rows)

    for _ in range(2):
        table.upsert(updates_df)
        assert_same_rows(
            table.read().select(*schemas.RECORD_FIELDS), old_rows[:1] + new_rows
        )


def test_merging_changes_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    changes = odd_tables.FILE_CHANGES
    for i, batch in enumerate([changes[8:], changes[:8], changes[8:]]):
        path = write_parquet(tmp_path / f"{i}.parquet", batch, schemas.FILE_CHANGES)
        store = run_merge_files(
            spark, table_path(odd_dir, "source_files"), path, f"{tmp_path}/s"
        )
    assert_same_rows(store.files(), run_sql(reports.SOURCE_FILES_MERGE_SQL, odd_dir)[1])


def test_refresh_is_idempotent(spark, odd_dir, tmp_path):
    input_paths = [
        table_path(odd_dir, name) for name in ("source_files", "file_changes")
    ]
    run_refresh(spark, *input_paths, str(tmp_path))
    metrics_table = run_refresh(spark, *input_paths, str(tmp_path))
    assert_same_rows(
        metrics_table.read(), run_sql(reports.REPORT_REFRESH_SQL, odd_dir)[1]
    )


def test_valid_line_requires_exactly_one_complete_strict_json_object(spark):
    lines = [
        (1, line_no, text) for line_no, text in enumerate(VALID_LINES + INVALID_LINES)
    ]
    parsed_df = parse_result_lines(create_df(spark, lines, schemas.RESULT_LINES))
    expected = [(text, True, *RECORD_VALUES) for text in VALID_LINES]
    expected += [(text, False, *[None] * len(RECORD_VALUES)) for text in INVALID_LINES]
    assert_same_rows(parsed_df.drop("instance_id", "line_no"), expected)


def test_parses_very_large_record(spark):
    line = RECORD_JSON.replace("[os]", "x" * 21_000_000)
    parsed_df = parse_result_lines(
        create_df(spark, [(1, 1, line)], schemas.RESULT_LINES)
    )
    assert_same_rows(
        parsed_df.select("is_valid", length("libraries")), [(True, 21_000_000)]
    )


def test_merges_worker_results_and_saves_rejected_lines(spark, tmp_path):
    bad_url_line = RECORD_JSON.replace("a/b", "/")
    files = {
        "worker-1/results.json": f"{RECORD_JSON[:9]}\n{RECORD_JSON},\n",
        "worker-2/results.json": f"{RECORD_JSON.replace('a/b', 'c/b')},\n{bad_url_line}\n",
    }
    results_dir = str(write_tree(tmp_path / "workers", files))

    run_merge_results(spark, results_dir, f"{tmp_path}/out")
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_lines").drop("batch")
    assert_same_rows(
        rejected_df,
        [("invalid_line", 1, 1, RECORD_JSON[:9]), ("bad_url", 2, 2, bad_url_line)],
    )
    rerun_table = run_merge_results(spark, results_dir, f"{tmp_path}/out")
    assert_same_rows(rerun_table.read(), [("b", 1, 2, *RECORD_VALUES, 2)])


def test_temporary_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    with scratch.temporary_folder(spark, "test") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        assert folder.startswith(scratch.shared_folder(spark))
    assert not Path(to_local_path(folder)).exists()


def test_scratch_tables_are_deleted_on_discard_or_context_exit(spark):
    with scratch.scratch_tables(spark, "test") as store:
        first_df = store(spark.range(1))
        second_df = store(spark.range(2))
        store.discard(first_df, spark.range(3))
        assert len(list(Path(to_local_path(store.folder)).iterdir())) == 1
        assert second_df.count() == 2
    assert not Path(to_local_path(store.folder)).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs://nn/work"}
    )
    assert scratch.shared_folder(session) == "hdfs://nn/work"


def test_to_local_path_accepts_only_mounted_locations():
    assert to_local_path("file:/mnt/work") == to_local_path("/mnt/work") == "/mnt/work"
    with pytest.raises(ValueError, match="not on a mounted"):
        to_local_path("hdfs://nn/work")


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_repo_history_matches_daily_replay_of_changes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = defaultdict(dict)
    for key, path, content in read_rows(data_dir, "source_files"):
        files[key][path] = content

    def count_code_lines(key):
        lines_by_path = plain.get_code_lines_by_repo(
            [(path, path, text) for path, text in files[key].items()]
        )
        return Counter(
            (path, line) for path, lines in lines_by_path.items() for line in lines
        )

    expected = []
    changes = sorted(read_rows(data_dir, "file_changes"), key=itemgetter(1, 5, 0))
    for (key, day), daily_changes in groupby(
        changes, lambda change: (change[1], change[5].date())
    ):
        before = count_code_lines(key)
        for _, _, path, is_deleted, content, _ in daily_changes:
            files[key][path] = content
            if is_deleted:
                del files[key][path]
        rows = [(key, "README", None), *((key, *file) for file in files[key].items())]
        ((_, *metrics),), after = plain.compute_repo_metrics(rows), count_code_lines(
            key
        )
        expected.append(
            (key, day, (after - before).total(), (before - after).total(), *metrics)
        )
    assert_same_rows(reports.repo_history(spark, data_dir), expected)
