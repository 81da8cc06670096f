"""Helpers for building test data and comparing results."""

import io
import math
import subprocess
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from codecensus import schemas
from codecensus.storage.filesystem import FileSystem

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

EMPTY_RECORD = (0, "[]", 0.0, math.nan, 0.0, 0.0)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def timestamp_at_minute(minute):
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(minutes=minute)


def create_arrow_table(rows, schema):
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(fields)))


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_tables(data_dir, **tables):
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def read_rows(data_dir, table):
    rows = pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    return [tuple(row.values()) for row in rows]


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def create_source_files_df(spark, rows):
    return create_df(spark, rows, schemas.SOURCE_FILES)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in schemas.TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual, expected):
    """Assert rows match in any order, with floats compared to six digits and NaN equal to NaN."""
    if hasattr(actual, "collect"):
        actual = actual.collect()
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    return [
        f"{value:.3f}" if isinstance(value, float) else repr(value) for value in row
    ]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=2e-6, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def write_tree(root, files):
    """Write the files in ``{path: text or bytes}`` under ``root``."""
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return root


def git(root, *args):
    # Use a dummy committer identity for the tests.
    identity = ["-c", "user.name=Test", "-c", "user.email=test@example.com"]
    result = subprocess.run(
        ["git", *identity, *args], cwd=root, check=True, capture_output=True
    )
    return result.stdout.decode().strip()


def commit_tree(root, branch="master"):
    """Initialize ``root`` as a Git repository with one commit and return its URL."""
    git(root, "init", f"--initial-branch={branch}")
    git(root, "add", "--all", "--force")
    git(root, "commit", "--allow-empty", "--message=Start")
    return root.as_uri()


def inject_failure_before_publish(monkeypatch, dir_name, batch_suffix=""):
    """Raise ``Stopped`` once, just before a matching batch is renamed into ``dir_name``."""
    original_rename = FileSystem.rename

    def rename_or_fail(fs, source, target):
        if Path(target).parent.name != dir_name or not target.endswith(batch_suffix):
            return original_rename(fs, source, target)
        monkeypatch.setattr(FileSystem, "rename", original_rename)
        raise Stopped(target)

    monkeypatch.setattr(FileSystem, "rename", rename_or_fail)


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
