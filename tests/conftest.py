import os
import shutil
from collections import Counter
from pathlib import Path

import pytest

from codecensus.session import build_session
from tests import odd_tables
from tests.support import write_tables, write_tree


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "codecensus tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """A sample data directory with about 200 repositories."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A small data directory of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A data directory with empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def git_calls(spark, tmp_path, monkeypatch):
    """A function that counts the git subcommands run by clones on the driver and executors."""
    log_path = tmp_path / "calls"
    wrapper = f'#!/bin/sh\necho "$*" >> {log_path}\nexec {shutil.which("git")} "$@"\n'
    (write_tree(tmp_path / "bin", {"git": wrapper}) / "git").chmod(0o755)
    monkeypatch.setenv("PATH", str(tmp_path / "bin"), os.pathsep)
    monkeypatch.setitem(spark.sparkContext.environment, "PATH", os.environ["PATH"])
    subcommands = ("fetch", "ls-tree", "cat-file")
    return lambda: Counter(
        arg for arg in log_path.read_text().split() if arg in subcommands
    )
