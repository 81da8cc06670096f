"""Tests for the built-in queries against hand-computed results on a small corpus."""

import json
import math
import statistics
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from codecensus.queries.catalog import all_queries
from codecensus.schemas import RECORD_FIELDS
from tests.support import (
    EMPTY_RECORD,
    assert_same_rows,
    timestamp_at_minute,
    write_tables,
)

# MAIN_CODE has 11 code lines, 7 of them distinct, because this 4-line block appears twice.
DUPLICATED_BLOCK = "for a in b:\n    for c in a:\n        n = c\n    show(a)\n"
MAIN_CODE = f"import os\nimport flask\nimport lib.tools\n# start\n{DUPLICATED_BLOCK}\n{DUPLICATED_BLOCK}"
TOOLS_CODE = "import flask\nimport Yaml\nfrom . import x\ndef f(a, b, c):\n    n = c\n"
SOURCE_FILES = [
    ("app", "main.py", MAIN_CODE),
    ("app", "requirements.txt", "Flask>=2\n# lib\nunused-one\n"),
    ("kit", "lib/__init__.py", ""),
    ("kit", "lib/tools.py", TOOLS_CODE),
    (
        "kit",
        "lib/demo/run.py",
        MAIN_CODE.replace("# start\n", "").replace("\n", "\r\n"),
    ),
    ("tiny", "t.py", "x = 1\n"),
    ("docs", "README", "import nothing\n"),
]
URLS = "h://a/ann/app h://a/ann/kit/ h://a/bob/tiny h://b/bob/app h://b/bob/app/ gone".split()
FILE_CHANGES = [
    (
        1,
        "tiny",
        "t.py",
        False,
        "import numpy\nx = 1\nx = 1\n",
        timestamp_at_minute(1500),
    ),
    (2, "tiny", "t.py", False, "import stale\n", timestamp_at_minute(10)),
    (3, "kit", "lib/tools.py", True, None, timestamp_at_minute(20)),
    (4, "new", "notes", False, None, timestamp_at_minute(30)),
]


def make_result_line(url):
    return json.dumps(dict(zip(RECORD_FIELDS, (url, 1, "[]", 0, 0, 0, 0)))) + ","


EXPECTED_METRICS = {
    "app": (11, "[os,flask,lib.tools]", 2.0, 400 / 11, 0.0, 2 / 13),
    "kit": (16, "[os,flask,lib.tools,Yaml,.]", 2 / 3, 500 / 16, 3.0, 3 / 17),
    "tiny": (1, "[]", 0.0, 0.0, 0.0, 1.0),
    "docs": EMPTY_RECORD,
}
EXPECTED_METRICS_AFTER_CHANGES = {
    "kit": (11, "[os,flask,lib.tools]", 1.0, 400 / 11, 0.0, 2 / 12),
    "tiny": (3, "[numpy]", 0.0, 100 / 3, 0.0, 2 / 3),
    "new": EMPTY_RECORD,
}
METRIC_QUERIES = (
    "lines_of_code",
    "repo_libraries",
    "nesting_factor",
    "code_duplication",
    "average_parameters",
    "average_variables",
)
# {metric: {repo_key: (value, percentile)}}, excluding repositories with no code.
EXPECTED_PERCENTILE_RANKS = {
    "numberOfLines": {"app": (11, 50), "kit": (16, 100), "tiny": (1, 0)},
    "nestingFactor": {"app": (2, 100), "kit": (2 / 3, 50), "tiny": (0, 0)},
    "codeDuplication": {"app": (400 / 11, 100), "kit": (500 / 16, 50), "tiny": (0, 0)},
    "averageParameters": {"app": (0, 0), "kit": (3, 100), "tiny": (0, 0)},
    "averageVariables": {"app": (2 / 13, 0), "kit": (3 / 17, 50), "tiny": (1, 100)},
}


def summarize_metric(metric):
    values = sorted(
        float(value) for value, _ in EXPECTED_PERCENTILE_RANKS[metric].values()
    )
    return (metric, 3, statistics.mean(values), statistics.pstdev(values), *values)


EXPECTED_ROWS = {
    **{
        name: [(key, metrics[i]) for key, metrics in EXPECTED_METRICS.items()]
        for i, name in enumerate(METRIC_QUERIES)
    },
    "external_libraries": [
        ("app", "flask"),
        ("app", "lib"),
        ("kit", "flask"),
        ("kit", "Yaml"),
    ],
    "key_collisions": [("app", "h://b/bob/app", "h://a/ann/app", 2, 3)],
    "file_metrics": [
        ("app", "main.py", 13, 11, 1, 0, 1, 7, 3, 0, 0, 2, 2),
        ("kit", "lib/__init__.py", *[0] * 11),
        ("kit", "lib/tools.py", 5, 5, 0, 0, 0, 5, 3, 1, 3, 1, 0),
        ("kit", "lib/demo/run.py", 12, 11, 0, 0, 1, 7, 3, 0, 0, 2, 2),
        ("tiny", "t.py", 1, 1, 0, 0, 0, 1, 0, 0, 0, 1, 0),
    ],
    "loop_depths": [(key, depth, 2) for key in ("app", "kit") for depth in (1, 2)],
    "corpus_metric_summary": [
        summarize_metric(metric) for metric in EXPECTED_PERCENTILE_RANKS
    ],
    "metric_percentile_ranks": [
        (key, metric, float(value), float(percentile))
        for metric, ranks_by_repo in EXPECTED_PERCENTILE_RANKS.items()
        for key, (value, percentile) in ranks_by_repo.items()
    ],
    "owner_rollup": [
        ("owner", "a", "ann", 2, 2, 27, 4 / 3, (400 / 11 + 500 / 16) / 2),
        ("owner", "a", "bob", 1, 1, 1, 0.0, 0.0),
        ("owner", "", "", 1, 0, 0, None, None),
        ("host", "a", "", 3, 3, 28, 8 / 9, (400 / 11 + 500 / 16) / 3),
        ("host", "", "", 1, 0, 0, None, None),
        ("all", "", "", 4, 3, 28, 8 / 9, (400 / 11 + 500 / 16) / 3),
    ],
    "directory_rollup": [
        ("app", "", 1, 11, 2.0, 400 / 11),
        ("kit", "", 3, 16, 2 / 3, 500 / 16),
        ("kit", "lib", 3, 16, 2 / 3, 500 / 16),
        ("kit", "lib/demo", 1, 11, 2.0, 400 / 11),
        ("tiny", "", 1, 1, 0.0, 0.0),
    ],
    "nesting_hotspots": [
        ("app", 1, "main.py", 2, 1.0),
        ("kit", 1, "lib/demo/run.py", 2, 1.0),
    ],
    "library_popularity": [
        ("flask", 2, 3, 0.5, 1),
        ("lib", 1, 1, 0.25, 2),
        ("Yaml", 1, 1, 0.25, 2),
    ],
    "requirements_audit": [
        ("app", "flask", "ok"),
        ("app", "lib", "undeclared"),
        ("app", "unused_one", "unused"),
    ],
    "library_changes": [("tiny", "numpy", "added"), ("kit", "Yaml", "removed")],
    "most_repeated_lines": [
        *(
            (key, rank, line, 2, 1)
            for key in ("app", "kit")
            for rank, line in enumerate(sorted(DUPLICATED_BLOCK.splitlines()), 1)
        ),
        ("kit", 5, "import flask", 2, 2),
    ],
    "duplicate_blocks": [
        ("app", "main.py", 5, 2, 1),
        ("kit", "lib/demo/run.py", 4, 2, 1),
    ],
    "cross_repo_duplication": [
        ("app", 11, 11, 100.0),
        ("kit", 16, 12, 75.0),
        ("tiny", 1, 0, 0.0),
        ("docs", 0, 0, None),
    ],
    "copied_files": [
        ("app", "main.py", 11, 2, 2, "app", "main.py"),
        ("kit", "lib/demo/run.py", 11, 2, 2, "app", "main.py"),
    ],
    "module_import_edges": [
        ("kit", "lib/demo/run.py", "lib/tools.py", 3),
        ("kit", "lib/tools.py", "lib/__init__.py", 3),
    ],
    "repo_dependency_edges": [("app", "kit", 1)],
    "results_reconciliation": [
        ("app", True, 2, 2, "duplicated"),
        ("kit", True, 1, 0, "lost"),
        ("tiny", True, 0, 0, "pending"),
        ("gone", True, 0, 0, "pending"),
        ("old", False, 0, 1, "done"),
    ],
    "source_files_merge": [
        *(
            (*file, None)
            for file in SOURCE_FILES
            if file[1] not in ("t.py", "lib/tools.py")
        ),
        ("tiny", "t.py", "import numpy\nx = 1\nx = 1\n", 1),
        ("new", "notes", None, 4),
    ],
    "report_refresh": [
        (key, *metrics, key in EXPECTED_METRICS_AFTER_CHANGES)
        for key, metrics in (EXPECTED_METRICS | EXPECTED_METRICS_AFTER_CHANGES).items()
    ],
    "repo_history": [
        ("tiny", date(2025, 3, 3), 1, 1, 1, "[stale]", 0.0, 0.0, 0.0, 0.0),
        ("tiny", date(2025, 3, 4), 3, 1, *EXPECTED_METRICS_AFTER_CHANGES["tiny"]),
        ("kit", date(2025, 3, 3), 0, 5, *EXPECTED_METRICS_AFTER_CHANGES["kit"]),
        ("new", date(2025, 3, 3), 0, 0, 0, "[]", 0.0, math.nan, 0.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Submit the queries to a thread pool and yield their futures, keyed by query name."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        source_files=SOURCE_FILES,
        repo_messages=[(i, url, timestamp_at_minute(i)) for i, url in enumerate(URLS)]
        * 2,
        file_changes=FILE_CHANGES * 2,
        stdlib_modules=[("os",)],
        processed_repos=[("app", 1), ("app", 1), ("app", 2), ("kit", 2)],
        earlier_results=[
            (1, 1, make_result_line("x/app")),
            (2, 1, make_result_line("y/app")),
            (2, 2, make_result_line("old")),
            (2, 3, make_result_line("kit")[:40]),
        ],
    )

    def run_query(query):
        return query.run(spark, data_dir).collect()

    queries = all_queries()
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, queries[name]) for name in EXPECTED_ROWS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED_ROWS[name])
