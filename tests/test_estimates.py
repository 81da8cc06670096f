"""Tests that estimates stay within their error bounds, using exact pure-Python counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from codecensus.analytics import sketches
from codecensus.queries import duplication, libraries, summaries
from codecensus.sources.tables import read_corpus
from tests import plain
from tests.support import read_rows


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(count_pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in count_pairs]
    assert all(error <= max(5, 0.15 * exact) for error, exact in errors)
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        errors
    )


def assert_reach_is_close(rows, data_dir):
    import_sites = {}
    for key, files in plain.group_python_files_by_repo(
        read_rows(data_dir, "source_files")
    ).items():
        for path, content in files.items():
            for library in plain.libraries(content):
                import_sites.setdefault(library, []).append((key, path))

    assert {row.library: row.import_lines for row in rows} == {
        library: len(sites) for library, sites in import_sites.items()
    }
    assert all(
        1 <= n <= row.import_lines for row in rows for n in (row.repos, row.files)
    )
    assert_counts_are_close(
        (row.files, len(set(import_sites[row.library]))) for row in rows
    )
    assert_counts_are_close(
        (row.repos, len(dict(import_sites[row.library]))) for row in rows
    )


def test_duplication(spark, data_dir):
    lines_by_repo = plain.get_code_lines_by_repo(read_rows(data_dir, "source_files"))
    groups = {("repo", key): lines for key, lines in lines_by_repo.items() if lines}
    groups["all", ""] = [line for lines in lines_by_repo.values() for line in lines]

    rows = {
        row[:2]: row
        for row in duplication.approx_code_duplication(spark, data_dir).collect()
    }

    assert {key: row.numberOfLines for key, row in rows.items()} == {
        key: len(lines) for key, lines in groups.items()
    }
    assert_counts_are_close(
        (rows[key].distinct_lines, len(set(groups[key]))) for key in groups
    )
    assert_counts_are_close(
        [(rows["all", ""].distinct_lines, len(set(groups["all", ""])))]
    )
    for _, _, line_count, distinct_count, duplicate_pct in rows.values():
        assert 1 <= distinct_count <= line_count
        assert duplicate_pct == pytest.approx(
            (line_count - distinct_count) * 100 / line_count
        )


def test_common_lines(spark, data_dir):
    lines_by_repo = plain.get_code_lines_by_repo(read_rows(data_dir, "source_files"))
    counts = Counter(line for lines in lines_by_repo.values() for line in lines)
    total = counts.total()

    estimates = dict(duplication.approx_common_lines(spark, data_dir).collect())

    assert {line for line, count in counts.items() if count > total / 1000} <= set(
        estimates
    )
    for line, estimate in estimates.items():
        assert counts[line] >= total / 2000
        assert abs(estimate - counts[line]) <= total / 2000


def test_library_reach(spark, data_dir):
    assert_reach_is_close(
        libraries.approx_library_reach(spark, data_dir).collect(), data_dir
    )


def test_library_summaries_merge_when_repositories_span_portions(spark, sample_dir):
    files_df = read_corpus(spark, sample_dir)
    in_first_portion = F.hash("path") > 0
    first_df = sketches.library_summaries(files_df.filter(in_first_portion))
    second_df = sketches.library_summaries(files_df.filter(~in_first_portion))
    assert_reach_is_close(
        sketches.estimate_library_usage(first_df.union(second_df)).collect(), sample_dir
    )


def test_quantiles(spark, data_dir):
    repos = plain.group_python_files_by_repo(read_rows(data_dir, "source_files"))
    contents = [content for files in repos.values() for content in files.values()]
    values_by_metric = {
        "file_code_lines": [len(plain.code_lines(content)) for content in contents],
        "line_length": [
            len(line) for content in contents for line in plain.code_lines(content)
        ],
        "params": [
            count for content in contents for count in plain.parameter_counts(content)
        ],
    }
    expected = [
        (
            name,
            percentile,
            len(values),
            sorted(values)[(percentile * len(values) - 1) // 100],
        )
        for name, values in values_by_metric.items()
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert (
        sorted(summaries.approx_corpus_quantiles(spark, data_dir).collect()) == expected
    )
