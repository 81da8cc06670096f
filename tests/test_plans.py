"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from codecensus.analytics import duplication, rollups, sketches, structure
from codecensus.operators import lines, metrics, totals
from codecensus.queries import intake
from codecensus.scaling.selection import build_repo_filter
from codecensus.sources.tables import read_table
from tests.support import create_df, get_physical_plan

# operator -> expected number of shuffles
EXPECTED_SHUFFLE_COUNTS = {
    lines.source_lines: 0,
    lines.docstring_blocks: 0,
    lines.code_lines: 0,
    lines.import_table: 0,
    lines.function_table: 0,
    lines.assignment_table: 0,
    lines.loop_table: 0,
    metrics.file_nesting: 0,
    metrics.file_metrics: 0,
    metrics.lines_of_code: 1,
    metrics.nesting_factor: 1,
    metrics.average_parameters: 1,
    metrics.average_variables: 1,
    metrics.code_duplication: 2,
    metrics.repo_libraries: 2,
    totals.repo_metrics: 4,
    structure.loop_depths: 1,
    rollups.directory_rollup: 3,
    duplication.most_repeated_lines: 2,
    duplication.duplicate_blocks: 1,
    duplication.cross_repo_duplication: 2,
    sketches.approx_code_duplication: 2,
    sketches.approx_common_lines: 2,
    sketches.library_summaries: 1,
}


@pytest.fixture(scope="module")
def files(spark, odd_dir):
    return read_table(spark, odd_dir, "source_files")


@pytest.mark.parametrize(
    "operator", EXPECTED_SHUFFLE_COUNTS, ids=lambda operator: operator.__name__
)
def test_content_is_scanned_and_split_once_without_python_udfs(files, operator):
    plan = get_physical_plan(operator(files))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"split\(CASE WHEN Contains\(content", plan)) == 1
    assert plan.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[operator]
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_single_metric_plan_omits_other_metrics(files):
    plan = get_physical_plan(metrics.average_parameters(files))
    assert "zip_with" not in plan
    assert "regexp_extract_all" not in plan


def test_most_repeated_lines_applies_group_limit_before_shuffle(files):
    plan = get_physical_plan(duplication.most_repeated_lines(files))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_small_repo_filter_is_pushed_down_to_scan(spark, files):
    filtered_df = build_repo_filter(
        create_df(spark, [("a",), ("b",)], "repo_key STRING")
    )(files)
    assert "PushedFilters: [In(repo_key" in get_physical_plan(filtered_df)


def test_deduplication_uses_partial_aggregation_and_column_pruning(spark, odd_dir):
    plan = get_physical_plan(intake.repo_dedup(spark, odd_dir))
    assert "partial_min" in plan
    assert "sent_at" not in plan
