"""Queries for per-file counts and individual repository metrics."""

from pyspark.sql import DataFrame, SparkSession

from codecensus.analytics import structure
from codecensus.operators import metrics, totals
from codecensus.queries.lines import (
    ASSIGNMENT_TABLE_SQL,
    CODE_LINES_SQL,
    FUNCTION_TABLE_SQL,
    IMPORT_TABLE_SQL,
    LINE_KINDS_SQL,
    LOOP_TABLE_SQL,
    PYTHON_FILES_SQL,
)
from codecensus.sources.tables import read_corpus
from codecensus.storage.scratch import write_scratch_table

ALL_REPOS_SQL = "SELECT DISTINCT repo_key FROM source_files"

FILE_NESTING_SQL = f"""
SELECT repo_key, path, count(for_col) FILTER (anchor IS NULL OR for_col > anchor) AS score
FROM ({PYTHON_FILES_SQL}) LEFT JOIN (
    SELECT *, first_value(nullif(for_col, 0) IGNORE NULLS) OVER (
        PARTITION BY repo_key, path ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS anchor
    FROM ({LOOP_TABLE_SQL})) USING (repo_key, path)
GROUP BY ALL
"""


def file_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Python file's loop nesting score."""
    return metrics.file_nesting(read_corpus(spark, data_dir))


FILE_METRICS_SQL = f"""
SELECT repo_key, path,
       count(line) AS physical_lines,
       count(*) FILTER (kind = 'code') AS code_lines,
       count(*) FILTER (kind = 'comment') AS comment_lines,
       count(*) FILTER (kind IN ('fence', 'doc')) AS doc_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       count(DISTINCT line) FILTER (kind = 'code') AS distinct_code_lines,
       count(library) AS imports,
       count(params) AS definitions,
       coalesce(sum(params), 0)::BIGINT AS params,
       coalesce(sum(assignments), 0)::BIGINT AS assignments,
       max(score) AS nesting_score
FROM ({FILE_NESTING_SQL})
LEFT JOIN ({LINE_KINDS_SQL}) USING (repo_key, path)
LEFT JOIN ({IMPORT_TABLE_SQL}) USING (repo_key, path, line_no)
LEFT JOIN ({FUNCTION_TABLE_SQL}) USING (repo_key, path, line_no)
LEFT JOIN ({ASSIGNMENT_TABLE_SQL}) USING (repo_key, path, line_no)
GROUP BY ALL
"""


def file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-file metrics table, for drilling into a repository's record."""
    return write_scratch_table(
        metrics.file_metrics(read_corpus(spark, data_dir)), "file-metrics"
    )


LINES_OF_CODE_SQL = f"""
SELECT repo_key, count(line) AS numberOfLines
FROM ({ALL_REPOS_SQL}) LEFT JOIN ({CODE_LINES_SQL}) USING (repo_key) GROUP BY ALL
"""


def lines_of_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of code in each repository."""
    return metrics.lines_of_code(read_corpus(spark, data_dir))


REPO_LIBRARIES_SQL = f"""
SELECT repo_key, concat('[', string_agg(library, ',' ORDER BY path, line_no), ']') AS libraries
FROM ({ALL_REPOS_SQL}) LEFT JOIN (
    SELECT * FROM ({IMPORT_TABLE_SQL})
    QUALIFY row_number() OVER (PARTITION BY repo_key, library ORDER BY path, line_no) = 1
) USING (repo_key) GROUP BY ALL
"""


def repo_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's distinct libraries in order of first occurrence."""
    return metrics.repo_libraries(read_corpus(spark, data_dir))


NESTING_FACTOR_SQL = f"""
SELECT repo_key, coalesce(avg(score), 0) AS nestingFactor
FROM ({ALL_REPOS_SQL}) LEFT JOIN ({FILE_NESTING_SQL}) USING (repo_key) GROUP BY ALL
"""


def nesting_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's mean loop nesting score per Python file."""
    return metrics.nesting_factor(read_corpus(spark, data_dir))


DUPLICATION_PERCENT_SQL = """
coalesce((count(line) - count(DISTINCT line)) * 100 / nullif(count(line), 0), 'NaN')::FLOAT
"""
CODE_DUPLICATION_SQL = f"""
SELECT repo_key, {DUPLICATION_PERCENT_SQL} AS codeDuplication
FROM ({ALL_REPOS_SQL}) LEFT JOIN ({CODE_LINES_SQL}) USING (repo_key) GROUP BY ALL
"""


def code_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of duplicate code lines in each repository."""
    return metrics.code_duplication(read_corpus(spark, data_dir))


AVERAGE_PARAMETERS_SQL = f"""
SELECT repo_key, coalesce(avg(params), 0) AS averageParameters
FROM ({ALL_REPOS_SQL}) LEFT JOIN ({FUNCTION_TABLE_SQL}) USING (repo_key) GROUP BY ALL
"""


def average_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's mean number of parameters per top-level function."""
    return metrics.average_parameters(read_corpus(spark, data_dir))


AVERAGE_VARIABLES_SQL = f"""
SELECT repo_key, coalesce(avg(assignments), 0) AS averageVariables
FROM ({ALL_REPOS_SQL}) LEFT JOIN ({ASSIGNMENT_TABLE_SQL}) USING (repo_key) GROUP BY ALL
"""


def average_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's mean number of assignment-like expressions per physical line."""
    return metrics.average_variables(read_corpus(spark, data_dir))


REPO_METRICS_SQL = f"""
SELECT * FROM ({LINES_OF_CODE_SQL})
JOIN ({REPO_LIBRARIES_SQL}) USING (repo_key)
JOIN ({NESTING_FACTOR_SQL}) USING (repo_key)
JOIN ({CODE_DUPLICATION_SQL}) USING (repo_key)
JOIN ({AVERAGE_PARAMETERS_SQL}) USING (repo_key)
JOIN ({AVERAGE_VARIABLES_SQL}) USING (repo_key)
"""


def repo_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six metrics for every checkout, whether or not a message references it."""
    return totals.repo_metrics(read_corpus(spark, data_dir))


LOOP_DEPTHS_SQL = rf"""
WITH statements AS (
    SELECT *, length(line) - length(rest) AS indent
    FROM (SELECT *, regexp_replace(line, '^[\x00-\x20]+', '') AS rest FROM ({CODE_LINES_SQL}))
    WHERE NOT starts_with(rest, '#')),
spans AS (
    SELECT l.repo_key, l.path, l.line_no, min(later.line_no) AS end_no
    FROM statements l LEFT JOIN statements later
      ON l.repo_key = later.repo_key AND l.path = later.path
     AND later.line_no > l.line_no AND later.indent <= l.indent
    WHERE regexp_matches(l.rest, '^(for|while|async for) ') GROUP BY ALL),
depths AS (
    SELECT l.repo_key, l.path, l.line_no, count(*)::INT AS depth
    FROM spans l JOIN spans around USING (repo_key, path)
    WHERE around.line_no <= l.line_no AND coalesce(l.line_no < around.end_no, true) GROUP BY ALL)
SELECT repo_key, depth, count(*) AS loops FROM depths GROUP BY ALL
"""


def loop_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's loops by actual nesting depth."""
    return structure.loop_depths(read_corpus(spark, data_dir))


def parsed_repo_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's functions, parameters and loops using the Python AST."""
    return structure.compute_ast_metrics(read_corpus(spark, data_dir))
