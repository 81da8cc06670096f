"""Queries that summarize the metrics across the corpus and by owner, folder and file."""

from pyspark.sql import DataFrame, SparkSession

from codecensus.analytics import distribution, rollups
from codecensus.queries.intake import repo_dedup
from codecensus.queries.lines import CODE_LINES_SQL
from codecensus.queries.metrics import (
    DUPLICATION_PERCENT_SQL,
    FILE_METRICS_SQL,
    FILE_NESTING_SQL,
)
from codecensus.queries.reports import REPO_REPORT_SQL
from codecensus.sources.tables import read_corpus

METRIC_VALUES_SQL = f"""
SELECT *, if(metric = 'codeDuplication', fraction::FLOAT, fraction)::DOUBLE AS metric_value
FROM (
    SELECT repo_key, sum(code_lines)::DOUBLE AS numberOfLines,
           sum(nesting_score) / count(*) AS nestingFactor,
           (sum(code_lines) - max(texts)) * 100 / sum(code_lines) AS codeDuplication,
           sum(params) / greatest(sum(definitions), 1) AS averageParameters,
           sum(assignments) / sum(physical_lines) AS averageVariables
    FROM ({FILE_METRICS_SQL})
    JOIN (SELECT repo_key, count(DISTINCT line) AS texts FROM ({CODE_LINES_SQL}) GROUP BY ALL)
        USING (repo_key)
    GROUP BY ALL)
UNPIVOT (fraction FOR metric IN (COLUMNS(* EXCLUDE (repo_key))))
"""
CORPUS_METRIC_SUMMARY_SQL = f"""
SELECT metric, count(metric_value) AS repos, avg(metric_value) AS mean_value,
       stddev_pop(metric_value) AS stddev_value, min(metric_value) AS min_value,
       median(metric_value) AS median_value, max(metric_value) AS max_value
FROM (SELECT unnest({list(distribution.NUMERIC_METRICS)}) AS metric)
LEFT JOIN ({METRIC_VALUES_SQL}) USING (metric) GROUP BY ALL
"""


def corpus_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, median, min and max of each numeric metric."""
    return distribution.corpus_metric_summary(read_corpus(spark, data_dir))


METRIC_PERCENTILE_RANKS_SQL = f"""
SELECT repo_key, metric, metric_value,
       100 * percent_rank() OVER (PARTITION BY metric ORDER BY fraction) AS percentile
FROM ({METRIC_VALUES_SQL})
"""


def metric_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's percentile rank in the corpus for each numeric metric."""
    return distribution.metric_percentile_ranks(read_corpus(spark, data_dir))


def approx_corpus_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of file size, line length and parameter count for tuning thresholds."""
    return distribution.compute_corpus_quantiles(read_corpus(spark, data_dir))


OWNER_ROLLUP_SQL = f"""
WITH addressed AS (
    SELECT *, string_split(regexp_replace(rtrim(repository_url, '/'), '(?s)^.*?://', ''), '/') AS p
    FROM ({REPO_REPORT_SQL})),
owned AS (
    SELECT *, if(len(p) > 2, p[1], '') AS h, if(len(p) > 2, p[2], '') AS o FROM addressed)
SELECT CASE grouping(h, o) WHEN 0 THEN 'owner' WHEN 1 THEN 'host' ELSE 'all' END AS level,
       coalesce(h, '') AS host, coalesce(o, '') AS owner, count(*) AS repos,
       count(*) FILTER (numberOfLines > 0) AS repos_with_code,
       sum(numberOfLines)::BIGINT AS total_lines,
       avg(nestingFactor) FILTER (numberOfLines > 0) AS mean_nesting,
       avg(codeDuplication) FILTER (numberOfLines > 0) AS mean_duplication
FROM owned GROUP BY ROLLUP (h, o) HAVING count(*) > 0
"""


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report by owner, by host and overall."""
    return rollups.owner_rollup(
        repo_dedup(spark, data_dir), read_corpus(spark, data_dir)
    )


DIRECTORY_ROLLUP_SQL = f"""
WITH placed AS (
    SELECT repo_key, path, score, coalesce(array_to_string(segments[:depth], '/'), '') AS folder
    FROM (
        SELECT *, string_split(path, '/') AS segments, unnest(range(len(segments))) AS depth
        FROM ({FILE_NESTING_SQL})))
SELECT repo_key, folder, python_files, numberOfLines, nestingFactor, codeDuplication
FROM (
    SELECT repo_key, folder, count(*) AS python_files, avg(score) AS nestingFactor
    FROM placed GROUP BY ALL)
JOIN (
    SELECT repo_key, folder, count(line) AS numberOfLines,
           {DUPLICATION_PERCENT_SQL} AS codeDuplication
    FROM placed LEFT JOIN ({CODE_LINES_SQL}) USING (repo_key, path) GROUP BY ALL
) USING (repo_key, folder)
"""


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate size, nesting and duplication metrics by folder."""
    return rollups.directory_rollup(read_corpus(spark, data_dir))


NESTING_HOTSPOTS_SQL = f"""
SELECT repo_key,
       row_number() OVER (PARTITION BY repo_key ORDER BY score DESC, path)::INT AS place,
       path, score, score / sum(score) OVER (PARTITION BY repo_key) AS score_share
FROM ({FILE_NESTING_SQL}) WHERE score > 0 QUALIFY place <= 3
"""


def nesting_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three files that contribute most to each repository's nesting factor."""
    return rollups.nesting_hotspots(read_corpus(spark, data_dir))
