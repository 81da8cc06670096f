"""Repeated code, from single lines to whole repositories."""

from pyspark.sql import DataFrame, SparkSession

from codecensus.analytics import clones, copies, duplication, similarity, sketches
from codecensus.queries.lines import CODE_LINES_SQL
from codecensus.queries.metrics import ALL_REPOS_SQL
from codecensus.sources.tables import read_corpus

MOST_REPEATED_LINES_SQL = f"""
SELECT repo_key,
       row_number() OVER (PARTITION BY repo_key ORDER BY count(*) DESC, line)::INT AS place,
       line, count(*) AS occurrences, count(DISTINCT path) AS files
FROM ({CODE_LINES_SQL}) GROUP BY repo_key, line HAVING count(*) > 1 QUALIFY place <= 5
"""


def most_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five lines that add most to each repository's duplication."""
    return duplication.most_repeated_lines(read_corpus(spark, data_dir))


DUPLICATE_BLOCKS_SQL = f"""
SELECT repo_key, min(path) AS path, first(line_no ORDER BY path, line_no) AS line_no,
       count(*) AS occurrences, count(DISTINCT path) AS files
FROM (
    SELECT *, list(line) OVER (
        PARTITION BY repo_key, path ORDER BY line_no
        ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS block
    FROM ({CODE_LINES_SQL}))
WHERE len(block) = 4 GROUP BY repo_key, block HAVING count(*) > 1
"""


def duplicate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of four code lines that occur more than once within a repository."""
    return duplication.duplicate_blocks(read_corpus(spark, data_dir))


CROSS_REPO_DUPLICATION_SQL = f"""
SELECT repo_key, count(line) AS numberOfLines, count(*) FILTER (repos > 1) AS shared_lines,
       shared_lines * 100 / nullif(numberOfLines, 0) AS shared_percent
FROM ({ALL_REPOS_SQL}) LEFT JOIN (
    SELECT *, count(DISTINCT repo_key) OVER (PARTITION BY line) AS repos FROM ({CODE_LINES_SQL})
) USING (repo_key) GROUP BY repo_key
"""


def cross_repo_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each repository's code also occurs in other repositories."""
    return duplication.cross_repo_duplication(read_corpus(spark, data_dir))


COPIED_FILES_SQL = f"""
SELECT repo_key, path, len(code) AS code_lines, count(*) OVER copies AS group_files,
       count(DISTINCT repo_key) OVER copies AS group_repos,
       first(repo_key) OVER (copies ORDER BY repo_key, path) AS first_repo_key,
       first(path) OVER (copies ORDER BY repo_key, path) AS first_path
FROM (
    SELECT repo_key, path, list(line ORDER BY line_no) AS code FROM ({CODE_LINES_SQL}) GROUP BY ALL)
WHERE len(code) >= 10 WINDOW copies AS (PARTITION BY code) QUALIFY group_repos > 1
"""


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendored and forked files, whose code is also a whole file of another repository."""
    return copies.copied_files(read_corpus(spark, data_dir))


COPY_FAMILIES_SQL = f"""
WITH RECURSIVE copied AS ({COPIED_FILES_SQL}),
links AS (
    SELECT repo_key AS a, first_repo_key AS b FROM copied
    UNION SELECT first_repo_key, repo_key FROM copied),
related AS (
    SELECT repo_key, repo_key AS other FROM ({ALL_REPOS_SQL})
    UNION SELECT repo_key, b FROM related JOIN links ON other = a)
SELECT repo_key, min(other) AS family_key, count(*) AS family_size FROM related GROUP BY ALL
"""


def copy_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """The families of repositories that copied files connect."""
    return copies.cluster_repos_by_copied_files(read_corpus(spark, data_dir))


def similar_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of repositories with nearly the same code lines."""
    return similarity.find_similar_repos(read_corpus(spark, data_dir))


def renamed_code_clones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Functions that were pasted and then renamed, reformatted or lightly edited."""
    return clones.find_renamed_clones(read_corpus(spark, data_dir))


def approx_code_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated duplication of each repository and of the whole corpus."""
    return sketches.approx_code_duplication(read_corpus(spark, data_dir))


def approx_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boilerplate lines that each make up over a thousandth of all code."""
    return sketches.approx_common_lines(read_corpus(spark, data_dir))
