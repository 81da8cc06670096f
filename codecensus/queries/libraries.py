"""Third-party package queries: usage, co-occurrence and changes over time."""

from pyspark.sql import DataFrame, SparkSession

from codecensus.analytics import libraries, sketches, stacks
from codecensus.operators import packages
from codecensus.queries.lines import IMPORT_TABLE_SQL, PYTHON_FILES_SQL
from codecensus.queries.reports import SOURCE_FILES_MERGE_SQL
from codecensus.sources.tables import read_corpus, read_stdlib, read_table
from codecensus.storage.folders import BatchFolder
from codecensus.storage.scratch import scratch_path

PACKAGE_FILES_SQL = f"""
SELECT DISTINCT repo_key, path, package
FROM (SELECT *, regexp_extract(library, '^[A-Za-z0-9_]*') AS package FROM ({IMPORT_TABLE_SQL}))
ANTI JOIN (
    SELECT repo_key, if(contains(path, '/'), split_part(path, '/', 1), left(path, -3)) AS package
    FROM ({PYTHON_FILES_SQL})) USING (repo_key, package)
WHERE NOT regexp_full_match(package, '|[0-9].*|import|from')
  AND package NOT IN (SELECT module_name FROM stdlib_modules)
"""
EXTERNAL_LIBRARIES_SQL = f"SELECT DISTINCT repo_key, package FROM ({PACKAGE_FILES_SQL})"


def external_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's imported packages, excluding stdlib and first-party modules."""
    return packages.external_libraries(
        read_corpus(spark, data_dir), read_stdlib(spark, data_dir)
    )


LIBRARY_POPULARITY_SQL = f"""
SELECT *, repos / (SELECT count(DISTINCT repo_key) FROM source_files) AS repo_share,
       rank() OVER (ORDER BY repos DESC) AS place
FROM (
    SELECT package, count(DISTINCT repo_key) AS repos, count(*) AS files
    FROM ({PACKAGE_FILES_SQL}) GROUP BY ALL)
"""


def library_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank packages by the number of repositories that import them."""
    return libraries.library_popularity(
        read_corpus(spark, data_dir), read_stdlib(spark, data_dir)
    )


LIBRARY_COOCCURRENCE_SQL = f"""
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY package) AS repos FROM ({EXTERNAL_LIBRARIES_SQL}))
SELECT *, repos_both * (SELECT count(DISTINCT repo_key) FROM uses) / (repos_a * repos_b) AS lift
FROM (
    SELECT a.package AS package_a, b.package AS package_b, count(*) AS repos_both,
           a.repos AS repos_a, b.repos AS repos_b
    FROM uses a JOIN uses b USING (repo_key) WHERE a.package < b.package GROUP BY ALL)
WHERE repos_both >= 3
"""


def library_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of packages."""
    return stacks.compute_library_cooccurrence(external_libraries(spark, data_dir))


FREQUENT_LIBRARY_SETS_SQL = f"""
WITH RECURSIVE uses AS ({EXTERNAL_LIBRARIES_SQL}),
total AS (SELECT count(DISTINCT repo_key) AS n FROM uses),
holders AS (
    SELECT DISTINCT repo_key, []::VARCHAR[] AS names, 0::BIGINT AS repos FROM uses
    UNION ALL
    SELECT repo_key, list_append(names, package),
           count(*) OVER (PARTITION BY names, package) AS hits
    FROM holders JOIN uses USING (repo_key)
    WHERE len(names) < 4 AND package > coalesce(names[-1], '')
    QUALIFY hits >= 3 AND hits * 200 >= (SELECT n FROM total))
SELECT DISTINCT array_to_string(names, ',') AS packages, len(names)::INT AS set_size, repos,
       repos / (SELECT n FROM total) AS support
FROM holders WHERE len(names) >= 2
"""


def frequent_library_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four packages (common technology stacks)."""
    return stacks.find_frequent_library_sets(external_libraries(spark, data_dir))


REQUIREMENTS_AUDIT_SQL = rf"""
WITH requirements AS (SELECT * FROM source_files WHERE path = 'requirements.txt'),
declared AS (
    SELECT DISTINCT repo_key, replace(lower(name), '-', '_') AS package, true AS is_declared
    FROM (
        SELECT repo_key,
               unnest(regexp_extract_all(content, '(?:^|[\r\n])([A-Za-z][\w-]*)', 1)) AS name
        FROM requirements)),
imported AS (
    SELECT DISTINCT repo_key, lower(package) AS package, true AS is_imported
    FROM ({EXTERNAL_LIBRARIES_SQL}) WHERE repo_key IN (SELECT repo_key FROM requirements))
SELECT repo_key, package,
       CASE WHEN is_declared AND is_imported THEN 'ok'
            WHEN is_declared THEN 'unused' ELSE 'undeclared' END AS status
FROM declared FULL JOIN imported USING (repo_key, package)
"""


def requirements_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imported packages with those declared in requirements.txt."""
    return libraries.requirements_audit(
        read_corpus(spark, data_dir), read_stdlib(spark, data_dir)
    )


LIBRARY_CHANGES_SQL = f"""
WITH merged_files AS ({SOURCE_FILES_MERGE_SQL}),
earlier AS ({EXTERNAL_LIBRARIES_SQL}),
later AS (WITH source_files AS (FROM merged_files) {EXTERNAL_LIBRARIES_SQL})
SELECT *, 'added' AS direction FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""


def library_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the packages added or removed by each repository's file changes."""
    files = read_corpus(spark, data_dir)
    changes = read_table(spark, data_dir, "file_changes")
    return libraries.library_changes(files, changes, read_stdlib(spark, data_dir))


def approx_library_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of repositories and files using each library from stored sketches."""
    summaries = BatchFolder(spark, scratch_path(spark, "library-summaries"))
    summaries.append(sketches.library_summaries(read_corpus(spark, data_dir)))
    return sketches.estimate_library_usage(
        summaries.read(sketches.LIBRARY_SUMMARY_SCHEMA)
    )
