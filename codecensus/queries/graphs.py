"""Graph queries over module imports and dependencies between repositories."""

from pyspark.sql import DataFrame, SparkSession

from codecensus.analytics import dependencies, modules
from codecensus.queries.libraries import EXTERNAL_LIBRARIES_SQL
from codecensus.queries.lines import CODE_LINES_SQL, IMPORT_TABLE_SQL, PYTHON_FILES_SQL
from codecensus.sources.tables import read_corpus, read_stdlib, read_table

MODULE_IMPORT_EDGES_SQL = f"""
WITH named AS (
    SELECT repo_key, path, line_no, regexp_extract(library, '^[A-Za-z0-9_.]*') AS name,
           replace(ltrim(name, '.'), '.', '/') AS rest, length(name) - length(rest) AS dots,
           string_split(path, '/') AS segments
    FROM ({IMPORT_TABLE_SQL})),
wanted AS (
    SELECT *, if(dots = 0, [], segments[:len(segments) - dots]) || if(rest = '', [], [rest]) AS stem
    FROM named WHERE name <> '' AND dots <= len(segments))
SELECT w.repo_key, w.path, coalesce(pkg.path, mod.path) AS target_path, min(line_no) AS line_no
FROM wanted w
LEFT JOIN source_files pkg
    ON pkg.repo_key = w.repo_key AND pkg.path = array_to_string(stem || ['__init__.py'], '/')
LEFT JOIN source_files mod
    ON mod.repo_key = w.repo_key
   AND mod.path = if(rest = '', NULL, array_to_string(stem, '/') || '.py')
WHERE target_path <> w.path GROUP BY ALL
"""


def module_import_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build import graph edges by resolving imports to files in the same repository."""
    return modules.module_import_edges(read_corpus(spark, data_dir))


IMPORT_CYCLES_SQL = f"""
WITH RECURSIVE edges AS ({MODULE_IMPORT_EDGES_SQL}),
reach AS (
    SELECT repo_key, path, target_path FROM edges
    UNION
    SELECT r.repo_key, r.path, e.target_path
    FROM reach r JOIN edges e ON e.repo_key = r.repo_key AND e.path = r.target_path)
SELECT repo_key, path, min(target_path) AS group_path, count(*) AS group_size
FROM (FROM reach INTERSECT SELECT repo_key, target_path, path FROM reach) GROUP BY ALL
"""


def import_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of modules with circular imports (strongly connected components)."""
    return modules.find_import_cycles(read_corpus(spark, data_dir))


ENTRY_POINT_REACH_SQL = f"""
WITH RECURSIVE edges AS ({MODULE_IMPORT_EDGES_SQL}),
sized AS (
    SELECT repo_key, path, count(line) AS code_lines,
           bool_or(starts_with(line, 'if __name__')) AS has_guard
    FROM ({PYTHON_FILES_SQL}) LEFT JOIN ({CODE_LINES_SQL}) USING (repo_key, path) GROUP BY ALL),
reach(repo_key, path, hops) USING KEY (repo_key, path) AS (
    SELECT repo_key, path, 0 FROM sized
    WHERE has_guard OR string_split(path, '/')[-1] = '__main__.py'
    UNION ALL
    SELECT DISTINCT e.repo_key, e.target_path, r.hops + 1
    FROM reach r JOIN edges e USING (repo_key, path)
    ANTI JOIN recurring.reach seen ON seen.repo_key = e.repo_key AND seen.path = e.target_path)
SELECT repo_key, path, hops, code_lines FROM sized LEFT JOIN reach USING (repo_key, path)
"""


def entry_point_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Python file's import distance from the nearest entry point."""
    return modules.compute_entry_point_reachability(read_corpus(spark, data_dir))


CHANGE_IMPACT_SQL = f"""
WITH RECURSIVE edges AS ({MODULE_IMPORT_EDGES_SQL}),
impact(repo_key, path, hops, changed_path) USING KEY (repo_key, path) AS (
    SELECT repo_key, path, 0, path
    FROM ({PYTHON_FILES_SQL}) SEMI JOIN file_changes USING (repo_key, path)
    UNION ALL
    SELECT e.repo_key, e.path, min(i.hops) + 1, min(i.changed_path)
    FROM impact i JOIN edges e ON e.repo_key = i.repo_key AND e.target_path = i.path
    ANTI JOIN recurring.impact seen ON seen.repo_key = e.repo_key AND seen.path = e.path
    GROUP BY ALL)
SELECT * FROM impact
"""


def change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the modules that file changes can affect through direct or transitive imports."""
    changes = read_table(spark, data_dir, "file_changes")
    return modules.compute_change_impact(read_corpus(spark, data_dir), changes)


REPO_DEPENDENCY_EDGES_SQL = f"""
SELECT repo_key, provider_key, count(*) AS packages
FROM ({EXTERNAL_LIBRARIES_SQL})
JOIN (SELECT path, min(repo_key) AS provider_key FROM source_files GROUP BY 1 HAVING count(*) = 1)
    ON path = package || '/__init__.py'
GROUP BY ALL
"""


def repo_dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dependency edges between repositories in the corpus from their package imports."""
    files = read_corpus(spark, data_dir)
    stdlib = read_stdlib(spark, data_dir)
    return dependencies.repo_dependency_edges(files, stdlib)


TRANSITIVE_DEPENDENCIES_SQL = f"""
WITH RECURSIVE edges AS ({REPO_DEPENDENCY_EDGES_SQL}),
chains(repo_key, provider_key, hops) USING KEY (repo_key, provider_key) AS (
    SELECT repo_key, provider_key, 1 FROM edges
    UNION ALL
    SELECT DISTINCT c.repo_key, e.provider_key, c.hops + 1
    FROM chains c JOIN edges e ON e.repo_key = c.provider_key
    ANTI JOIN recurring.chains seen
        ON seen.repo_key = c.repo_key AND seen.provider_key = e.provider_key)
SELECT * FROM chains WHERE repo_key <> provider_key
"""


def transitive_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each repository's direct and transitive dependencies within the corpus."""
    files = read_corpus(spark, data_dir)
    stdlib = read_stdlib(spark, data_dir)
    return dependencies.find_transitive_dependencies(files, stdlib)


def repo_dependency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's PageRank in the dependency graph."""
    files = read_corpus(spark, data_dir)
    stdlib = read_stdlib(spark, data_dir)
    return dependencies.compute_repo_page_rank(files, stdlib)
