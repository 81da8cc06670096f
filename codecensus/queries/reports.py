"""Queries that run the report jobs and maintain their persisted results."""

from pyspark.sql import DataFrame, SparkSession

from codecensus.analytics import history
from codecensus.functions.urls import Identity
from codecensus.operators import report
from codecensus.operators.results import merge_results, reconcile
from codecensus.plans.publish import run_manifest_report
from codecensus.plans.refresh import run_merge_files, run_refresh
from codecensus.plans.report import run_hosted_report, run_report
from codecensus.plans.results import load_results, run_merge_results, run_upsert
from codecensus.plans.resume import run_resume
from codecensus.queries.intake import (
    REPO_DEDUP_SQL,
    REPO_KEYS_SQL,
    SKIP_PROCESSED_SQL,
    URL_KEY_SQL,
    URL_MANIFEST_SCAN_SQL,
    repo_dedup,
)
from codecensus.queries.lines import IMPORT_LINES_SQL
from codecensus.queries.metrics import REPO_METRICS_SQL
from codecensus.sources.result_files import parse_result_lines
from codecensus.sources.tables import read_corpus, read_table, table_path
from codecensus.storage.results import ResultsFolder
from codecensus.storage.scratch import scratch_path, write_scratch_table

METRICS_OR_EMPTY_SQL = """
coalesce(numberOfLines, 0) AS numberOfLines, coalesce(libraries, '[]') AS libraries,
coalesce(nestingFactor, 0) AS nestingFactor, coalesce(codeDuplication, 'NaN') AS codeDuplication,
coalesce(averageParameters, 0) AS averageParameters,
coalesce(averageVariables, 0) AS averageVariables
"""
REPO_REPORT_SQL = f"""
SELECT repository_url, {METRICS_OR_EMPTY_SQL}
FROM ({REPO_DEDUP_SQL}) LEFT JOIN ({REPO_METRICS_SQL}) USING (repo_key)
"""


def repo_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return one record of six metrics per submitted repository."""
    input_paths = _paths(data_dir, "repo_messages", "source_files")
    return run_report(spark, *input_paths, scratch_path(spark, "report")).results.read()


def repo_report_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report keyed by full URL, so repositories that share a name get separate records."""
    input_paths = _paths(data_dir, "topic_records", "git_remotes", "git_entries")
    output = run_hosted_report(
        spark, *input_paths, scratch_path(spark, "report"), Identity.URL
    )
    return output.results.read()


def report_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as comma-terminated JSON lines and return each with its parsed record."""
    folder = ResultsFolder(spark, scratch_path(spark, "results"), trailing_commas=True)
    folder.append(
        report.repo_report(repo_dedup(spark, data_dir), read_corpus(spark, data_dir))
    )
    return folder.read_with_text()


REPO_DIAGNOSTICS_SQL = f"""
SELECT DISTINCT 'bad_url' AS reason, arrival, NULL::VARCHAR AS repo_key, NULL::VARCHAR AS path,
       NULL::INT AS line_no
FROM ({REPO_KEYS_SQL}) sent WHERE coalesce(sent.repo_key, '') = ''
UNION ALL
SELECT 'fetch_failed', arrival, repo_key, NULL, NULL
FROM ({REPO_DEDUP_SQL}) WHERE repo_key NOT IN (SELECT repo_key FROM source_files)
UNION ALL
SELECT 'bad_import', arrival, repo_key, path, line_no
FROM ({REPO_DEDUP_SQL}) JOIN ({IMPORT_LINES_SQL}) USING (repo_key)
WHERE regexp_full_match(line, '[^ ]* *')
"""


def repo_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of invalid URLs, failed clones and malformed import lines."""
    messages = read_table(spark, data_dir, "repo_messages")
    repos = repo_dedup(spark, data_dir)
    files = read_corpus(spark, data_dir)
    return write_scratch_table(
        report.repo_diagnostics(messages, repos, files), "diagnostics"
    )


MANIFEST_TO_REPORT_SQL = f"""
WITH repo_messages AS (
    SELECT row_number() OVER (ORDER BY manifest_id, line_no) AS arrival, repository_url
    FROM ({URL_MANIFEST_SCAN_SQL}) WHERE status = 'ok')
{REPO_REPORT_SQL}
"""


def manifest_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and consumer end to end, from the CSV manifests to the report."""
    inputs = _paths(data_dir, "manifest_lines", "source_files")
    output_path = scratch_path(spark, "report")
    return run_manifest_report(
        spark, *inputs, output_path, lists_format="parquet"
    ).results.read()


RESUME_REPORT_SQL = f"""
SELECT repo_key, repository_url, {METRICS_OR_EMPTY_SQL}
FROM ({SKIP_PROCESSED_SQL}) LEFT JOIN ({REPO_METRICS_SQL}) USING (repo_key)
"""


def resume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the report, skipping processed repositories, and return the new records."""
    input_paths = _paths(data_dir, "repo_messages", "source_files")
    processed_path = table_path(data_dir, "processed_repos")
    return run_resume(
        spark, *input_paths, scratch_path(spark, "report"), processed_path
    )


EARLIER_RESULTS_LOAD_SQL = r"""
WITH parsed AS (
    SELECT instance_id, line_no, TRY_CAST(regexp_replace(line_text, ',\z', '') AS JSON) AS j
    FROM earlier_results),
checked AS (
    SELECT instance_id, line_no, CASE WHEN
        json_type(j, '$.repository_url') = 'VARCHAR' AND json_type(j, '$.libraries') = 'VARCHAR'
        AND json_type(j, '$.numberOfLines') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST((j ->> '$.numberOfLines') AS BIGINT) IS NOT NULL
        AND json_type(j, '$.nestingFactor') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(j, '$.averageParameters') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND json_type(j, '$.averageVariables') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND (json_type(j, '$.codeDuplication') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (j ->> '$.codeDuplication') = 'NaN')
        THEN j END AS j
    FROM parsed)
SELECT instance_id, line_no, j IS NOT NULL AS is_valid,
       j ->> '$.repository_url' AS repository_url,
       (j ->> '$.numberOfLines')::BIGINT AS numberOfLines,
       j ->> '$.libraries' AS libraries,
       (j ->> '$.nestingFactor')::DOUBLE AS nestingFactor,
       (j ->> '$.codeDuplication')::FLOAT AS codeDuplication,
       (j ->> '$.averageParameters')::DOUBLE AS averageParameters,
       (j ->> '$.averageVariables')::DOUBLE AS averageVariables
FROM checked
"""


def earlier_results_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse earlier workers' results into typed records, flagging truncated and invalid lines."""
    results_path = table_path(data_dir, "earlier_results")
    return load_results(
        spark, results_path, scratch_path(spark, "rejected-lines"), "parquet"
    )


MERGE_INSTANCE_RESULTS_SQL = f"""
SELECT * EXCLUDE (is_valid), count(*) OVER (PARTITION BY repo_key) AS copies
FROM (SELECT {URL_KEY_SQL} AS repo_key, * FROM ({EARLIER_RESULTS_LOAD_SQL})) WHERE repo_key <> ''
QUALIFY row_number() OVER (PARTITION BY repo_key ORDER BY instance_id, line_no) = 1
"""


def merge_instance_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge earlier workers' results, deduplicating to one record per repository."""
    results_path = table_path(data_dir, "earlier_results")
    return run_merge_results(
        spark, results_path, scratch_path(spark, "merged"), "parquet"
    ).read()


RESULTS_RECONCILIATION_SQL = f"""
SELECT repo_key, arrival IS NOT NULL AS is_submitted, coalesce(markers, 0) AS instances,
       coalesce(copies, 0) AS records,
       CASE WHEN copies > 1 THEN 'duplicated' WHEN copies = 1 THEN 'done'
            WHEN markers > 0 THEN 'lost' ELSE 'pending' END AS status
FROM ({REPO_DEDUP_SQL})
FULL JOIN (SELECT repo_key, count(DISTINCT instance_id) AS markers FROM processed_repos GROUP BY 1)
    USING (repo_key)
FULL JOIN ({MERGE_INSTANCE_RESULTS_SQL}) USING (repo_key)
"""


def results_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each repository as done, duplicated, lost or pending after a crash."""
    processed = read_table(spark, data_dir, "processed_repos")
    merged = merge_results(
        parse_result_lines(read_table(spark, data_dir, "earlier_results"))
    )
    return reconcile(repo_dedup(spark, data_dir), processed, merged)


REPORT_UPSERT_SQL = f"""
WITH earlier AS (
    SELECT * EXCLUDE (instance_id, line_no, copies) FROM ({MERGE_INSTANCE_RESULTS_SQL})),
fresh AS (SELECT {URL_KEY_SQL} AS repo_key, * FROM ({REPO_REPORT_SQL}))
SELECT fresh.*, if(earlier.repo_key IS NULL, 'inserted', 'updated') AS outcome,
       earlier.numberOfLines AS previous_lines
FROM fresh LEFT JOIN earlier ON fresh.repo_key = earlier.repo_key
UNION ALL
SELECT *, 'kept', numberOfLines FROM earlier WHERE repo_key NOT IN (SELECT repo_key FROM fresh)
"""


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new run's records into the earlier results and return the updated table."""
    input_paths = _paths(data_dir, "repo_messages", "source_files", "earlier_results")
    return run_upsert(
        spark, *input_paths, scratch_path(spark, "results-table"), "parquet"
    ).read()


SOURCE_FILES_MERGE_SQL = """
SELECT repo_key, path, content, change_id
FROM (
    SELECT * FROM (FROM source_files UNION ALL BY NAME FROM file_changes)
    QUALIFY row_number() OVER (
        PARTITION BY repo_key, path ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
WHERE is_deleted IS NOT TRUE
"""


def source_files_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all file changes into the stored checkouts and return the resulting files."""
    input_paths = _paths(data_dir, "source_files", "file_changes")
    return run_merge_files(spark, *input_paths, scratch_path(spark, "store")).files()


REPORT_REFRESH_SQL = f"""
WITH merged_files AS ({SOURCE_FILES_MERGE_SQL})
SELECT repo_key, {METRICS_OR_EMPTY_SQL},
       repo_key IN (SELECT repo_key FROM file_changes) AS is_refreshed
FROM (SELECT repo_key FROM source_files UNION SELECT repo_key FROM file_changes)
LEFT JOIN (WITH source_files AS (FROM merged_files) {REPO_METRICS_SQL}) USING (repo_key)
"""


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the metrics of changed repositories and return all stored metrics."""
    input_paths = _paths(data_dir, "source_files", "file_changes")
    return run_refresh(spark, *input_paths, scratch_path(spark, "store")).read()


def repo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each changed repository's daily metrics and lines added and removed."""
    files = read_corpus(spark, data_dir)
    changes = read_table(spark, data_dir, "file_changes")
    return write_scratch_table(history.repo_history(files, changes), "history")


def _paths(data_dir: str, *tables: str) -> list[str]:
    return [table_path(data_dir, table) for table in tables]
