"""The stored results table: built from worker result files, then upserted by later runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from codecensus import schemas
from codecensus.operators.intake import repo_dedup
from codecensus.operators.report import repo_report
from codecensus.operators.results import merge_results, rejected_results, with_repo_keys
from codecensus.sources.result_files import parse_result_lines, read_result_lines
from codecensus.sources.tables import read_parquet, read_source_files
from codecensus.storage.folders import BatchFolder
from codecensus.storage.keyed_table import KeyedTable
from codecensus.storage.scratch import materialize

MERGED_RESULTS_SCHEMA = f"repo_key STRING, instance_id BIGINT, line_no BIGINT, {schemas.RECORD}, copies BIGINT"
STORED_RESULTS_SCHEMA = (
    f"repo_key STRING, {schemas.RECORD}, outcome STRING, previous_lines BIGINT"
)


def load_results(
    spark: SparkSession,
    results_path: str,
    rejected_path: str,
    results_format: str = "text",
) -> DataFrame:
    """Parse worker result files, appending invalid lines with raw text to ``rejected_path``."""
    lines = read_result_lines(spark, results_path, results_format)
    parsed = materialize(parse_result_lines(lines))
    BatchFolder(spark, rejected_path).append(rejected_results(parsed))
    return parsed.drop("line_text")


def run_merge_results(
    spark: SparkSession,
    results_path: str,
    output_path: str,
    results_format: str = "text",
) -> KeyedTable:
    """Merge worker result files into ``<output_path>/merged``, one record per repository."""
    parsed = load_results(
        spark, results_path, f"{output_path}/rejected_lines", results_format
    )
    merged_table = KeyedTable(
        spark, f"{output_path}/merged", MERGED_RESULTS_SCHEMA, ["repo_key"]
    )
    merged_table.upsert(merge_results(parsed))
    return merged_table


class ResultsTable:
    """The latest record for each repository, with the outcome of its last upsert.

    ``outcome`` is ``kept`` for records from the initial load, ``updated`` for replaced records
    and ``inserted`` for new keys. ``previous_lines`` is the previously stored ``numberOfLines``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, STORED_RESULTS_SCHEMA, ["repo_key"])

    def exists(self) -> bool:
        return self._table.exists()

    def create(self, records: DataFrame) -> None:
        """Create the table from ``records``, one per repository, if it does not exist."""
        audit_columns = {"outcome": lit("kept"), "previous_lines": col("numberOfLines")}
        self._table.create(with_repo_keys(records).withColumns(audit_columns))

    def upsert(self, records: DataFrame) -> None:
        """Atomically upsert ``records``, one per repository."""
        existing = self.read().select(
            "repo_key", col("numberOfLines").alias("previous_lines")
        )
        outcome = when(col("previous_lines").isNull(), "inserted").otherwise("updated")
        updates = with_repo_keys(records).join(existing, "repo_key", "left")
        self._table.upsert(updates.withColumn("outcome", outcome))

    def read(self) -> DataFrame:
        return self._table.read()


def run_upsert(
    spark: SparkSession,
    messages_path: str,
    files_path: str,
    results_path: str,
    table_path: str,
    results_format: str = "text",
) -> ResultsTable:
    """Upsert a new report into the results table, creating it from worker results if missing."""
    table = ResultsTable(spark, table_path)
    if not table.exists():
        lines = read_result_lines(spark, results_path, results_format)
        table.create(merge_results(parse_result_lines(lines)))
    repos = repo_dedup(read_parquet(spark, messages_path, schemas.REPO_MESSAGES))
    table.upsert(repo_report(repos, read_source_files(spark, files_path)))
    return table
