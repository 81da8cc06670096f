"""Resume an interrupted run, skipping repositories that have already been processed."""

from pyspark.sql import DataFrame, SparkSession

from codecensus import schemas
from codecensus.operators.intake import repo_dedup, skip_processed
from codecensus.operators.report import Analysis, analyse, with_checkout_key
from codecensus.operators.results import with_repo_keys
from codecensus.plans.output import ReportOutput
from codecensus.scaling.selection import build_repo_filter
from codecensus.sources.fetched import read_fetch_errors
from codecensus.sources.tables import read_parquet, read_source_files
from codecensus.storage.folders import BatchFolder, new_batch_name
from codecensus.storage.results import ResultsFolder
from codecensus.storage.scratch import materialize

FINISHED_KEYS_SCHEMA = "repo_key STRING"


def run_resume(
    spark: SparkSession,
    messages_path: str,
    files_path: str,
    output_path: str,
    processed_path: str | None = None,
) -> DataFrame:
    """Append records for pending repositories, mark them finished and return the new records.

    Completion markers (repository keys) are stored in ``<output_path>/finished``. The first run
    seeds them with the keys that earlier workers recorded in ``processed_path``, if given.
    """
    output = ReportOutput(spark, output_path)
    markers = BatchFolder(spark, f"{output_path}/finished")
    if processed_path:
        processed_repos = read_parquet(spark, processed_path, schemas.PROCESSED_REPOS)
        markers.append(processed_repos.select("repo_key"), "earlier-workers")
    _mark_finished(output.results, markers)

    messages = read_parquet(spark, messages_path, schemas.REPO_MESSAGES)
    pending = materialize(
        skip_processed(repo_dedup(messages), markers.read(FINISHED_KEYS_SCHEMA))
    )
    if pending.isEmpty():
        return with_repo_keys(output.results.read().limit(0))

    files = build_repo_filter(pending)(read_source_files(spark, files_path))
    analysis = analyse(
        messages,
        with_checkout_key(pending),
        files,
        read_fetch_errors(spark, files_path),
    )
    existing_diagnostics = output.findings().select(*analysis.diagnostics.columns)
    new_diagnostics = analysis.diagnostics.subtract(existing_diagnostics)
    batch_name = new_batch_name()
    output.append(Analysis(analysis.records, new_diagnostics), batch_name)
    _mark_finished(output.results, markers)
    return with_repo_keys(output.results.read(batch_name))


def _mark_finished(results: ResultsFolder, markers: BatchFolder) -> None:
    """Write completion markers for each result batch that lacks them, under the same batch name.

    Markers are derived from the published records, so a failure between the two writes loses no
    data. The next run backfills missing markers before determining which repositories are pending.
    """
    for batch_name in sorted(set(results.batches()) - set(markers.batches())):
        markers.append(
            with_repo_keys(results.read(batch_name)).select("repo_key"), batch_name
        )
