"""The output folder shared by all report jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import IntegralType, StructType

from codecensus import schemas
from codecensus.functions import urls
from codecensus.functions.urls import Identity
from codecensus.operators.report import Analysis
from codecensus.storage.folders import BatchFolder, new_batch_name
from codecensus.storage.results import ResultsFolder


class ReportOutput:
    """Report storage: JSON Lines in ``<path>/results`` and Parquet in ``<path>/diagnostics``."""

    def __init__(
        self, spark: SparkSession, path: str, trailing_commas: bool = False
    ) -> None:
        self.results = ResultsFolder(spark, f"{path}/results", trailing_commas)
        self.diagnostics = BatchFolder(spark, f"{path}/diagnostics")

    def append(self, analysis: Analysis, batch: str | None = None) -> None:
        """Append the output of one run or micro-batch.

        Records are committed last, so they are never visible without their diagnostics.
        """
        batch = batch or new_batch_name()
        append_diagnostics = partial(
            self.diagnostics.append, _to_diagnostics_schema(analysis.diagnostics), batch
        )
        self.results.append(analysis.records, batch, append_diagnostics)

    def findings(self) -> DataFrame:
        return self.diagnostics.read(schemas.DIAGNOSTICS)

    def records_with_errors(self, identity: Identity = Identity.NAME) -> DataFrame:
        """Return each record with the ``fetch_error`` that caused it to be empty, if any."""
        errors = (
            self.findings()
            .filter(col("fetch_error").isNotNull())
            .groupBy("repo_key")
            .agg(F.min("fetch_error").alias("fetch_error"))
        )
        key = urls.repo_key(col("repository_url"), identity)
        keyed_records = self.results.read().withColumn("repo_key", key)
        return keyed_records.join(errors, "repo_key", "left").drop("repo_key")


def _to_diagnostics_schema(diagnostics: DataFrame) -> DataFrame:
    """Conform diagnostics to ``schemas.DIAGNOSTICS``, regardless of the type of ``arrival``."""
    arrival = col("arrival")
    arrival_type = diagnostics.schema["arrival"].dataType
    if not isinstance(arrival_type, IntegralType):
        origin = (
            to_json(arrival)
            if isinstance(arrival_type, StructType)
            else arrival.cast("string")
        )
        diagnostics = diagnostics.withColumn("origin", origin).drop("arrival")
    return diagnostics.to(StructType.fromDDL(schemas.DIAGNOSTICS))
