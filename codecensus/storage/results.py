"""Read and write the results directory in JSON Lines format."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, left, length, when

from codecensus import schemas
from codecensus.session import run_concurrently
from codecensus.storage.folders import BatchFolder, new_batch_name

# Raise the limits of Spark's JSON parser, which rejects long strings and deep nesting by default.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)


def strip_trailing_comma(line: Column) -> Column:
    return when(line.endswith(","), left(line, length(line) - 1)).otherwise(line)


class ResultsFolder:
    """An append-only directory of report records, written in batches as JSON Lines.

    With ``trailing_commas``, every line ends in a comma for compatibility with legacy readers.
    Reads accept both formats. NaN is written as the string ``"NaN"``.
    """

    def __init__(
        self, spark: SparkSession, path: str, trailing_commas: bool = False
    ) -> None:
        self._folder = BatchFolder(spark, path)
        self._line_end = ",\n" if trailing_commas else "\n"

    def batches(self) -> list[str]:
        return self._folder.batches()

    def append(
        self,
        df: DataFrame,
        batch: str | None = None,
        *concurrent_actions: Callable[[], None]
    ) -> None:
        """Append the records in ``df``. Named batches are idempotent.

        ``concurrent_actions`` run alongside the write and finish before the batch is published.
        """
        writer = df.select(*schemas.RECORD_FIELDS).write.option(
            "lineSep", self._line_end
        )

        def write_batch(staging_path: str) -> None:
            run_concurrently(
                df.sparkSession, lambda: writer.json(staging_path), *concurrent_actions
            )

        self._folder.publish(batch or new_batch_name(), write_batch)

    def read(self, batch: str | None = None) -> DataFrame:
        """Read the records of one batch, or of all batches by default."""
        return self.read_with_text(batch).drop("line_text")

    def read_with_text(self, batch: str | None = None) -> DataFrame:
        """Read the records along with the raw ``line_text`` each was parsed from."""
        lines_df = self._folder.read("value STRING", batch, "text")
        text = strip_trailing_comma(col("value"))
        record = from_json(
            text, schemas.RECORD, {"mode": "FAILFAST", **UNLIMITED_JSON_OPTIONS}
        )
        parsed_df = lines_df.select(
            record.alias("record"), col("value").alias("line_text")
        )
        return parsed_df.select("record.*", "line_text")
