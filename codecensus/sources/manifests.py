"""Read and parse uploaded CSV manifests of repository URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    when,
)

from codecensus import schemas
from codecensus.functions import urls
from codecensus.sources.text_lines import read_numbered_lines

# Matches a quoted first field ("" is an escaped quote) followed by a comma or end of line.
QUOTED_FIELD = r'^"((?:[^"]++|"")*+)"(?:,|\z)'


def read_manifest_lines(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Read ``schemas.MANIFEST_LINES`` from ``csv`` files or from a table of lines."""
    if file_format == "csv":
        return read_numbered_lines(spark, path, "manifest_id")
    return spark.read.load(path, file_format, schemas.MANIFEST_LINES)


def url_manifest_scan(lines_df: DataFrame) -> DataFrame:
    """Parse non-header lines into ``(manifest_id, line_no, repository_url, status, line_text)``.

    ``status`` is ``ok``, ``malformed`` or ``bad_url``. The URL comes from the first field and is
    null unless the status is ``ok``. Lines are validated individually because Spark's CSV reader
    drops empty lines and tolerates unclosed quotes, and both must be reported to the operator.
    """
    text = col("line_text")
    unquoted = replace(regexp_extract(text, QUOTED_FIELD, 1), lit('""'), lit('"'))
    first_field = when(~text.startswith('"'), substring_index(text, ",", 1)).when(
        text.rlike(QUOTED_FIELD), unquoted
    )
    field = col("field")
    status = when(urls.is_usable(field), "ok").when(field.isNull(), "malformed")
    return (
        lines_df.filter(col("line_no") != 1)
        .withColumn("field", first_field)
        .select(
            "manifest_id",
            "line_no",
            when(urls.is_usable(field), field).alias("repository_url"),
            status.otherwise("bad_url").alias("status"),
            "line_text",
        )
    )


def manifest_messages(manifest_df: DataFrame) -> DataFrame:
    """Convert manifest URLs to messages, with arrival order set by manifest ID and line number."""
    return manifest_df.select(
        struct("manifest_id", "line_no").alias("arrival"), "repository_url"
    )
