"""Parse per-worker result files: one comma-terminated JSON record per line, possibly truncated."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    sha2,
    struct,
    substr,
    when,
)

from codecensus import schemas
from codecensus.functions import arrays
from codecensus.sources.text_lines import read_numbered_lines
from codecensus.storage.results import UNLIMITED_JSON_OPTIONS, strip_trailing_comma

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_JSON_OPTIONS,
}
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"


def read_result_lines(
    spark: SparkSession, path: str, file_format: str = "text"
) -> DataFrame:
    """Read ``schemas.RESULT_LINES`` from per-worker ``text`` files or from a table of lines."""
    if file_format == "text":
        return read_numbered_lines(spark, path, "instance_id")
    return spark.read.load(path, file_format, schemas.RESULT_LINES)


def parse_result_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the seven report fields. The fields are null for invalid lines.

    A valid line is exactly one strict JSON object with every field present and correctly typed.
    """
    record = _parse_strict_record(strip_trailing_comma(F.col("line_text")))
    return lines_df.withColumn("record", record).select(
        *lines_df.columns, F.col("record").isNotNull().alias("is_valid"), "record.*"
    )


def _parse_strict_record(text: Column) -> Column:
    """Parse a record, rejecting the type coercion and trailing content that ``from_json`` allows.

    Each JSON string is prefixed with a marker, so it stays distinguishable from other types when
    read as STRING. The text is wrapped in an array with its own hash as a sentinel. No input can
    contain its own hash, so finding it at index 1 proves the input was exactly one complete value.
    """
    digest = sha2(text, 256)
    marked = regexp_replace(text, _JSON_STRING, f'"{_STRING_MARKER}$1')
    wrapped = concat(lit("["), marked, lit(',{"digest":"'), digest, lit('"}]'))
    fields = ", ".join(
        f"{_STRING_MARKER}{name}: STRING" for name in schemas.RECORD_FIELDS
    )

    def validate_record(values: Column) -> Column:
        typed_cols = {
            name: _cast_if_type_matches(
                get(values, 0)[_STRING_MARKER + name], data_type
            )
            for name, data_type in schemas.RECORD_TYPES.items()
        }
        is_complete = get(values, 1)["digest"] == digest
        is_valid = reduce(
            operator.and_, (col.isNotNull() for col in typed_cols.values()), is_complete
        )
        return when(
            is_valid, struct(*(col.alias(name) for name, col in typed_cols.items()))
        )

    parsed = from_json(
        wrapped, f"ARRAY<STRUCT<{fields}, digest: STRING>>", _STRICT_JSON_OPTIONS
    )
    return arrays.let(parsed, validate_record)


def _cast_if_type_matches(field: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if its JSON type does not match."""
    match data_type:
        case "STRING":
            return when(field.startswith(_STRING_MARKER), substr(field, lit(2)))
        case "BIGINT" | "DOUBLE":
            return field.try_cast(data_type)
        case "FLOAT":
            return (
                when(field == f"{_STRING_MARKER}NaN", "NaN")
                .otherwise(field)
                .try_cast(data_type)
            )
    raise ValueError(f"No JSON type is known for {data_type}")
