"""Column expressions that compute a repository's six metrics from its totals."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, try_divide


def mean_or_zero(total: Column, count: Column) -> Column:
    return coalesce(try_divide(total, count), lit(0.0))


def duplication_percent(code_lines: Column, distinct_lines: Column) -> Column:
    """Return the percentage of duplicate code lines as a 32-bit float, or NaN without code."""
    percent = try_divide((code_lines - distinct_lines) * 100, code_lines)
    return coalesce(percent, lit(float("nan"))).cast("float")


def format_library_list(names: Column) -> Column:
    """Format library names for output as ``[a,b]``. Null becomes ``[]``."""
    return concat(lit("["), concat_ws(",", names), lit("]"))


def metric_columns() -> list[Column]:
    """Return the six metric columns for ``repo_totals``. Null totals produce the empty record."""
    return [
        coalesce("code_lines", lit(0)).alias("numberOfLines"),
        format_library_list(col("first_imports.library")).alias("libraries"),
        mean_or_zero(col("nesting_score"), col("python_files")).alias("nestingFactor"),
        duplication_percent(col("code_lines"), col("distinct_lines")).alias(
            "codeDuplication"
        ),
        mean_or_zero(col("params"), col("definitions")).alias("averageParameters"),
        mean_or_zero(col("assignments"), col("physical_lines")).alias(
            "averageVariables"
        ),
    ]
