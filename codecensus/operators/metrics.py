"""Per-file counters and standalone operators for each of the six repository metrics.

Every repository metric has one row per ``repo_key`` in ``files``, even without Python files.
Counters are computed within each file's row and partially aggregated before the shuffle, so
large repositories do not cause straggler tasks. ``operators.totals`` computes all six metrics
together.
"""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    exists,
    explode_outer,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from codecensus.functions import arrays
from codecensus.functions import files as file_rules
from codecensus.functions import lines as line_rules
from codecensus.functions.metrics import (
    duplication_percent,
    format_library_list,
    mean_or_zero,
)
from codecensus.operators.lines import FILE_KEY, filter_python_files, split_files

# Per-file counter columns that are summed into repository totals.
COUNTERS = (
    "python_files",
    "physical_lines",
    "code_lines",
    "definitions",
    "params",
    "assignments",
    "nesting_score",
)


def with_file_counters(files: DataFrame) -> DataFrame:
    """Apply ``split_files``, then add ``COUNTERS``, distinct ``libraries`` and ``bad_import_lines``."""
    return reduce(DataFrame.withColumns, _counter_expressions(), split_files(files))


@cache
def _counter_expressions() -> tuple[dict[str, Column], ...]:
    lines, code = col("lines"), col("code")
    parameter_counts = col("parameter_counts")
    imports_and_loops = col("imports_and_loops")
    # Pre-filter import and loop lines once, since three of the rules need only this small subset.
    intermediate_cols = {
        "parameter_counts": file_rules.parameter_counts(lines),
        "imports_and_loops": F.filter(code, line_rules.is_import_or_loop),
    }
    # Bad imports are rare, so reclassifying their files is cheaper than keeping all line numbers.
    bad_import_lines = when(
        exists(imports_and_loops, line_rules.is_bad_import),
        arrays.find_positions(
            file_rules.mask_non_code_lines(lines), line_rules.is_bad_import
        ),
    )
    counter_cols = {
        "python_files": col("is_python").cast("bigint"),
        "physical_lines": arrays.count(lines),
        "code_lines": arrays.count(code),
        "definitions": arrays.count(parameter_counts),
        "params": arrays.total(parameter_counts),
        "assignments": arrays.total(lines, line_rules.assignment_count),
        "nesting_score": file_rules.nesting_score(imports_and_loops),
        "libraries": array_distinct(file_rules.imported_libraries(imports_and_loops)),
        "bad_import_lines": bad_import_lines,
    }
    return intermediate_cols, counter_cols


def file_nesting(files: DataFrame) -> DataFrame:
    """Score each Python file's loop nesting relative to its first indented loop.

    Returns ``(repo_key, path, score)``.
    """
    score = file_rules.nesting_score(col("code"))
    return split_files(filter_python_files(files)).select(
        *FILE_KEY, score.alias("score")
    )


def file_metrics(files: DataFrame) -> DataFrame:
    """Return all line counts and metric inputs for each Python file."""

    def count_lines(*kinds: str) -> Column:
        return arrays.count(F.filter("kinds", lambda kind: kind.isin(*kinds)))

    return (
        with_file_counters(filter_python_files(files))
        .withColumn("kinds", file_rules.classify_lines(col("lines")))
        .select(
            *FILE_KEY,
            "physical_lines",
            "code_lines",
            count_lines("comment").alias("comment_lines"),
            count_lines("fence", "doc").alias("doc_lines"),
            count_lines("blank").alias("blank_lines"),
            arrays.count(array_distinct("code")).alias("distinct_code_lines"),
            arrays.count(file_rules.imported_libraries(col("code"))).alias("imports"),
            "definitions",
            "params",
            "assignments",
            "nesting_score",
        )
    )


def lines_of_code(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, numberOfLines)``: the code line count, including duplicates."""
    return (
        split_files(files)
        .groupBy("repo_key")
        .agg(F.sum(size("code")).alias("numberOfLines"))
    )


def nesting_factor(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, nestingFactor)``: mean nesting score per Python file, including empty ones."""
    return _ratio_per_repo(files, "nesting_score", "python_files", "nestingFactor")


def average_parameters(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, averageParameters)``: the mean parameter count in ``function_table``."""
    return _ratio_per_repo(files, "params", "definitions", "averageParameters")


def average_variables(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, averageVariables)``: assignment-like expressions per physical line."""
    return _ratio_per_repo(files, "assignments", "physical_lines", "averageVariables")


def code_duplication(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, codeDuplication)``: the percentage of duplicate code lines.

    The shuffle key is repository *and* line text, so each repository is spread across all tasks.
    """
    line_counts = (
        split_files(files)
        .select("repo_key", explode_outer("code").alias("line"))
        .groupBy("repo_key", "line")
        .agg(count("line").alias("copies"))
    )
    percent = duplication_percent(F.sum("copies"), count("line"))
    return line_counts.groupBy("repo_key").agg(percent.alias("codeDuplication"))


def repo_libraries(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, libraries)``: distinct libraries in first-import order, as ``[a,b]``."""
    first_imports = (
        with_file_counters(files)
        .select(*FILE_KEY, posexplode_outer("libraries").alias("place", "library"))
        .groupBy("repo_key", "library")
        .agg(F.min(struct("path", "place", "library")).alias("first_import"))
    )
    libraries = format_library_list(collect_sorted_imports()["library"])
    return first_imports.groupBy("repo_key").agg(libraries.alias("libraries"))


def collect_sorted_imports() -> Column:
    """Aggregate one ``first_import`` row per library into a sorted array.

    The array has exactly one entry per reported library, regardless of how often it is imported.
    """
    first_import = col("first_import")
    return sort_array(
        collect_list(when(first_import["library"].isNotNull(), first_import))
    )


def _ratio_per_repo(
    files: DataFrame, numerator_col: str, denominator_col: str, output_col: str
) -> DataFrame:
    mean = mean_or_zero(F.sum(numerator_col), F.sum(denominator_col))
    return with_file_counters(files).groupBy("repo_key").agg(mean.alias(output_col))
