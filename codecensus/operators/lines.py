"""Split files into lines and build corpus-wide tables of imports, definitions and loops.

``files`` is always ``(repo_key, path, content)``. Nothing in this module triggers a shuffle.
"""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    posexplode_outer,
    transform,
    when,
)

from codecensus.functions import paths
from codecensus.functions import files as file_rules
from codecensus.functions import lines as line_rules

FILE_KEY = ("repo_key", "path")
LINE_KEY = (*FILE_KEY, "line_no")


def filter_python_files(
    files: DataFrame, suffix: str = paths.PYTHON_SUFFIX
) -> DataFrame:
    """Return the files whose path ends with ``suffix``, ignoring case."""
    return files.filter(paths.has_suffix(col("path"), suffix))


def split_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with arrays of lines. Spark prunes any that are unused.

    - ``lines``: all physical lines.
    - ``code_in_place``: all physical lines, with non-code lines replaced by null.
    - ``code``: code lines only.

    Non-Python files keep their rows, with ``is_python`` false and no lines, so that a single
    pass over the corpus also covers repositories without Python files.

    Expand these columns with ``explode_outer``: with a plain ``explode``, Spark pushes a
    non-empty filter below the projection, which splits every file a second time.
    """
    return reduce(DataFrame.withColumns, _split_expressions(), files).drop("content")


@cache
def _split_expressions() -> tuple[dict[str, Column], ...]:
    """Build the line-splitting expressions. Cached because each subexpression is a JVM call."""
    is_python = paths.has_suffix(col("path"))
    lines = when(is_python, file_rules.split_lines(col("content"))).otherwise(array())
    return (
        {"is_python": is_python, "lines": lines},
        {"code_in_place": file_rules.mask_non_code_lines(col("lines"))},
        {"code": array_compact("code_in_place")},
    )


def source_lines(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, path, line_no, line)`` for every physical line of the Python files."""
    return _explode_lines(files, col("lines"), "line")


def docstring_blocks(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, path, line_no, is_fence, in_doc)`` for every physical line.

    A docstring block includes its opening delimiter (fence) but not its closing one. A one-line
    docstring at column 0 counts as a single delimiter, so its block extends to the next
    delimiter or the end of the file.
    """
    docstring_flags = arrays_zip(
        transform("lines", line_rules.is_fence).alias("is_fence"),
        file_rules.docstring_mask(col("lines")).alias("in_doc"),
    )
    return _explode_lines(files, docstring_flags, "mark").select(*LINE_KEY, "mark.*")


def code_lines(files: DataFrame) -> DataFrame:
    """Return ``source_lines`` minus docstrings, their delimiters, column-0 comments and blanks."""
    return _explode_lines(files, col("code_in_place"), "line")


def import_table(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, path, line_no, library)`` for every code line with an import."""
    return _explode_lines(
        files, transform("code_in_place", line_rules.library), "library"
    )


def function_table(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, path, line_no, params)`` per top-level definition with parameters."""
    return _explode_lines(
        files, transform("lines", line_rules.parameter_count), "params"
    )


def assignment_table(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, path, line_no, assignments)`` per physical line, including zeros."""
    return _explode_lines(
        files, transform("lines", line_rules.assignment_count), "assignments"
    )


def loop_table(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, path, line_no, for_col)`` for every code line starting with ``for``."""
    loop_indents = transform(
        "code_in_place",
        lambda line: when(line_rules.is_loop(line), line_rules.indent(line)),
    )
    return _explode_lines(files, loop_indents, "for_col")


def _explode_lines(files: DataFrame, line_values: Column, output_col: str) -> DataFrame:
    """Explode an array with one element per line into line-numbered rows, dropping nulls."""
    return (
        split_files(filter_python_files(files))
        .select(*FILE_KEY, line_values.alias("values"))
        .select(*FILE_KEY, posexplode_outer("values").alias("at", output_col))
        .filter(col(output_col).isNotNull())
        .select(*FILE_KEY, (col("at") + 1).alias("line_no"), output_col)
    )
