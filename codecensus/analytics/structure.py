"""Indentation- and AST-based code metrics that show the error in the line heuristics."""

import ast
import warnings
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from codecensus.functions import lines as line_rules
from codecensus.functions.files import normalize_line_endings
from codecensus.functions.paths import has_suffix
from codecensus.operators.lines import filter_python_files, split_files
from codecensus.scaling.expansion import flat_map_rows

LOOP_STATEMENT_PATTERN = line_rules.INDENTATION_PATTERN + "(?:for|while|async for) "
COMMENT_LINE_PATTERN = line_rules.INDENTATION_PATTERN + line_rules.COMMENT
BYTE_ORDER_MARK = "\ufeff"

_SYNTAX_COUNTS = ("parsed_files", "failed_files", "functions", "params", "loops")
# AST node fields that can contain statements.
_BLOCK_FIELDS = ("body", "orelse", "finalbody", "handlers", "cases")


def loop_depths(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, depth, loops)``: loop counts per nesting depth, based on indentation."""
    return (
        split_files(filter_python_files(files))
        .select("repo_key", _count_loops_by_depth(col("code")).alias("loops"))
        .select("repo_key", posexplode_outer("loops").alias("at", "loops"))
        .filter(col("loops").isNotNull())
        .groupBy("repo_key", (col("at") + 1).alias("depth"))
        .agg(F.sum("loops").alias("loops"))
    )


def _count_loops_by_depth(code: Column) -> Column:
    """Count a file's loops at depth 1, 2, ..., using a fold that tracks the open loops' indents."""

    def build_state(open_loops: Column, counts: Column) -> Column:
        return struct(open_loops.alias("open_loops"), counts.alias("counts"))

    def update_state(state: Column, line: Column) -> Column:
        enclosing_loops = F.filter(
            state["open_loops"], lambda indent: indent < line["indent"]
        )
        increments = array_append(array_repeat(lit(0), size(enclosing_loops)), 1)
        counts = zip_with(
            state["counts"], increments, lambda a, b: zeroifnull(a) + zeroifnull(b)
        )
        loop_state = build_state(array_append(enclosing_loops, line["indent"]), counts)
        return when(line["is_loop"], loop_state).otherwise(
            build_state(enclosing_loops, state["counts"])
        )

    statements = transform(
        F.filter(code, lambda line: ~line.rlike(COMMENT_LINE_PATTERN)),
        lambda line: struct(
            line_rules.indent(line).alias("indent"),
            line.rlike(LOOP_STATEMENT_PATTERN).alias("is_loop"),
        ),
    )
    empty_array = array().cast("array<int>")
    return aggregate(statements, build_state(empty_array, empty_array), update_state)[
        "counts"
    ]


def compute_ast_metrics(files: DataFrame) -> DataFrame:
    """Compute ``(repo_key, parsed_files, failed_files, functions, mean_params, loops)`` from ASTs.

    Files are parsed by the workers' Python interpreter, and never compiled, imported or run.
    """
    source = when(has_suffix(col("path")), normalize_line_endings(col("content")))
    schema = ", ".join(
        ["repo_key STRING", *(f"{name} BIGINT" for name in _SYNTAX_COUNTS)]
    )
    return (
        flat_map_rows(
            files.select("repo_key", source.alias("source")), _count_syntax, schema
        )
        .groupBy("repo_key")
        .agg(*(F.sum(name).alias(name) for name in _SYNTAX_COUNTS))
        .withColumn("params", try_divide("params", "functions"))
        .withColumnRenamed("params", "mean_params")
    )


def _count_syntax(repo_key: str, source: str | None) -> Iterator[tuple]:
    """Yield the ``_SYNTAX_COUNTS`` of one file; ``source`` is null for non-Python files."""
    module = None if source is None else _parse(source)
    nodes = [module] if module else []
    function_count = param_count = loop_count = 0
    for node in nodes:
        if isinstance(node, ast.FunctionDef | ast.AsyncFunctionDef):
            function_count += 1
            param_count += sum(
                isinstance(child, ast.arg) for child in ast.iter_child_nodes(node.args)
            )
        elif isinstance(node, ast.For | ast.AsyncFor | ast.While):
            loop_count += 1
        for field in _BLOCK_FIELDS:
            nodes.extend(getattr(node, field, ()))
    parse_failed = source is not None and module is None
    yield repo_key, int(module is not None), int(
        parse_failed
    ), function_count, param_count, loop_count


def _parse(source: str) -> ast.Module | None:
    try:
        with warnings.catch_warnings(action="ignore"):
            return ast.parse(source.removeprefix(BYTE_ORDER_MARK))
    except (SyntaxError, ValueError, RecursionError, MemoryError):
        # The parser raises RecursionError or MemoryError when code is nested too deeply.
        return None
