"""Line-level classification rules used by the code metrics.

The rules are deliberately heuristic: they handle Python 2, invalid syntax and generated code,
and they keep new records comparable with existing ones. Some rules check for a substring first
so that most lines skip the regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract,
    rtrim,
    size,
    split,
    when,
)

# Markers and patterns that define the metrics. Whitespace is any character up to U+0020.
FENCE = '"""'
COMMENT = "#"
NON_WHITESPACE_PATTERN = r"[^\x00-\x20]"
INDENTATION_PATTERN = r"^[\x00-\x20]*+"
IMPORT_LINE_PATTERN = INDENTATION_PATTERN + "(?:import|from)"
LOOP_LINE_PATTERN = INDENTATION_PATTERN + "for"
IMPORT_OR_LOOP_LINE_PATTERN = INDENTATION_PATTERN + "(?:import|from|for)"
PARAMETER_LIST_PATTERN = r"^def[^(]*+\(([^)]*+)\)"
# Match only the last character of the left-hand word to stay linear-time on very long words.
ASSIGNMENT_PATTERN = r"(?U)\w\W=\W++\w++"


def is_fence(line: Column) -> Column:
    """Return whether the line opens or closes a docstring (triple quotes at column 0)."""
    return line.startswith(FENCE)


def is_comment(line: Column) -> Column:
    """Return whether the line has ``#`` at column 0. Indented comments count as code."""
    return line.startswith(COMMENT)


def has_text(text: Column) -> Column:
    """Return whether the text contains a non-whitespace character."""
    return (ltrim(text) >= "!") | ((text != "") & text.rlike(NON_WHITESPACE_PATTERN))


def is_code(line: Column, in_doc: Column) -> Column:
    return ~in_doc & ~is_fence(line) & ~is_comment(line) & has_text(line)


def kind(line: Column, in_doc: Column) -> Column:
    """Classify the line as ``code``, ``fence``, ``comment``, ``doc`` or ``blank``."""
    return (
        when(is_code(line, in_doc), "code")
        .when(is_fence(line), "fence")
        .when(is_comment(line), "comment")
        .when(in_doc, "doc")
        .otherwise("blank")
    )


def indent(line: Column) -> Column:
    """Count leading whitespace characters. A tab counts as one."""
    return length(regexp_extract(line, INDENTATION_PATTERN, 0))


def is_import(line: Column) -> Column:
    """Return whether the stripped line starts with ``import`` or ``from`` (no word boundary)."""
    return line.rlike(IMPORT_LINE_PATTERN)


def library(line: Column) -> Column:
    """Return an import line's library (second token, split on single spaces), otherwise null."""
    library_name = get(split(line, " ", 3), 1)
    return when(is_import(line) & has_text(library_name), library_name)


def is_bad_import(line: Column) -> Column:
    """Whether an import line has no second piece, as in ``importlib.reload(m)``."""
    return ~rtrim(line).contains(" ") & is_import(line)


def is_definition(line: Column) -> Column:
    """Return whether the line has ``def`` at column 0, which excludes methods and ``async def``."""
    return line.startswith("def")


def parameter_count(line: Column) -> Column:
    """Count a definition's parameters. Return null for other lines and for empty parentheses."""
    params = regexp_extract(line, PARAMETER_LIST_PATTERN, 1)
    trimmed_params = rtrim(params, lit(","))
    count = when(trimmed_params == "", 0).otherwise(size(split(trimmed_params, ",")))
    return when(is_definition(line) & (params != ""), count)


def assignment_count(line: Column) -> Column:
    """Count assignment-like expressions: ``x = 1`` and ``x == 1`` match, ``x=1`` does not."""
    return when(
        line.contains("="), regexp_count(line, lit(ASSIGNMENT_PATTERN))
    ).otherwise(0)


def is_loop(line: Column) -> Column:
    """Return whether the stripped line starts with ``for`` (no word boundary)."""
    return line.contains("for") & line.rlike(LOOP_LINE_PATTERN)


def is_import_or_loop(line: Column) -> Column:
    return line.rlike(IMPORT_OR_LOOP_LINE_PATTERN)
