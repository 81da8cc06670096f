"""File-level column expressions that depend on line order.

Each file is one row, so these operate on an array of its lines. Unlike a window over exploded
lines, this requires neither a shuffle nor a sort of the corpus.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    lit,
    make_valid_utf8,
    replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

from codecensus.functions import arrays
from codecensus.functions import lines as line_rules


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(raw_bytes.cast("string"))


def normalize_line_endings(content: Column) -> Column:
    """Convert CRLF and CR to LF. Null content is treated as an empty file."""
    normalized = replace(replace(content, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return when(content.contains("\r"), normalized).otherwise(
        coalesce(content, lit(""))
    )


def split_lines(content: Column) -> Column:
    """Split content into lines without line endings. A trailing newline adds no extra line."""
    return arrays.let(
        split(normalize_line_endings(content), "\n"),
        lambda parts: F.slice(
            parts, 1, size(parts) - (element_at(parts, -1) == "").cast("int")
        ),
    )


def docstring_mask(lines: Column) -> Column:
    """Flag each line that has an odd number of docstring delimiter lines up to and including it."""
    run_lengths = arrays.let(
        arrays.find_positions(lines, line_rules.is_fence),
        lambda delimiter_positions: zip_with(
            concat(array(lit(1)), delimiter_positions),
            concat(delimiter_positions, array(size(lines) + 1)),
            lambda start, end: end - start,
        ),
    )
    return flatten(
        transform(
            run_lengths, lambda length, index: array_repeat(index % 2 == 1, length)
        )
    )


def mask_non_code_lines(lines: Column) -> Column:
    """Replace non-code lines with null, so array positions still match line numbers."""
    return zip_with(
        lines,
        docstring_mask(lines),
        lambda line, in_docstring: when(line_rules.is_code(line, in_docstring), line),
    )


def classify_lines(lines: Column) -> Column:
    return zip_with(lines, docstring_mask(lines), line_rules.kind)


def imported_libraries(code: Column) -> Column:
    """Extract the library from each import line, preserving order and duplicates."""
    return array_compact(
        transform(F.filter(code, line_rules.is_import), line_rules.library)
    )


def parameter_counts(lines: Column) -> Column:
    """Return the parameter count of each function definition, including those inside docstrings."""
    definitions = F.filter(lines, line_rules.is_definition)
    return array_compact(transform(definitions, line_rules.parameter_count))


def nesting_score(code: Column) -> Column:
    """Count loops up to and including the first indented one, plus later loops deeper than it."""

    def compute_score(indents: Column) -> Column:
        first_indented_pos = get(
            arrays.find_positions(indents, lambda indent: indent > 0), 0
        )
        later_indents = F.slice(indents, first_indented_pos + 1, size(indents))
        excluded_count = arrays.let(
            get(indents, first_indented_pos - 1),
            lambda base_indent: array_size(
                F.filter(later_indents, lambda indent: indent <= base_indent)
            ),
        )
        return arrays.count(indents) - coalesce(excluded_count, lit(0))

    return arrays.let(
        transform(F.filter(code, line_rules.is_loop), line_rules.indent), compute_score
    )
