"""Removing passages of lines that the corpus already has, with built-in functions only.

A single repeated line is often legitimate, while three in a row are boilerplate or a copy. Every
run of that many lines is a window, and only the first occurrence of a window may stay.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from codecensus.llm.rows import identity, pack_rows, unpack_rows

WINDOW_LINES = 3

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def deduplicate_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Cut from ``text`` every line that a later occurrence of a window covers.

    Adds ``n_lines``, as they were, ``n_removed_lines`` and ``removed_spans``, the merged ranges
    ``(first_line, last_line)`` counted from 0. Lines end at a line feed and are compared without
    the white space around them. Blank lines are skipped, and go only if they lie inside a span.

    Occurrences are ordered by ``doc_id``, nulls last, then by a hash of the text and by position,
    so a document may repeat itself. Rows equal in id and text are one document and get the same
    result. A null text stays null and has no lines; a text with too few lines is left as it is.

    Windows are compared by two 64-bit hashes. Only their minimum is taken, which is combined
    before the shuffle, and nothing is joined on them, so a frequent window is no hot key.
    """
    firsts = _find_first_occurrences(docs, window_lines).hint("shuffle_hash")
    joined = pack_rows(docs, identity=identity()).join(firsts, "identity", "left")
    split = _with_lines(joined, col("row.text"))

    windows = _indices(size("filled") - window_lines + 1)
    later = array_except(windows, coalesce("firsts", array()))
    removed = transform(
        "removed_spans", lambda span: sequence(span.first_line, span.last_line)
    )
    kept = array_except(_indices(size("lines")), flatten(removed))
    text = array_join(transform("kept", lambda line: col("lines")[line]), "\n")
    edited = (
        split.withColumn("later", later)
        .withColumn(
            "removed_spans", _merge_spans(col("later"), col("filled"), window_lines)
        )
        .withColumn("kept", kept)
        .withColumns(
            {
                "text": when(col("row.text").isNotNull(), text),
                "n_lines": size("lines").cast("long"),
                "n_removed_lines": (size("lines") - size("kept")).cast("long"),
            }
        )
    )
    return unpack_rows(edited, "text", "n_lines", "n_removed_lines", "removed_spans")


def _find_first_occurrences(docs: DataFrame, window_lines: int) -> DataFrame:
    """``(identity, firsts)``: the positions of the windows that a document is the first to have."""

    def line_hashes(at: Column) -> Column:
        line = _trim_whitespace(col("lines")[at])
        return array(xxhash64(line), xxhash64(lit(1), line))

    count = greatest(size("hashes") - window_lines + 1, lit(0))
    shifted = (F.slice("hashes", start + 1, count) for start in range(window_lines))
    return (
        _with_lines(docs.select(identity().alias("identity"), "text"), col("text"))
        .select("identity", transform("filled", line_hashes).alias("hashes"))
        .select(
            "identity", posexplode(arrays_zip(*shifted)).alias("position", "window")
        )
        .groupBy(xxhash64("window"), xxhash64(lit(1), "window"))
        .agg(F.min(struct("identity", "position")).alias("first"))
        .groupBy("first.identity")
        .agg(collect_list("first.position").alias("firsts"))
    )


def _with_lines(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``lines`` and ``filled``, the numbers of those that are not blank."""
    filled = F.filter(
        _indices(size("lines")), lambda at: _trim_whitespace(col("lines")[at]) != ""
    )
    lines = coalesce(F.split(text, "\n"), array())
    return rows.withColumn("lines", lines).withColumn("filled", filled)


def _merge_spans(windows: Column, line_numbers: Column, window_lines: int) -> Column:
    """The line ranges of sorted window positions, merged where they overlap or touch."""

    def ends(step: int) -> Column:
        def is_end(window: Column, at: Column) -> Column:
            return coalesce(
                F.abs(get(windows, at + step) - window) > window_lines, lit(True)
            )

        return F.filter(windows, is_end)

    def span(first: Column, last: Column) -> Column:
        last_line = line_numbers[last + window_lines - 1]
        return struct(
            line_numbers[first].alias("first_line"), last_line.alias("last_line")
        )

    return zip_with(ends(-1), ends(1), span)


def _indices(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _trim_whitespace(line: Column) -> Column:
    return btrim(line, lit(_WHITESPACE_CHARS))
