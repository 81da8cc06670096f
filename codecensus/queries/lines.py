"""Queries for files, lines, imports, function definitions, assignments and loops."""

from pyspark.sql import DataFrame, SparkSession

from codecensus.operators import lines
from codecensus.sources.tables import read_corpus, read_table

PYTHON_FILES_SQL = (
    "SELECT repo_key, path, content FROM source_files WHERE path ILIKE '%.py'"
)


def python_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Python files from all checkouts."""
    return lines.filter_python_files(read_table(spark, data_dir, "source_files"))


SOURCE_LINES_SQL = rf"""
SELECT repo_key, path, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (
    SELECT repo_key, path,
           regexp_split_to_array(regexp_replace(content, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n')
               AS lines
    FROM ({PYTHON_FILES_SQL}) WHERE content <> '')
"""


def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every physical line of the Python files with its line number."""
    return lines.source_lines(read_corpus(spark, data_dir))


MARKED_LINES_SQL = f"""
SELECT *, count_if(is_fence) OVER (PARTITION BY repo_key, path ORDER BY line_no) % 2 = 1 AS in_doc
FROM (SELECT *, starts_with(line, repeat('"', 3)) AS is_fence FROM ({SOURCE_LINES_SQL}))
"""
DOCSTRING_BLOCKS_SQL = f"SELECT * EXCLUDE (line) FROM ({MARKED_LINES_SQL})"


def docstring_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag triple-quote delimiter lines and the docstring lines between them."""
    return lines.docstring_blocks(read_corpus(spark, data_dir))


LINE_KINDS_SQL = rf"""
SELECT repo_key, path, line_no, line,
       CASE WHEN is_fence THEN 'fence'
            WHEN starts_with(line, '#') THEN 'comment'
            WHEN in_doc THEN 'doc'
            WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
            ELSE 'code' END AS kind
FROM ({MARKED_LINES_SQL})
"""
CODE_LINES_SQL = f"SELECT * EXCLUDE (kind) FROM ({LINE_KINDS_SQL}) WHERE kind = 'code'"


def code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines classified as code."""
    return lines.code_lines(read_corpus(spark, data_dir))


IMPORT_LINES_SQL = rf"""
SELECT * FROM ({CODE_LINES_SQL}) WHERE regexp_matches(line, '^[\x00-\x20]*(import|from)')
"""
IMPORT_TABLE_SQL = rf"""
SELECT repo_key, path, line_no, split_part(line, ' ', 2) AS library
FROM ({IMPORT_LINES_SQL}) WHERE regexp_matches(split_part(line, ' ', 2), '[^\x00-\x20]')
"""


def import_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every import target with its file path and line number."""
    return lines.import_table(read_corpus(spark, data_dir))


FUNCTION_TABLE_SQL = rf"""
SELECT repo_key, path, line_no,
       coalesce(list_max(list_transform(pieces, lambda p, i: if(p = '', 0, i))), 0)::INT AS params
FROM (
    SELECT *, string_split(regexp_extract(line, '^def[^(]*\(([^)]*)\)', 1), ',') AS pieces
    FROM ({SOURCE_LINES_SQL}))
WHERE pieces <> ['']
"""


def function_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-level function definitions with their parameter counts."""
    return lines.function_table(read_corpus(spark, data_dir))


# DuckDB's \w matches only ASCII, so list the Unicode word character classes explicitly.
_WORD = r"\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}"
ASSIGNMENT_TABLE_SQL = f"""
SELECT repo_key, path, line_no,
       len(regexp_extract_all(line, '[{_WORD}]+[^{_WORD}]=[^{_WORD}]+[{_WORD}]+'))::INT
           AS assignments
FROM ({SOURCE_LINES_SQL})
"""


def assignment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assignment-like expressions on each physical line."""
    return lines.assignment_table(read_corpus(spark, data_dir))


LOOP_TABLE_SQL = rf"""
SELECT repo_key, path, line_no, (strpos(line, 'for') - 1)::INT AS for_col
FROM ({CODE_LINES_SQL}) WHERE regexp_matches(line, '^[\x00-\x20]*for')
"""


def loop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every for-loop line with its column offset."""
    return lines.loop_table(read_corpus(spark, data_dir))
