"""Read text files with line numbers, which Spark's text reader does not provide."""

import io
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
)

from codecensus.scaling.expansion import flat_map_rows, repartition_by_row_count
from codecensus.scaling.ranks import with_cumulative_weight
from codecensus.storage.filesystem import FileSystem
from codecensus.storage.scratch import materialize

_SPLIT_KEY = ["file", "split_start"]
_LINES_SCHEMA = "file STRING, split_start BIGINT, row_id BIGINT, line_text STRING"

# Non-data files created by writers: commit markers, checksums and in-progress output.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|(_started_|_committed_|_staging-|\.spark-staging-).*"
    r"|\..*\.crc|.*\._COPYING_",
    re.DOTALL,
)
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)


def read_numbered_lines(spark: SparkSession, path: str, file_id_col: str) -> DataFrame:
    """Read all data files under ``path``, even hidden, as ``(<file_id_col>, line_no, line_text)``.

    Files are numbered from 1 in path order, and lines from 1 within each file. Lines are numbered
    per input split and offset by the line counts of the preceding splits, so large files are
    still read in parallel.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        make_valid_utf8("value").alias("line_text"),
    )
    if hidden_files := _list_hidden_files(spark, path):
        uris_df = repartition_by_row_count(
            spark.createDataFrame(pa.table({"uri": hidden_files})), len(hidden_files), 1
        )
        raw_df = raw_df.union(flat_map_rows(uris_df, _read_lines, _LINES_SCHEMA))
    lines_df = materialize(raw_df.withColumn("file", _strip_scheme(col("file"))))

    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split_start")
    )
    splits_df = (
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("lines"))
        .withColumn("lines_before", cumulative_lines - col("lines"))
    )
    is_first_split = (col("lines_before") == 0).cast("bigint")
    return lines_df.join(
        with_cumulative_weight(splits_df, [], _SPLIT_KEY, is_first_split), _SPLIT_KEY
    ).select(
        (col("weight_before") + is_first_split).alias(file_id_col),
        (col("lines_before") + col("row_id") - col("first_row_id") + 1).alias(
            "line_no"
        ),
        "line_text",
    )


def _list_hidden_files(spark: SparkSession, path: str) -> list[str]:
    """List the data files that Spark skips because the file or a parent directory is hidden."""
    files = FileSystem(spark, path).walk(path, skip=_METADATA_FILE_PATTERN.fullmatch)
    return [
        uri for uri, parts in files if any(map(_HIDDEN_FILE_PATTERN.fullmatch, parts))
    ]


def _read_lines(uri: str) -> Iterator[tuple]:
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    with io.TextIOWrapper(fs.open_input_stream(path), "utf-8-sig", "replace") as lines:
        for row_id, line in enumerate(lines):
            yield uri, 0, row_id, line.removesuffix("\n")


def _strip_scheme(uri: Column) -> Column:
    return regexp_replace(uri, "^[^/]*/+", "")
