"""Code duplication at the line, block and cross-repository level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    explode_outer,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from codecensus.functions import arrays
from codecensus.functions.digests import hash128
from codecensus.operators.lines import FILE_KEY, filter_python_files, split_files
from codecensus.scaling.ranks import top_k_per_group

TOP_LINES = 5
BLOCK_LINES = 4


def most_repeated_lines(files: DataFrame, k: int = TOP_LINES) -> DataFrame:
    """Find the ``k`` most repeated lines in each repository.

    Returns ``(repo_key, place, line, occurrences, files)``.
    """
    repeated_lines = (
        split_files(filter_python_files(files))
        .select("repo_key", inline(arrays.value_counts(col("code"))))
        .groupBy("repo_key", col("value").alias("line"))
        .agg(F.sum("copies").alias("occurrences"), count("*").alias("files"))
        .filter(col("occurrences") > 1)
    )
    top_lines = top_k_per_group(
        repeated_lines, ["repo_key"], [desc("occurrences"), "line"], k
    )
    return top_lines.select("repo_key", "place", "line", "occurrences", "files")


def duplicate_blocks(files: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return ``(repo_key, path, line_no, occurrences, files)`` for each duplicated code block.

    Blocks are sliding windows that skip non-code lines. ``path`` and ``line_no`` locate the
    block's first occurrence in its repository.
    """
    code = col("code")
    blocks = transform(
        arrays.range_from_one(size(code) - block_lines + 1),
        lambda start: concat_ws(
            "\n", *(code[start + offset - 1] for offset in range(block_lines))
        ),
    )

    def locate_blocks(line_numbers: Column) -> Column:
        return transform(
            arrays.value_counts(blocks),
            lambda block: block.withField(
                "line_no", element_at(line_numbers, block["first_at"])
            ),
        )

    line_numbers = arrays.find_positions(col("code_in_place"), isnotnull)
    return (
        split_files(filter_python_files(files))
        .select(*FILE_KEY, inline(arrays.let(line_numbers, locate_blocks)))
        .withColumn("block", hash128(col("value")))
        .groupBy("block.high", "block.low", "repo_key")
        .agg(
            F.min(struct("path", "line_no")).alias("first"),
            F.sum("copies").alias("occurrences"),
            count("*").alias("files"),
        )
        .filter(col("occurrences") > 1)
        .select("repo_key", "first.*", "occurrences", "files")
    )


def cross_repo_duplication(files: DataFrame) -> DataFrame:
    """Count the code lines of each repository that also appear in another repository.

    Returns ``(repo_key, numberOfLines, shared_lines, shared_percent)``. The count is derived by
    subtracting the *unshared* lines from the total. These belong to a single repository, so one
    aggregation by line text finds them, which avoids joining boilerplate lines back to the
    millions of repositories that contain them.
    """
    line = col("line")
    # Append one sentinel row per file, with a null line, to carry the file's code line count.
    weighted_lines = (
        split_files(files)
        .select(
            "repo_key",
            size("code").alias("size"),
            _append_null(col("code")).alias("lines"),
        )
        .select("repo_key", "size", explode_outer("lines").alias("line"))
        .withColumn("weight", when(line.isNull(), col("size")).otherwise(1))
    )
    # Group by the hash first: this is a sort-based aggregation, and most lines start with spaces.
    single_repo_lines = (
        weighted_lines.groupBy(
            xxhash64(line), line, when(line.isNull(), col("repo_key"))
        )
        .agg(
            F.min("repo_key").alias("repo_key"),
            F.max("repo_key").alias("last_repo_key"),
            F.sum("weight").alias("weight"),
        )
        .filter(col("repo_key") == col("last_repo_key"))
    )
    total_lines = F.sum(when(line.isNull(), col("weight")))
    shared_lines = total_lines - F.sum(when(line.isNull(), 0).otherwise(col("weight")))
    return single_repo_lines.groupBy("repo_key").agg(
        total_lines.alias("numberOfLines"),
        shared_lines.alias("shared_lines"),
        try_divide(shared_lines * 100, total_lines).alias("shared_percent"),
    )


def _append_null(values: Column) -> Column:
    return concat(values, array(lit(None)))
