"""Approximate metrics from mergeable sketches, for when shuffling every line is too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from codecensus.functions import arrays
from codecensus.functions import files as file_rules
from codecensus.operators.lines import (
    FILE_KEY,
    code_lines,
    filter_python_files,
    split_files,
)

# 2**14 registers give HyperLogLog a standard error of 0.8%; small cardinalities are nearly exact.
HLL_PRECISION = 14
COMMON_LINE_SHARE = 1 / 1000
LIBRARY_SUMMARY_SCHEMA = (
    "library STRING, import_lines BIGINT, repo_sketch BINARY, file_sketch BINARY"
)

_MERGE_GROUPS = 256


def approx_code_duplication(files: DataFrame) -> DataFrame:
    """Estimate ``(level, repo_key, numberOfLines, distinct_lines, codeDuplication)``.

    The result has a ``repo`` row for each repository with code, and an ``all`` row for the corpus.
    """
    sketches = (
        code_lines(files)
        .select("repo_key", xxhash64("line").alias("line_hash"))
        .groupBy("repo_key")
        .agg(count("*").alias("lines"), _hll_sketch("line_hash").alias("sketch"))
    )
    line_count = col("numberOfLines")
    distinct_count = col("distinct_lines")
    return (
        sketches.rollup("repo_key")
        .agg(
            F.sum("lines").alias("numberOfLines"),
            _estimate_distinct_count("sketch", at_most=F.sum("lines")).alias(
                "distinct_lines"
            ),
        )
        .select(
            when(col("repo_key").isNull(), "all").otherwise("repo").alias("level"),
            coalesce("repo_key", lit("")).alias("repo_key"),
            line_count,
            distinct_count,
            ((line_count - distinct_count) * 100 / line_count).alias("codeDuplication"),
        )
    )


def approx_common_lines(
    files: DataFrame, min_share: float = COMMON_LINE_SHARE
) -> DataFrame:
    """Estimate ``(line, occurrences)`` for each line that exceeds ``min_share`` of all code lines.

    Each task builds a frequent-items sketch, and the sketches are merged in two stages. They are
    sized to keep the count error below a quarter of ``min_share``. Filtering at three quarters of
    ``min_share`` therefore misses nothing above it and includes nothing below half of it.
    """
    max_items_tracked = round(10 / min_share)
    top_k = round(2 / min_share)
    merged = (
        code_lines(files)
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .agg(
            expr(f"approx_top_k_accumulate(line, {max_items_tracked})").alias("sketch"),
            count("*").alias("lines"),
        )
        # Group by a constant so empty input yields no rows; merging zero sketches would fail.
        .groupBy(lit("corpus"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("lines").alias("lines"),
        )
    )
    return (
        merged.select("lines", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= col("lines") * 0.75 * min_share)
        .select(col("item").alias("line"), col("count").alias("occurrences"))
    )


def library_summaries(files: DataFrame) -> DataFrame:
    """Build ``LIBRARY_SUMMARY_SCHEMA`` rows that can be stored and merged across file batches."""
    library_counts = arrays.value_counts(file_rules.imported_libraries(col("code")))
    return (
        split_files(filter_python_files(files))
        .select(*FILE_KEY, library_counts.alias("libraries"))
        .select(
            xxhash64("repo_key").alias("repo"),
            xxhash64(*FILE_KEY).alias("file"),
            inline_outer("libraries"),
        )
        .filter(col("value").isNotNull())
        .groupBy(col("value").alias("library"))
        .agg(
            F.sum("copies").alias("import_lines"),
            _hll_sketch("repo").alias("repo_sketch"),
            _hll_sketch("file").alias("file_sketch"),
        )
    )


def estimate_library_usage(summaries: DataFrame) -> DataFrame:
    """Merge any number of ``library_summaries`` into ``(library, import_lines, repos, files)``."""
    import_lines = F.sum("import_lines")
    return summaries.groupBy("library").agg(
        import_lines.alias("import_lines"),
        _estimate_distinct_count("repo_sketch", at_most=import_lines).alias("repos"),
        _estimate_distinct_count("file_sketch", at_most=import_lines).alias("files"),
    )


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, HLL_PRECISION)


def _estimate_distinct_count(sketch_column: str, at_most: Column) -> Column:
    estimate = hll_sketch_estimate(hll_union_agg(sketch_column))
    return greatest(lit(1), least(estimate, at_most))
