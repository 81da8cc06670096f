"""Compute all six metrics in a single pass over the file contents.

    files -> facts -> (distinct) -> partial aggregates -> totals -> metrics

Only the distinct step shuffles corpus-sized data. It is keyed by repository and line text, so
no repository is concentrated in one task. Partial aggregates and totals share the same columns
and are additive, which lets the streaming jobs merge new files into stored totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from codecensus.functions.metrics import metric_columns
from codecensus.operators.metrics import (
    COUNTERS,
    with_file_counters,
    collect_sorted_imports,
)

SUM_COLUMNS = (*COUNTERS, "distinct_lines")

TOTALS_SCHEMA = ", ".join(
    [
        "repo_key STRING",
        *(f"{name} BIGINT" for name in SUM_COLUMNS),
        "first_imports ARRAY<STRUCT<path: STRING, place: INT, library: STRING>>",
    ]
)


def file_facts(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, line, file)``, where exactly one of ``line`` and ``file`` is non-null.

    Each file produces one row per code ``line``, plus one summary row whose ``file`` struct
    holds its path, counters, libraries and bad import lines.
    """
    return _explode_facts(packed_facts(files), col("file"), ["repo_key"])


def packed_facts(files: DataFrame) -> DataFrame:
    """Return ``(repo_key, code, file)``: a compact form of ``file_facts`` with one row per file."""
    summary = struct("path", *COUNTERS, "libraries", "bad_import_lines")
    return with_file_counters(files).select("repo_key", "code", summary.alias("file"))


def aggregate_facts(distinct_facts: DataFrame) -> DataFrame:
    """Return one row of counters per file and one row of ``distinct_lines`` per repository."""
    first_imports = transform(
        "file.libraries",
        lambda library, position: struct(
            col("file.path").alias("path"),
            position.alias("place"),
            library.alias("library"),
        ),
    )
    return (
        distinct_facts.groupBy("repo_key", "file")
        .agg(count("line").alias("distinct_lines"))
        .select(
            "repo_key", "file.*", "distinct_lines", first_imports.alias("first_imports")
        )
        .drop("libraries")
    )


def aggregate_files(files: DataFrame) -> DataFrame:
    """Compute the partial aggregates for a table of files."""
    return aggregate_facts(file_facts(files).distinct())


def repo_totals(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial aggregates, previous totals or a union of both into one row per repository."""
    # Exploding repeats a row per import, so sum only the first copy to avoid double counting.
    is_first_copy = coalesce("copy", lit(0)) == 0
    return (
        partial_aggs.select(
            "*", posexplode_outer("first_imports").alias("copy", "first_import")
        )
        .groupBy("repo_key", "first_import.library")
        .agg(
            F.min("first_import").alias("first_import"),
            *(
                F.sum(when(is_first_copy, col(name))).alias(name)
                for name in SUM_COLUMNS
            ),
        )
        .groupBy("repo_key")
        .agg(
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
            collect_sorted_imports().alias("first_imports"),
        )
    )


def repo_metrics(files: DataFrame) -> DataFrame:
    """Return ``repo_key`` and the six metrics for every repository in ``files``."""
    return repo_totals(aggregate_files(files)).select("repo_key", *metric_columns())


def sum_files(
    file_counters: DataFrame,
    counter_cols: Sequence[str] = COUNTERS,
    group_cols: Sequence[str] = ("repo_key",),
) -> DataFrame:
    """Sum selected counters from ``with_file_counters`` and count ``distinct_lines`` per group.

    This is a shortcut for jobs that need the numeric metrics but not the library list.
    """
    return sum_facts(counter_facts(file_counters, counter_cols, group_cols), group_cols)


def counter_facts(
    file_counters: DataFrame, counter_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Build rows like ``file_facts``, keyed by ``group_cols`` and with only the given counters."""
    return _explode_facts(file_counters, struct("path", *counter_cols), group_cols)


def sum_facts(facts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum the counters from ``counter_facts`` and count ``distinct_lines`` per group."""
    _, *counter_cols = facts.schema["file"].dataType.names
    sum_exprs = (F.sum(f"file.{name}").alias(name) for name in counter_cols)
    return (
        facts.distinct()
        .groupBy(*group_cols)
        .agg(*sum_exprs, count("line").alias("distinct_lines"))
    )


def _explode_facts(
    file_counters: DataFrame, summary: Column, group_cols: Sequence[str]
) -> DataFrame:
    # Zipping pads the shorter array with nulls: (null, summary), (line, null), (line, null), ...
    lines = concat(array(lit(None)), "code")
    facts = arrays_zip(lines.alias("line"), array(summary).alias("file"))
    return file_counters.select(*group_cols, inline(facts))
