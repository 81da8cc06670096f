"""Metric distributions across the repositories that contain code."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    length,
    lit,
    size,
    stddev_pop,
    struct,
    transform,
    when,
)

from codecensus.functions import files as file_rules
from codecensus.functions.metrics import duplication_percent, mean_or_zero
from codecensus.operators.lines import filter_python_files, split_files
from codecensus.operators.metrics import with_file_counters
from codecensus.operators.totals import sum_files
from codecensus.scaling.ranks import rank_with_ties, with_cumulative_weight
from codecensus.storage.scratch import materialize

NUMERIC_METRICS = (
    "numberOfLines",
    "nestingFactor",
    "codeDuplication",
    "averageParameters",
    "averageVariables",
)
PERCENTS = (25, 50, 75, 90, 99)

_DIGIT_BASE = 10**18


def compute_numeric_metrics(files: DataFrame) -> DataFrame:
    """Return materialized totals and ``NUMERIC_METRICS`` (as doubles) per repository with code."""
    totals = materialize(sum_files(with_file_counters(filter_python_files(files))))
    metrics = {
        name: mean_or_zero(*fraction) for name, fraction in _metric_fractions().items()
    }
    duplication = duplication_percent(col("code_lines"), col("distinct_lines"))
    metrics["codeDuplication"] = duplication.cast("double")
    return totals.filter(col("code_lines") > 0).withColumns(metrics)


def corpus_metric_summary(files: DataFrame) -> DataFrame:
    """Return count, mean, standard deviation, min, exact median and max of each numeric metric."""
    values = compute_numeric_metrics(files).unpivot(
        "repo_key", NUMERIC_METRICS, "metric", "value"
    )
    ranked = with_cumulative_weight(values, ["metric"], ["value", "repo_key"], lit(1))
    is_median_row = F.abs(2 * col("weight_before") + 1 - col("group_weight")) <= 1
    # Add a null placeholder row per metric so that every metric appears even for an empty corpus.
    metric_names = files.sparkSession.range(1).select(
        explode(lit(list(NUMERIC_METRICS)))
    )
    return (
        ranked.unionByName(metric_names.toDF("metric"), allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            count("value").alias("repos"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            avg(when(is_median_row, col("value"))).alias("median_value"),
            F.max("value").alias("max_value"),
        )
    )


def metric_percentile_ranks(files: DataFrame) -> DataFrame:
    """Compute each repository's percentile rank for every numeric metric.

    Returns ``(repo_key, metric, metric_value, percentile)``, where ``percentile`` is the
    percentage of other repositories with a lower value.
    """
    metric_structs = [
        struct(
            lit(name).alias("metric"),
            col(name).alias("metric_value"),
            numerator.alias("numerator"),
            greatest(denominator, lit(1)).cast("bigint").alias("denominator"),
        )
        for name, (numerator, denominator) in _metric_fractions().items()
    ]
    sort_keys = _long_division(col("numerator"), col("denominator"))
    values = compute_numeric_metrics(files).select(
        "repo_key", inline(array(*metric_structs))
    )
    ranked = rank_with_ties(
        values.withColumns(sort_keys), ["metric"], list(sort_keys), ["repo_key"]
    )
    percentile = mean_or_zero(100 * col("rows_below"), col("group_rows") - 1)
    return ranked.select(
        "repo_key", "metric", "metric_value", percentile.alias("percentile")
    )


def compute_corpus_quantiles(
    files: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute quantiles of file size, line length and parameter count.

    Returns ``(measure, percent, samples, estimate)``. The measures are small integers, so their
    histogram is as compact as a quantile sketch and gives exact results.
    """
    measures = {
        "file_code_lines": array(size("code")),
        "line_length": transform("code", lambda line: length(line)),
        "params": file_rules.parameter_counts(col("lines")),
    }
    histogram = materialize(
        split_files(filter_python_files(files))
        .withColumns(measures)
        .unpivot([], list(measures), "measure", "values")
        .select("measure", explode_outer("values").alias("value"))
        .filter(col("value").isNotNull())
        .groupBy("measure", "value")
        .count()
    )
    count_below = col("weight_before")
    sample_count = col("group_weight")
    threshold = col("percent") * sample_count
    return (
        with_cumulative_weight(histogram, ["measure"], ["value"], col("count"))
        .withColumn("percent", explode(lit(list(percentiles))))
        .filter(
            (100 * count_below < threshold)
            & (threshold <= 100 * (count_below + col("count")))
        )
        .select("measure", "percent", sample_count, col("value").cast("bigint"))
        .toDF("measure", "percent", "samples", "estimate")
    )


def _metric_fractions() -> dict[str, tuple[Column, Column]]:
    """Return the integer numerator and denominator of each numeric metric."""
    code_lines = col("code_lines")
    return {
        "numberOfLines": (code_lines, lit(1)),
        "nestingFactor": (col("nesting_score"), col("python_files")),
        "codeDuplication": (100 * (code_lines - col("distinct_lines")), code_lines),
        "averageParameters": (col("params"), col("definitions")),
        "averageVariables": (col("assignments"), col("physical_lines")),
    }


def _long_division(numerator: Column, denominator: Column) -> dict[str, Column]:
    """Divide to 36 decimal places to distinguish fractions that would be equal as doubles."""
    quotient_parts, remainder = {}, numerator
    for name in ("whole", "first_decimals", "next_decimals"):
        quotient_parts[name] = call_function("div", remainder, denominator)
        remainder = (remainder % denominator).cast("decimal(19,0)") * _DIGIT_BASE
    return quotient_parts
