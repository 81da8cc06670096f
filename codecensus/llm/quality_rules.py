"""Rule-based quality filtering of documents and their hosts.

If most of a host's documents fail the rules, the rest are probably low quality too. Failure rates
are noisy for small hosts, so they are shrunk towards the mean across hosts (empirical Bayes).
"""

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    split,
    var_samp,
    zeroifnull,
)

from codecensus.llm.arrays import (
    sum_runs,
    struct_array,
    make_text_udf,
    limit_arrow_batch_size,
)
from codecensus.llm.words import WHITE_SPACE, WORD_PATTERN, split_words
from codecensus.scaling.joins import lookup_join
from codecensus.storage.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8

# Measured in documents. The cap stops the prior from dominating when all hosts have similar rates.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1_000.0

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityThresholds(NamedTuple):
    min_words: int = 20
    max_repeated_word_percent: int = 30
    max_symbol_percent: int = 10
    max_repeated_line_percent: int = 30
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    mean: float
    strength: float


def evaluate_quality_rules(
    docs: DataFrame, host: Column, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``doc_id``, ``host``, the ``METRIC_COLUMNS`` of the full text and these results.

    - ``base_failed``: the document is too short or too repetitive, and is never kept.
    - ``rule_failed``: ``base_failed``, or too many symbols or duplicate lines. Penalizes the host.
    - ``host_failure_rate``: the posterior mean of the host's ``rule_failed`` rate.
    - ``kept``: not ``base_failed``, and the host's rate does not exceed the threshold.

    A null or empty text gets 0 for every metric and fails. Documents without a host have a null
    rate and are evaluated individually. Duplicate rows are counted separately. The texts are read
    once and are not shuffled.
    """
    metrics_df = materialize(
        _with_failure_flags(_compute_document_metrics(docs, host), thresholds)
    )
    host_rates_df = materialize(
        estimate_host_failure_rates(metrics_df).select("host", "host_failure_rate")
    )
    host_passes = zeroifnull("host_failure_rate") <= thresholds.max_host_failure_rate
    return lookup_join(
        metrics_df, host_rates_df, ["host"], ["doc_id", "word_chars"], "left"
    ).select(
        *metrics_df.columns,
        "host_failure_rate",
        (~col("base_failed") & host_passes).alias("kept"),
    )


def estimate_host_failure_rates(rule_results_df: DataFrame) -> DataFrame:
    """Aggregate ``(host, rule_failed)`` into ``(host, n_docs, n_failed, host_failure_rate)``."""
    host_counts_df = materialize(
        rule_results_df.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("n_docs"), count_if("rule_failed").alias("n_failed"))
    )
    prior = fit_prior(host_counts_df)
    rate = (col("n_failed") + prior.mean * prior.strength) / (
        col("n_docs") + prior.strength
    )
    return host_counts_df.withColumn("host_failure_rate", rate)


def fit_prior(host_counts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to the hosts' true failure rates using the method of moments.

    Hosts are weighted equally so that a large one cannot dominate. Sampling variance is subtracted
    from the observed variance. If it cannot be separated from the between-host variance, the
    minimum prior strength is used.
    """
    rate = col("n_failed") / col("n_docs")
    moments_df = host_counts_df.agg(avg(rate), var_samp(rate), avg(1 / col("n_docs")))
    mean, variance, sampling_factor = moments_df.first()
    if variance is None or mean in (0, 1) or sampling_factor == 1:
        return BetaPrior(mean or 0.0, MIN_PRIOR_STRENGTH)
    correlation = (variance / (mean * (1 - mean)) - sampling_factor) / (
        1 - sampling_factor
    )
    strength = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_STRENGTH
    return BetaPrior(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))


def _compute_document_metrics(docs: DataFrame, host: Column) -> DataFrame:
    limit_arrow_batch_size(docs)
    word_metrics_udf = make_text_udf(
        _compute_word_metrics,
        "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_repeat_words BIGINT",
    )
    all_lines = split(coalesce("text", lit("")), "\n")
    return docs.select(
        "doc_id",
        host.alias("host"),
        word_metrics_udf("text").alias("words"),
        F.filter(all_lines, lambda line: line.rlike(WORD_PATTERN)).alias("lines"),
    ).select(
        "doc_id",
        "host",
        "words.*",
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
    )


def _with_failure_flags(
    metrics_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    is_repetitive = exceeds_percent(
        "n_repeat_words", thresholds.max_repeated_word_percent, "n_words"
    )
    base_failed = (col("n_words") < thresholds.min_words) | is_repetitive
    rule_failed = (
        base_failed
        | exceeds_percent("n_symbols", thresholds.max_symbol_percent, "word_chars")
        | exceeds_percent(
            "n_dup_lines", thresholds.max_repeated_line_percent, "n_lines"
        )
    )
    failure_flags = base_failed.alias("base_failed"), rule_failed.alias("rule_failed")
    return metrics_df.select("doc_id", "host", *METRIC_COLUMNS, *failure_flags)


def _compute_word_metrics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, WHITE_SPACE)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()
    return struct_array(
        n_words=words.counts,
        word_chars=sum_runs(lengths[words.codes], words.bounds),
        n_symbols=sum_runs(symbol_counts[words.codes], words.bounds),
        n_repeat_words=sum_runs(
            words.repeated_windows(REPEAT_WINDOW_WORDS), words.bounds
        ),
    )
