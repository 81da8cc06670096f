"""Quality metrics match hand-computed values, and host filtering accounts for sample size."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from codecensus.llm import quality_rules
from tests.llm.corpus import TEXTS_SCHEMA, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, create_df

EIGHT_WORDS = "a b c d e f g h"

# text: (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)
EXPECTED_METRICS = {
    None: (0, 0, 0, 0, 0, True),
    "": (0, 0, 0, 0, 0, True),
    " \n \n\t\x0b": (0, 0, 0, 0, 0, True),
    "\u00e9\U0001f600\u00a0x <#>|": (2, 8, 4, 0, 0, True),
    "a\nb\na\na \n\n\na": (5, 5, 0, 2, 0, True),
    "a " * 8: (8, 8, 0, 0, 0, True),
    "a " * 9: (9, 9, 0, 0, 9, True),
    f"{EIGHT_WORDS} x {EIGHT_WORDS} y {EIGHT_WORDS.upper()}": (26, 26, 0, 0, 16, True),
    f"{EIGHT_WORDS} {' '.join(map(str, range(10, 48)))} {EIGHT_WORDS}": (
        54,
        92,
        0,
        0,
        16,
        False,
    ),
    f"{EIGHT_WORDS} {' '.join(map(str, range(10, 47)))} {EIGHT_WORDS}": (
        53,
        90,
        0,
        0,
        16,
        True,
    ),
    " ".join(map(str, range(100_000, 400_000))): (300_000, 1_800_000, 0, 0, 0, False),
}


def apply_quality_rules(spark, rows):
    docs_df = with_conflicting_columns(
        create_df(spark, rows, f"{TEXTS_SCHEMA}, site STRING")
    )
    return quality_rules.evaluate_quality_rules(docs_df, col("site"))


def create_hosts_df(spark, counts):
    return create_df(spark, counts, "n_docs BIGINT, n_failed BIGINT")


def test_metrics_for_edge_case_and_duplicate_rows(spark):
    rows = [(i or None, text, None) for i, text in enumerate(EXPECTED_METRICS)]
    result_df = apply_quality_rules(spark, rows * 2).select(
        "doc_id", *quality_rules.METRIC_COLUMNS, "base_failed", "kept"
    )
    expected = [
        (doc_id, *EXPECTED_METRICS[text], not EXPECTED_METRICS[text][-1])
        for doc_id, text, _ in rows
    ]
    assert_same_rows(result_df, expected * 2)


def test_rejects_entire_low_quality_host_unless_sample_is_small(spark):
    counts = {f"ok{i}": (40, 2 + i % 5) for i in range(20)} | {
        "bad": (60, 54),
        "small": (3, 2),
    }
    rows = [
        (i, "too short" if i < n_failed else generate_text(i, 30), site)
        for site, (n_docs, n_failed) in (counts | {None: (50, 49)}).items()
        for i in range(n_docs)
    ]
    kept_counts_df = (
        apply_quality_rules(spark, rows).groupBy("host").agg(count_if("kept"))
    )
    expected = {site: n_docs - n_failed for site, (n_docs, n_failed) in counts.items()}
    assert dict(kept_counts_df.collect()) == expected | {"bad": 0, None: 1}


def test_fit_prior_recovers_simulated_beta_prior(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 20_000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist()
    )
    prior = quality_rules.fit_prior(create_hosts_df(spark, [*counts, (10**9, 10**9)]))
    assert prior == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    ("counts", "prior"),
    [
        ([], (0, 2)),
        ([(4, 1)], (0.25, 2)),
        ([(1, 1), (1, 0)], (0.5, 2)),
        ([(9, 0), (5, 0)], (0, 2)),
        ([(10, 1)] * 5, (0.1, 1000)),
    ],
)
def test_fit_prior_with_no_measurable_between_host_variance(spark, counts, prior):
    assert quality_rules.fit_prior(create_hosts_df(spark, counts)) == pytest.approx(
        prior
    )


def test_empty_input(spark):
    assert apply_quality_rules(spark, []).collect() == []
