"""Recommend packages by collaborative filtering on repository imports.

Repositories are assigned to overlapping MinHash clusters, following Das, Datar, Garg and Rajaram
(2007): each joins the clusters of its few shared packages with the lowest hashes, so more similar
repositories share more clusters. The model stores the fraction of each cluster that uses a
package, so it has a bounded number of rows per usage record. A candidate's score is the sum of its
usage rates in the repository's clusters and, with a lower weight, in the whole corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    length,
    lit,
    sequence,
    try_divide,
    xxhash64,
)

from codecensus.models.training import ModelResult
from codecensus.scaling.joins import salted_join
from codecensus.scaling.ranks import with_cumulative_weight, top_k_per_group
from codecensus.storage.scratch import materialize

NUM_RECOMMENDATIONS = 10
MIN_PACKAGES_FOR_HOLDOUT = 3
CLUSTERS_PER_REPO = 8
MIN_CLUSTER_USERS = 2
# Pseudo-count added to each cluster's size to discount noisy rates in small clusters.
SHRINKAGE = 10
CORPUS_WEIGHT = 0.25

_USAGE_KEY = ["repo_key", "package"]
# Use decimals so that sums do not depend on row order.
_SHARE_TYPE = "decimal(13,12)"


def library_recommendations(
    usage: DataFrame, k: int = NUM_RECOMMENDATIONS
) -> ModelResult:
    """Hold out one package per repository, recommend from the rest, and measure the hit rate.

    The evaluation is ``(hiding_repos, hit_rate, baseline_hit_rate)``; the baseline recommends the
    most popular packages.
    """
    ranked = with_cumulative_weight(
        materialize(usage), ["repo_key"], ["package"], lit(1)
    )
    n_packages = col("group_weight")
    is_holdout = (n_packages >= MIN_PACKAGES_FOR_HOLDOUT) & (
        col("weight_before") == length("repo_key") % n_packages
    )
    split = materialize(ranked.select(*_USAGE_KEY, is_holdout.alias("is_hidden")))
    training = split.filter(~col("is_hidden")).select(*_USAGE_KEY)
    holdout = split.filter("is_hidden").select(*_USAGE_KEY)

    popular = materialize(recommend_most_popular(training, k))
    recommendations = materialize(_rank_recommendations(training, popular, k))
    evaluation = (
        holdout.join(recommendations.select(*_USAGE_KEY, "score"), _USAGE_KEY, "left")
        .join(popular, _USAGE_KEY, "left")
        .agg(
            count("*").alias("hiding_repos"),
            try_divide(count("score"), count("*")).alias("hit_rate"),
            try_divide(count("popularity"), count("*")).alias("baseline_hit_rate"),
        )
    )
    return ModelResult(recommendations, evaluation)


def recommend(usage: DataFrame, k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Fit on all ``usage`` and return the top ``k`` ``(repo_key, place, package, score)`` per repo."""
    usage = materialize(usage)
    return _rank_recommendations(usage, recommend_most_popular(usage, k), k)


def recommend_most_popular(usage: DataFrame, k: int) -> DataFrame:
    """Return ``(repo_key, package, popularity)`` for the top ``k`` packages each repo lacks."""
    counts = usage.groupBy("package").agg(count("*").alias("popularity"))
    candidates = _top_candidates(
        usage.groupBy("repo_key").count(), counts, [], "popularity", k
    )
    unused = candidates.join(usage, _USAGE_KEY, "left_anti")
    return top_k_per_group(unused, ["repo_key"], ["weight_before"], k).select(
        *_USAGE_KEY, "popularity"
    )


def _top_candidates(
    repos: DataFrame, packages: DataFrame, group_cols: list[str], score_col: str, k: int
) -> DataFrame:
    """Join each of ``repos`` to the top ``count + k`` ``packages`` in its group.

    For a repository with ``count`` packages, these always include the top ``k`` it does not use.
    """
    ranking = with_cumulative_weight(
        packages, group_cols, [desc(score_col), "package"], lit(1)
    )
    ranks = explode(sequence(lit(0), col("count") + k - 1)).alias("weight_before")
    repo_ranks = repos.select("repo_key", *group_cols, ranks)
    return salted_join(
        repo_ranks, ranking, [*group_cols, "weight_before"], ["repo_key"]
    )


def _rank_recommendations(usage: DataFrame, popular: DataFrame, k: int) -> DataFrame:
    members, shares = fit_cluster_model(usage)
    repos = materialize(usage.groupBy("repo_key").count())
    corpus_share = (CORPUS_WEIGHT * col("popularity") / max(repos.count(), 1)).cast(
        _SHARE_TYPE
    )
    candidates = (
        _top_candidates(
            members.join(repos, "repo_key"), shares, ["cluster"], "share", k
        )
        .unionByName(
            popular.withColumn("share", corpus_share), allowMissingColumns=True
        )
        .groupBy(*_USAGE_KEY)
        .agg(F.sum("share").alias("score"))
        .join(usage, _USAGE_KEY, "left_anti")
    )
    order_by = [desc("score"), "package"]
    return top_k_per_group(candidates, ["repo_key"], order_by, k).select(
        "repo_key", "place", "package", col("score").cast("double")
    )


def fit_cluster_model(usage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ``(repo_key, cluster)`` and ``(cluster, package, share)`` from materialized ``usage``."""
    shared_packages = (
        usage.groupBy("package").count().filter(col("count") >= MIN_CLUSTER_USERS)
    )
    eligible = salted_join(
        usage, shared_packages, ["package"], ["repo_key"], "left_semi"
    )
    min_hashes = top_k_per_group(
        eligible, ["repo_key"], [xxhash64("package")], CLUSTERS_PER_REPO
    )
    members = materialize(
        min_hashes.select("repo_key", col("package").alias("cluster"))
    )
    user_counts = materialize(
        salted_join(usage, members, ["repo_key"], ["package"])
        .groupBy("cluster", "package")
        .agg(count("*").alias("users"))
        .filter(col("users") >= MIN_CLUSTER_USERS)
    )
    share = (col("users") / (col("count") + SHRINKAGE)).cast(_SHARE_TYPE)
    with_sizes = salted_join(
        user_counts, members.groupBy("cluster").count(), ["cluster"], ["package"]
    )
    return members, materialize(
        with_sizes.select("cluster", "package", share.alias("share"))
    )
