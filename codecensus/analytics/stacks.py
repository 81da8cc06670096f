"""Package co-occurrence analysis. ``usages`` holds the distinct ``(repo_key, package)`` pairs."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode_outer,
    flatten,
    lit,
    nvl2,
    size,
    sort_array,
    when,
)

from codecensus.scaling.joins import fan_out_join, lookup_join, salted_join
from codecensus.scaling.ranks import top_k_per_group
from codecensus.storage.scratch import materialize

MIN_REPOS = 3
MIN_SUPPORT = Fraction(1, 200)
MAX_SET_SIZE = 4
# A repository with more packages than this is considered wide.
MAX_NARROW_PACKAGES = 50

_USAGE_KEY = ["repo_key", "package"]


def find_frequent_pairs(
    usages: DataFrame,
    min_repos: int = MIN_REPOS,
    max_narrow_packages: int = MAX_NARROW_PACKAGES,
) -> DataFrame:
    """Return ``(package_a, package_b, repos_both, repos_a, repos_b)`` for frequent package pairs.

    A pair is frequent if at least ``min_repos`` repositories use it. Counts are exact, but to avoid
    expanding a very wide repository into all its pairs, each package excludes up to
    ``min_repos - 1`` of its widest repositories from the self-join. A frequent pair occurs in more
    repositories than that, so it is still found in a narrower one. The excluded repositories are
    then checked for the candidate pairs only. ``usages`` should be materialized.
    """
    packages = materialize(
        _find_frequent_packages(usages, min_repos, max_narrow_packages)
    )
    included_usages = materialize(
        salted_join(usages, packages, ["package"], ["repo_key"])
        .filter(~array_contains("aside", col("repo_key")))
        .select(*_USAGE_KEY)
    )
    left = included_usages.toDF("repo_key", "package_a")
    right = included_usages.toDF("repo_key", "package_b")
    excluded_repos = array_union("aside_a", "aside_b")
    candidates = materialize(
        fan_out_join(left, right, ["repo_key"], ["package_a"])
        .filter(col("package_a") < col("package_b"))
        .groupBy("package_a", "package_b")
        .agg(count("*").alias("repos_paired"))
    )
    for side, other_side in ("ab", "ba"):
        package_stats = packages.toDF(
            f"package_{side}", f"repos_{side}", f"aside_{side}"
        )
        candidates = lookup_join(
            candidates, package_stats, [f"package_{side}"], [f"package_{other_side}"]
        )

    is_known_to_have_a = array_contains("aside_a", col("repo_key"))
    other_package = when(is_known_to_have_a, col("package_b")).otherwise(
        col("package_a")
    )
    # A pair with no excluded repositories matches nothing; a per-pair join key avoids skew.
    lookup_package = nvl2("repo_key", other_package, concat("package_a", "package_b"))
    return (
        candidates.filter(col("repos_paired") + size(excluded_repos) >= min_repos)
        .withColumn("repo_key", explode_outer(excluded_repos))
        .withColumn("package", lookup_package)
        .join(usages.withColumn("has_both", lit(True)), _USAGE_KEY, "left")
        .groupBy("package_a", "package_b", "repos_a", "repos_b")
        .agg((F.max("repos_paired") + count("has_both")).alias("repos_both"))
        .filter(col("repos_both") >= min_repos)
        .select("package_a", "package_b", "repos_both", "repos_a", "repos_b")
    )


def _find_frequent_packages(
    usages: DataFrame, min_repos: int, max_narrow_packages: int
) -> DataFrame:
    """Return ``(package, repos, aside)`` for packages in at least ``min_repos`` repositories."""
    wide_repos = (
        usages.groupBy("repo_key")
        .agg(count("*").alias("width"))
        .filter(col("width") > max_narrow_packages)
    )
    wide_usages = salted_join(usages, wide_repos, ["repo_key"], ["package"])
    excluded_repos = (
        top_k_per_group(
            wide_usages, ["package"], [desc("width"), "repo_key"], min_repos - 1
        )
        .groupBy("package")
        .agg(collect_list("repo_key").alias("aside"))
    )
    return (
        usages.groupBy("package")
        .agg(count("*").alias("repos"))
        .filter(col("repos") >= min_repos)
        .join(excluded_repos, "package", "left")
        .withColumn("aside", coalesce("aside", array()))
    )


def compute_library_cooccurrence(
    usages: DataFrame, min_repos: int = MIN_REPOS
) -> DataFrame:
    """Return ``find_frequent_pairs`` with ``lift``, the ratio of observed to expected frequency."""
    usages = materialize(usages)
    repo_count = usages.select(count_distinct("repo_key")).scalar()
    lift = col("repos_both") / col("repos_a") * repo_count / col("repos_b")
    return find_frequent_pairs(usages, min_repos).withColumn("lift", lift)


def find_frequent_library_sets(
    usages: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_repos: int = MIN_REPOS,
    max_size: int = MAX_SET_SIZE,
) -> DataFrame:
    """Return ``(packages, set_size, repos, support)`` for frequent sets of two or more packages.

    Infrequent packages are dropped before the rest are collected per repository, which bounds the
    largest basket by the mean basket size divided by ``min_support``. Mining uses PrefixSpan
    because, unlike FP-growth, it can stop at ``max_size``: a few forks with 40 packages in
    common would otherwise produce 2**40 frequent itemsets.
    """
    usages = materialize(usages)
    repo_count = usages.select("repo_key").distinct().count()
    min_count = max(min_repos, math.ceil(repo_count * min_support))
    frequent_packages = (
        usages.groupBy("package")
        .count()
        .filter(col("count") >= min_count)
        .select("package")
    )
    baskets = materialize(
        salted_join(usages, frequent_packages, ["package"], ["repo_key"], "left_semi")
        .groupBy("repo_key")
        .agg(array(collect_list("package")).alias("sequence"))
    )
    # PrefixSpan rounds support * basket count up; subtracting 0.5 makes that exactly min_count.
    adjusted_support = (min_count - 0.5) / max(baskets.count(), min_count)
    prefix_span = PrefixSpan(minSupport=adjusted_support, maxPatternLength=max_size)
    packages = sort_array(flatten("sequence"))
    return (
        prefix_span.findFrequentSequentialPatterns(baskets)
        .filter(size(packages) > 1)
        .select(
            array_join(packages, ",").alias("packages"),
            size(packages).alias("set_size"),
            col("freq").alias("repos"),
            (col("freq") / repo_count).alias("support"),
        )
    )
