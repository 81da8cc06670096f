"""Detect near-duplicate repositories, such as forks and lightly edited copies, by their code lines.

1. Hash lines to 128 bits, and deduplicate repositories with identical lines into one *set*.
2. Drop sets that have too many lines unique to one repository to be in any pair.
3. Run an exact similarity join on the remaining sets using their rarest lines (see ``set_pairs``),
   so a widely vendored library generates no candidate pairs.
4. Expand pairs of sets back into pairs of repositories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
)

from codecensus.analytics.set_pairs import ITEMS_PER_SHARD, find_similar_sets
from codecensus.functions.digests import hash128
from codecensus.operators.lines import code_lines
from codecensus.scaling.joins import fan_out_join, salted_join
from codecensus.storage.scratch import materialize

MIN_SIMILARITY = 0.8
MIN_LINES = 20


def find_similar_repos(
    files: DataFrame, min_lines: int = MIN_LINES, lines_per_shard: int = ITEMS_PER_SHARD
) -> DataFrame:
    """Return ``(repo_a, repo_b, shared_lines, similarity)`` where Jaccard similarity is >= 0.8."""
    lines = materialize(
        code_lines(files)
        .select("repo_key", hash128(col("line")).alias("line"))
        .select("repo_key", "line.high", "line.low")
        .distinct()
    )
    repos = materialize(_find_candidate_repos(lines, min_lines))
    sets = repos.groupBy("set_id", "size").agg(F.min("repo_key").alias("repo_key"))
    set_lines = materialize(
        salted_join(lines, sets, ["repo_key"], ["high"]).drop("repo_key")
    )
    similar_pairs = find_similar_sets(set_lines, MIN_SIMILARITY, lines_per_shard)
    self_pairs = sets.select("set_id", "set_id", "size", lit(1.0))
    return _expand_to_repo_pairs(similar_pairs.union(self_pairs), repos)


def _find_candidate_repos(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return ``(repo_key, set_id, size, shareable)`` for repositories that could be in a pair.

    ``shareable`` counts the lines that also occur in another repository.
    """
    # XOR is order-independent, so this 128-bit digest does not require sorting the set.
    set_id = struct(bit_xor("high").alias("high"), bit_xor("low").alias("low"))
    sizes = lines.groupBy("repo_key").agg(
        set_id.alias("set_id"), count("*").alias("size")
    )
    # Half the hash is enough: a collision only makes a line look shared, so no candidate is lost.
    unshared_counts = (
        lines.groupBy("high")
        .agg(F.min("repo_key").alias("repo_key"), count("*").alias("repos"))
        .filter(col("repos") == 1)
        .groupBy("repo_key")
        .agg(count("*").alias("private"))
    )
    return (
        sizes.filter(col("size") >= min_lines)
        .join(unshared_counts, "repo_key", "left")
        .withColumn("shareable", col("size") - coalesce("private", lit(0)))
        .filter(col("shareable") / col("size") >= MIN_SIMILARITY)
        .drop("private")
    )


def _expand_to_repo_pairs(set_pairs: DataFrame, repos: DataFrame) -> DataFrame:
    """Expand set pairs to one row per repository pair; no further similarity check is needed."""
    pairs = set_pairs
    for side in ("a", "b"):
        members = repos.select("set_id", "repo_key").toDF(f"set_{side}", f"repo_{side}")
        pairs = fan_out_join(members, pairs, [f"set_{side}"], [f"repo_{side}"])
    is_canonical_pair = (col("set_a") != col("set_b")) | (col("repo_a") < col("repo_b"))
    return pairs.filter(is_canonical_pair).select(
        least("repo_a", "repo_b").alias("repo_a"),
        greatest("repo_a", "repo_b").alias("repo_b"),
        col("shared").alias("shared_lines"),
        "similarity",
    )
