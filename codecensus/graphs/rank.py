"""PageRank with a fixed number of iterations."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from codecensus.scaling.joins import HotKeys
from codecensus.storage.scratch import ScratchTables, materialize, scratch_tables

_STEPS_PER_CHECKPOINT = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return ``(node, score)`` per distinct node. Dangling nodes distribute their score uniformly.

    In each iteration every node receives the same base score, and the remaining mass propagates
    along edges. The final score is therefore the sum over ``k`` of the base score from ``k``
    iterations earlier times the weight of length-``k`` walks ending at the node. Walk weights need
    no global aggregation between iterations and quickly become sparse. The base scores are derived
    afterwards from the constraint that scores sum to 1.
    """
    node_count = max(nodes.count(), 1)
    with scratch_tables(nodes.sparkSession, "links") as store:
        walk_weights = _compute_walk_weights(nodes, edges, iterations, damping, store)
    weight_by_length = dict(walk_weights.groupBy("length").sum("weight").collect())

    base_scores = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            base * weight_by_length.get(k, 0.0) for k, base in enumerate(base_scores, 1)
        )
        base_scores.insert(0, (1 - propagated_mass) / node_count)

    score = F.sum(col("weight") * lit(base_scores)[col("length")])
    return walk_weights.groupBy("node").agg(score.alias("score"))


def _compute_walk_weights(
    nodes: DataFrame,
    edges: DataFrame,
    max_length: int,
    damping: float,
    store: ScratchTables,
) -> DataFrame:
    """Return ``(node, weight, length)`` per end node and walk length, starting all nodes at 1."""
    transition_weights = edges.groupBy("src").agg((damping / count("*")).alias("share"))
    hot_keys = HotKeys(edges, ["src"]).counted_once()
    # Each iteration's result is both materialized and joined. Spark reuses it only if the two
    # plans are identical, so apply the null filters that the join would infer to both up front.
    weighted_edges = store(hot_keys.join(edges, transition_weights, ["dst"])).filter(
        col("src").isNotNull() & col("dst").isNotNull()
    )
    weights = nodes.select("node", lit(1.0).alias("weight"), lit(0).alias("length"))
    checkpoints = [weights]
    for lengths in batched(range(1, max_length + 1), _STEPS_PER_CHECKPOINT):
        step_weights = []
        for _ in lengths:
            weights = (
                hot_keys.join(
                    weighted_edges, weights.withColumnRenamed("node", "src"), ["dst"]
                )
                .groupBy(col("dst").alias("node"), (col("length") + 1).alias("length"))
                .agg(F.sum(col("weight") * col("share")).alias("weight"))
            )
            step_weights.append(weights)
        checkpoints.append(materialize(reduce(DataFrame.unionByName, step_weights)))
        weights = checkpoints[-1].filter(col("length") == lengths[-1])
    return reduce(DataFrame.unionByName, checkpoints)
