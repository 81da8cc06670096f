"""Mixing sources to target weights by capped water-filling, with built-in functions only.

Each source should give words in proportion to its weight, but a small source must not be
repeated endlessly. Sources are clamped at a number of epochs and their excess is shared out among
the others. A source then gives each document its whole epochs, and one more to the documents that
come first in a seeded order, until its target is met.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from codecensus.llm.rows import identity, pack_rows, unpack_rows
from codecensus.llm.words import WORD_PATTERN
from codecensus.scaling.joins import lookup_join
from codecensus.scaling.ranks import with_cumulative_weight
from codecensus.storage.scratch import materialize


class MixConfig(NamedTuple):
    weights: DataFrame  # (source, weight); repeats add up, and a source without a row weighs 0
    volume: float  # the words wanted, as a multiple of the words there are
    max_epochs: float
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``(source, weight)``: the sources by code point, null last, weigh ``cycle`` over and over."""
    sources = materialize(docs.select("source").distinct())
    numbered = with_cumulative_weight(sources, [], [asc_nulls_last("source")], lit(1))
    place = (col("weight_before") % len(cycle)).cast("int")
    return numbered.select("source", lit(list(cycle))[place].alias("weight"))


def compute_mix_counts(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies``.

    A source's words miss its target by at most half a document. If even ``max_epochs`` of every
    source are too few, that is what they give. Null is a source like any other, a null text has
    no words, and a source without words gives nothing. Rows equal in id and text each count, and
    are drawn together. The result depends on the seed but not on order or partitioning.
    """
    draws = _assign_sampling_hashes(docs, recipe.seed)
    return _with_copy_counts(draws, _build_sampling_plan(draws, recipe)).select(
        "doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The rows of ``docs``, unchanged, each as often as ``mix_counts`` says."""
    plan = _build_sampling_plan(_assign_sampling_hashes(docs, recipe.seed), recipe)
    counted = _with_copy_counts(
        pack_rows(docs, origin=_source_join_key(), draw=_sampling_hash(recipe.seed)),
        plan,
    )
    return unpack_rows(counted.select("row", explode(array_repeat(lit(0), "copies"))))


def compute_water_filling_level(sources: DataFrame, budget: float) -> float:
    """The words per unit of ``weight`` at which ``sources``, clamped at ``cap``, give ``budget``.

    Each pass clamps the sources that the level has reached and shares the rest among the others.
    """
    level, clamped_before = 0.0, -1
    while True:
        is_clamped = col("cap") <= level * col("weight")
        clamped, clamped_words, open_weight = sources.agg(
            count_if(is_clamped),
            zeroifnull(F.sum(when(is_clamped, col("cap")))),
            F.sum(when(~is_clamped, col("weight"))),
        ).first()
        if clamped == clamped_before or not open_weight:
            return level
        level = max(level, (budget - clamped_words) / open_weight)
        clamped_before = clamped


def _source_join_key() -> Column:
    """The source as a join key under which null equals null."""
    return struct(col("source").alias("source"))


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), identity())


def _assign_sampling_hashes(docs: DataFrame, seed: int) -> DataFrame:
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    columns = (
        _source_join_key().alias("origin"),
        _sampling_hash(seed).alias("draw"),
        size.alias("size"),
    )
    return materialize(docs.select("doc_id", *columns))


def _compute_source_targets(draws: DataFrame, recipe: MixConfig) -> DataFrame:
    """``(origin, source_size, target, epochs)``, where ``epochs`` counts the whole ones."""
    weights = recipe.weights.groupBy(_source_join_key().alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        draws.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        .withColumn("cap", col("source_size") * float(recipe.max_epochs))
    )
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    target = least(
        "cap",
        compute_water_filling_level(sources, recipe.volume * words) * col("weight"),
    )
    epochs = zeroifnull(floor(try_divide(target, "source_size")))
    return sources.select(
        "origin", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _build_sampling_plan(draws: DataFrame, recipe: MixConfig) -> DataFrame:
    """The targets with ``last_draw``, up to which documents get one more copy.

    The running sum of words is taken over ranges of draws, so a huge source spans many tasks.
    """
    if min(recipe.volume, recipe.max_epochs) < 0:
        raise ValueError("The volume and the number of epochs cannot be negative")
    targets = _compute_source_targets(draws, recipe)
    drawn = draws.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    queued = with_cumulative_weight(drawn, ["origin"], ["draw"], col("size"))
    missing = col("target") - col("epochs") * col("source_size")
    last_draws = (
        lookup_join(queued, targets, ["origin"], ["draw"])
        .filter(col("weight_before") + col("size") / 2 < missing)
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )
    return materialize(targets.join(last_draws, "origin", "left"))


def _with_copy_counts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    extra = when(col("draw") <= col("last_draw"), 1).otherwise(0)
    planned = lookup_join(rows, plan, ["origin"], ["draw"])
    return planned.withColumn("copies", (col("epochs") + extra).cast("int"))
