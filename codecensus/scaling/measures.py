"""Measuring rows while they are stored, which saves a loop one or two jobs at every step."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation


def stored_and_measured(
    rows: DataFrame, store: Callable[[DataFrame], DataFrame], measure: Column
) -> tuple[DataFrame, int]:
    """``store(rows)``, which must write them in one action, and the aggregate ``measure``."""
    observation = Observation()
    table = store(rows.observe(observation, measure.alias("measure")))
    return table, observation.get["measure"]
