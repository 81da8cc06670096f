"""Shared model utilities: reproducible training and a result type with evaluation metrics."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from codecensus.storage.scratch import materialize

SEED = 42

_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 20_000


@dataclass(frozen=True)
class ModelResult:
    """A model's ``output`` and a one-row ``evaluation`` against a baseline on held-out data."""

    output: DataFrame
    evaluation: DataFrame


def repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition and sort by ``repo_key`` so that the row layout depends only on the data.

    MLlib draws random numbers per partition and row, so a seed alone does not make training
    reproducible.
    """
    n_partitions = max(_MIN_PARTITIONS, n_rows // _ROWS_PER_PARTITION)
    return materialize(
        df.repartition(n_partitions, "repo_key").sortWithinPartitions("repo_key")
    )
