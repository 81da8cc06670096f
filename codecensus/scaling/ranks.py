"""Rankings and cumulative sums that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id, struct

from codecensus.storage.scratch import materialize


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the ``row_number`` limit in each task before the shuffle, so even the
    largest group contributes only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def with_cumulative_weight(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``weight_before`` (sum over the group's preceding rows) and ``group_weight`` (total).

    A plain window would sort each group in one task. This instead range-partitions the rows,
    sums each partition independently and combines only the subtotals. ``order_by`` must have no
    ties within a group, and ``df`` should be cheap to compute, because it is sampled first.
    """
    keyed = df.withColumns({"_group": struct(lit(0), *group_by), "_weight": weight})
    partitioned = materialize(
        keyed.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy("_group")
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(F.sum("_weight").alias("_sum"))
        .select(
            "_group",
            "_range",
            (F.sum("_sum").over(group_window.orderBy("_range")) - col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(group_window).alias("group_weight"),
        )
    )
    running_sum = F.sum("_weight").over(
        Window.partitionBy("_group", "_range").orderBy(*order_by)
    )
    return partitioned.join(offsets, ["_group", "_range"]).select(
        *df.columns,
        (col("_offset") + running_sum - col("_weight")).alias("weight_before"),
        "group_weight",
    )


def rank_with_ties(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    unique_by: Sequence[str],
) -> DataFrame:
    """Add ``rows_below`` (count of strictly lower rows in the group) and ``group_rows`` (total).

    Each set of tied rows is followed by a synthetic row holding their total weight, so even a
    heavily skewed value is spread across many tasks. ``df`` should be materialized.
    """
    tie_counts = df.groupBy(*group_by, *order_by).agg(count("*").alias("_tied"))
    combined = df.unionByName(tie_counts, allowMissingColumns=True)
    weight = coalesce("_tied", lit(0))
    return (
        with_cumulative_weight(
            combined, group_by, [*order_by, "_tied", *unique_by], weight
        )
        .filter(col("_tied").isNull())
        .drop("_tied")
        .withColumnsRenamed(
            {"weight_before": "rows_below", "group_weight": "group_rows"}
        )
    )
