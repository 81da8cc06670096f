"""Shared streaming utilities: stateful deduplication and exactly-once micro-batch processing."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from codecensus.session import default_settings
from codecensus.storage.scratch import temporary_folder

# Keys never expire, so state is stored off-heap unless the session config overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_by_key(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key, in the batch where it first appears, with that batch's aggregates.

    ``dropDuplicates`` would keep an arbitrary row and send all rows of a hot key to one task,
    whereas partial aggregation combines them before the shuffle. In a stream,
    ``current_timestamp`` is the batch timestamp, even on replay, so a key is new when its minimum
    and maximum batch timestamps are equal.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("is_new"), *aggregates)
        .filter("is_new")
        .drop("is_new")
    )


def start_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    until_drained: bool = False,
) -> StreamingQuery:
    """Call ``handler`` for each micro-batch, running indefinitely unless ``until_drained`` is set.

    The handler receives a materialized DataFrame, which it can read repeatedly, and a batch ID
    prefixed with the query ID. This ID is stable on replay and unique across streams, so keying
    writes on it makes the handler idempotent.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_folder(spark, "micro-batch") as temp_dir:
            # Writing runs the stateful operator exactly once. Reading back in the caller's session
            # restores adaptive query execution, which Spark disables inside a stateful stream.
            batch_df.write.parquet(f"{temp_dir}/rows")
            materialized_df = spark.read.schema(batch_df.schema).parquet(
                f"{temp_dir}/rows"
            )
            handler(materialized_df, f"{query_id}-{batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )
    # A query copies the session config at startup, so the settings are only needed until then.
    with default_settings(spark, STATE_SETTINGS):
        return (writer.trigger(availableNow=True) if until_drained else writer).start()
