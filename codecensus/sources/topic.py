"""Read the URL topic from Kafka, or from a file source used in place of a broker."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from codecensus import schemas
from codecensus.functions.files import decode_utf8

DEFAULT_TOPIC = "users"


@dataclass(frozen=True)
class Endpoint:
    """A Spark source or sink. ``repr`` omits ``options``, which hold addresses and credentials."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def folder(
        cls, path: str, file_format: str = "parquet", **options: str
    ) -> "Endpoint":
        return cls(file_format, {"path": path, **options})

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream a file source from the beginning, using an explicit schema."""
        if self.is_kafka:
            raise ValueError(
                "Kafka delivers raw records, which only read_topic can read"
            )
        options = {"recursiveFileLookup": "true", **self.options}
        return (
            spark.readStream.format(self.format)
            .schema(schema)
            .options(**options)
            .load()
        )


def read_topic(
    spark: SparkSession, source: Endpoint, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Stream ``schemas.TOPIC_RECORDS`` from the earliest offset, or resume from a checkpoint."""
    if not source.is_kafka:
        return source.read_stream(spark, schemas.TOPIC_RECORDS)
    options = {"subscribe": topic, "startingOffsets": "earliest", **source.options}
    return from_kafka(spark.readStream.format(source.format).options(**options).load())


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``schemas.TOPIC_RECORDS``."""
    return kafka_df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        col("timestamp").alias("logged_at"),
    )


def decode_records(records_df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decode a topic's records to ``(partition_id, record_offset, repository_url, logged_at)``."""
    return records_df.filter(col("topic") == topic).select(
        "partition_id",
        "record_offset",
        decode_utf8(col("record_value")).alias("repository_url"),
        "logged_at",
    )


def url_stream_source(
    spark: SparkSession, source: Endpoint, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Stream the topic's decoded records, deduplicated by partition and offset.

    Spark tracks Kafka offsets itself. Only file exports can contain redelivered records, so
    only they need stateful deduplication.
    """
    decoded_df = decode_records(read_topic(spark, source, topic), topic)
    return (
        decoded_df
        if source.is_kafka
        else decoded_df.dropDuplicates(["partition_id", "record_offset"])
    )


def topic_messages(records_df: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Convert records to messages. Arrival sorts by time first, as offsets are per partition."""
    arrival = struct("logged_at", "partition_id", "record_offset")
    return decode_records(records_df, topic).select(
        arrival.alias("arrival"), "repository_url"
    )
