"""Merge result files from independent workers into one table and check for missing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from codecensus import schemas
from codecensus.functions import urls


def with_repo_keys(records: DataFrame) -> DataFrame:
    """Return ``repo_key``, derived from the URL, followed by the seven report fields."""
    key = urls.repo_name(col("repository_url"))
    return records.select(key.alias("repo_key"), *schemas.RECORD_FIELDS)


def is_mergeable() -> Column:
    """Check whether a ``parse_result_lines`` row is a valid record with a usable repository URL."""
    return col("is_valid") & urls.is_usable(col("repository_url"))


def merge_results(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate by ``repo_key``, keeping the first record by worker and line, and count ``copies``."""
    record = struct("instance_id", "line_no", *schemas.RECORD_FIELDS)
    # Unusable lines are grouped under the null key and dropped after the aggregation. An earlier
    # filter would be pushed down into the parser, causing every line to be parsed twice.
    key = when(is_mergeable(), urls.repo_name(col("repository_url")))
    return (
        parsed_lines.withColumn("repo_key", key)
        .groupBy("repo_key")
        .agg(F.min(record).alias("first"), count("repo_key").alias("copies"))
        .filter(col("copies") > 0)
        .select("repo_key", "first.*", "copies")
    )


def rejected_results(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that ``merge_results`` rejects, with their raw text and a ``reason``."""
    reason = when(col("is_valid"), "bad_url").otherwise("invalid_line")
    return parsed_lines.filter(~is_mergeable()).select(
        reason.alias("reason"), "instance_id", "line_no", "line_text"
    )


def reconcile(
    repos: DataFrame, processed: DataFrame, merged_results: DataFrame
) -> DataFrame:
    """Reconcile submissions, completion markers and written records by ``repo_key``.

    ``status`` is ``done`` with one record and ``duplicated`` with several. Without a record it
    is ``lost`` if a worker marked the key as processed, and ``pending`` otherwise.
    """
    submitted = repos.select("repo_key", lit(True).alias("is_submitted"))
    instance_counts = processed.groupBy("repo_key").agg(
        count_distinct("instance_id").alias("instances")
    )
    record_counts = merged_results.select("repo_key", col("copies").alias("records"))
    status = (
        when(col("records") > 1, "duplicated")
        .when(col("records") == 1, "done")
        .when(col("instances") > 0, "lost")
        .otherwise("pending")
    )
    return (
        submitted.unionByName(instance_counts, allowMissingColumns=True)
        .unionByName(record_counts, allowMissingColumns=True)
        .fillna({"is_submitted": False, "instances": 0, "records": 0})
        .groupBy("repo_key")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("is_submitted", "instances", "records")
            )
        )
        .withColumn("status", status)
    )
