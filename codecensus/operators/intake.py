"""Validate and deduplicate submitted URLs to select the repositories to analyse.

``messages`` is ``(arrival, repository_url)``. ``arrival`` orders the messages and may have any
orderable type: a sequence number, a position in a CSV manifest or a topic offset. ``repos`` is
``(repo_key, arrival, repository_url)`` with one row per key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from codecensus.functions import urls
from codecensus.functions.urls import Identity
from codecensus.scaling.joins import salted_join
from codecensus.storage.scratch import materialize

SAMPLE_SEED = 42


def repo_keys(messages: DataFrame, identity: Identity = Identity.NAME) -> DataFrame:
    """Return every message with its deduplication key, ``repo_key``."""
    key = urls.repo_key(col("repository_url"), identity)
    return messages.select("arrival", "repository_url", key.alias("repo_key"))


def filter_usable_messages(
    messages: DataFrame, identity: Identity = Identity.NAME
) -> DataFrame:
    """Drop messages without a usable repository URL and add ``repo_key`` to the rest."""
    return repo_keys(messages.filter(urls.is_usable(col("repository_url"))), identity)


def repo_dedup(messages: DataFrame, identity: Identity = Identity.NAME) -> DataFrame:
    """Deduplicate messages by ``repo_key``, keeping the earliest usable message.

    Uses an aggregation rather than a window, so a frequently submitted URL is reduced to one
    row per task before the shuffle.
    """
    return (
        filter_usable_messages(messages, identity)
        .groupBy("repo_key")
        .agg(F.min(struct("arrival", "repository_url")).alias("first"))
        .select("repo_key", "first.*")
    )


def skip_processed(repos: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the repositories whose ``repo_key`` is not in ``processed``."""
    return repos.join(processed.select("repo_key").distinct(), "repo_key", "left_anti")


def sample_repos(
    repos: DataFrame, fraction: float, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample each repository with probability ``fraction``.

    Sampling hashes the key and the seed, so adding input never changes whether a key is selected.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    num_buckets = 1 << 32
    bucket = pmod(xxhash64(lit(seed).cast("bigint"), "repo_key"), lit(num_buckets))
    return repos.filter(bucket < int(fraction * num_buckets))


def key_collisions(messages: DataFrame) -> DataFrame:
    """Find URLs dropped by deduplication because a different, earlier URL has the same name.

    Returns ``(repo_key, dropped_url, kept_url, messages, first_arrival)``. URLs are compared and
    returned without trailing slashes, and a redelivered message counts once.
    """
    url = urls.without_trailing_slashes(col("repository_url"))
    url_variants = materialize(
        filter_usable_messages(messages)
        .groupBy("repo_key", url.alias("dropped_url"))
        .agg(
            count_distinct("arrival").alias("messages"),
            F.min("arrival").alias("first_arrival"),
        )
    )
    colliding_keys = (
        url_variants.groupBy("repo_key")
        .agg(
            min_by("dropped_url", "first_arrival").alias("kept_url"),
            count("*").alias("urls"),
        )
        .filter(col("urls") > 1)
    )
    return (
        salted_join(url_variants, colliding_keys, ["repo_key"], ["dropped_url"])
        .filter(col("dropped_url") != col("kept_url"))
        .select("repo_key", "dropped_url", "kept_url", "messages", "first_arrival")
    )
