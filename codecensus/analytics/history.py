"""Daily metric history for each changed repository.

Daily snapshots are never built. Each file version is analysed once, and contributes a positive
delta on the day it takes effect and a negative delta on the day it is replaced. The metrics are
derived from running totals of these deltas.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lead,
    lit,
    max_by,
    posexplode,
    struct,
    transform,
    unix_seconds,
    zeroifnull,
)

from codecensus.functions.digests import short_key
from codecensus.functions.metrics import metric_columns
from codecensus.operators.changes import get_changed_repos, change_version
from codecensus.operators.lines import FILE_KEY
from codecensus.operators.metrics import (
    COUNTERS,
    with_file_counters,
    collect_sorted_imports,
)
from codecensus.operators.totals import SUM_COLUMNS
from codecensus.scaling.joins import salted_join
from codecensus.scaling.selection import build_repo_filter
from codecensus.storage.scratch import materialize, scratch_tables

_SECONDS_PER_DAY = 86_400
_BASELINE_DAY = -(2**31)
_REPO_DAY_KEY = ["repo_key", "day"]


def repo_history(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``lines_added``, ``lines_removed`` and the metrics per repository and UTC change date.

    The metrics reflect the files at the end of the day. Lines are counted by path and text, so
    reordering a file's code has no effect, while renaming the file counts its lines as both added
    and removed.
    """
    day = floor(unix_seconds("changed_at") / _SECONDS_PER_DAY).cast("int")
    with scratch_tables(files.sparkSession, "history") as store:
        versions = store(_build_file_versions(files, changes.withColumn("day", day)))
        change_days = materialize(
            changes.select("repo_key", day.alias("day")).distinct()
        )
        history = (
            _compute_running_totals(versions, store(_compute_line_deltas(versions)))
            .join(
                _collect_daily_libraries(versions, change_days), _REPO_DAY_KEY, "left"
            )
            .filter(col("day") != _BASELINE_DAY)
        )
        change_date = date_from_unix_date("day").alias("change_date")
        columns = (
            "repo_key",
            change_date,
            "lines_added",
            "lines_removed",
            *metric_columns(),
        )
        return materialize(history.select(*columns))


def _build_file_versions(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Return end-of-day file versions, valid over ``[day, until)``; ``sign`` is 0 if deleted."""
    changed_repo_files = build_repo_filter(materialize(get_changed_repos(changes)))(
        files
    )
    baseline = changed_repo_files.select(
        *FILE_KEY, lit(_BASELINE_DAY), "content", lit(False)
    )
    latest = max_by(struct("content", "is_deleted"), change_version()).alias("closing")
    states = (
        changes.groupBy(*FILE_KEY, "day")
        .agg(latest)
        .select(*FILE_KEY, "day", "closing.*")
    )
    return with_file_counters(states.union(baseline)).select(
        *FILE_KEY,
        "day",
        lead("day").over(Window.partitionBy(*FILE_KEY).orderBy("day")).alias("until"),
        (~col("is_deleted")).cast("int").alias("sign"),
        transform("code", short_key).alias("code"),
        "libraries",
        *COUNTERS,
    )


def _build_version_deltas(versions: DataFrame) -> DataFrame:
    superseded = versions.filter(col("until").isNotNull())
    return versions.union(
        superseded.withColumns({"day": col("until"), "sign": -col("sign")})
    )


def _compute_line_deltas(versions: DataFrame) -> DataFrame:
    """Return the net change in occurrences (``copies``) of each line, per file and day."""
    return (
        _build_version_deltas(versions)
        .withColumn("line", explode("code"))
        .groupBy(*FILE_KEY, "day", "line")
        .agg(F.sum("sign").alias("copies"))
        .filter(col("copies") != 0)
    )


def _compute_running_totals(versions: DataFrame, line_deltas: DataFrame) -> DataFrame:
    """Return end-of-day totals of ``SUM_COLUMNS``, with each day's added and removed lines."""

    def running_sum(value: Column | str, *partition_cols: str) -> Column:
        return F.sum(value).over(Window.partitionBy(*partition_cols).orderBy("day"))

    delta = col("copies")
    repo_deltas = line_deltas.groupBy(*_REPO_DAY_KEY, "line").agg(
        F.sum(delta).alias("copies"),
        F.sum(greatest(delta, lit(0))).alias("lines_added"),
        F.sum(greatest(-delta, lit(0))).alias("lines_removed"),
    )
    running_count = running_sum(delta, "repo_key", "line")
    distinct_delta = (running_count > 0).cast("int") - (running_count > delta).cast(
        "int"
    )
    signed_counters = ((col(name) * col("sign")).alias(name) for name in COUNTERS)
    agg_cols = (*SUM_COLUMNS, "lines_added", "lines_removed")
    daily_deltas = (
        _build_version_deltas(versions)
        .select(*_REPO_DAY_KEY, *signed_counters)
        .unionByName(
            repo_deltas.withColumn("distinct_lines", distinct_delta),
            allowMissingColumns=True,
        )
        .groupBy(*_REPO_DAY_KEY)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in agg_cols))
    )
    return daily_deltas.withColumns(
        {name: running_sum(name, "repo_key") for name in SUM_COLUMNS}
    )


def _collect_daily_libraries(versions: DataFrame, change_days: DataFrame) -> DataFrame:
    """Collect the libraries for each repository and day, ordered by first import.

    File versions with the same validity interval are aggregated before the join.
    """
    import_intervals = materialize(
        versions.filter(col("sign") == 1)
        .select(
            *FILE_KEY, "day", "until", posexplode("libraries").alias("place", "library")
        )
        .groupBy("repo_key", col("day").alias("since"), "until", "library")
        .agg(F.min(struct("path", "place", "library")).alias("first_import"))
    )
    is_expired = coalesce(col("until") <= col("day"), lit(False))
    return (
        salted_join(import_intervals, change_days, ["repo_key"], ["library"])
        .filter((col("since") <= col("day")) & ~is_expired)
        .groupBy(*_REPO_DAY_KEY, "library")
        .agg(F.min("first_import").alias("first_import"))
        .groupBy(*_REPO_DAY_KEY)
        .agg(collect_sorted_imports().alias("first_imports"))
    )
