"""Third-party package usage: popularity, requirements audits, and additions and removals."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract,
    transform,
    translate,
    when,
)

from codecensus.functions.files import split_lines
from codecensus.operators.changes import get_latest_changes, get_changed_repos
from codecensus.operators.lines import FILE_KEY
from codecensus.operators.packages import (
    external_libraries,
    extract_top_level_names,
    count_package_uses,
)
from codecensus.scaling.ranks import rank_with_ties
from codecensus.scaling.selection import build_repo_filter
from codecensus.storage.scratch import materialize

REQUIREMENTS_FILE = "requirements.txt"
REQUIREMENT_NAME_PATTERN = r"^[A-Za-z][A-Za-z0-9_-]*"


def library_popularity(files: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Rank packages by the number of repositories that import them.

    Returns ``(package, repos, files, repo_share, place)``. Ties on ``repos`` get the same rank.
    """
    usage_counts = materialize(
        count_package_uses(extract_top_level_names(files), stdlib)
        .groupBy("package")
        .agg(count("*").alias("repos"), F.sum("files").alias("files"))
        .withColumn("rarity", -col("repos"))
    )
    total_repos = files.select(count_distinct("repo_key")).scalar()
    return rank_with_ties(usage_counts, [], ["rarity"], ["package"]).select(
        "package",
        "repos",
        "files",
        (col("repos") / total_repos).alias("repo_share"),
        (col("rows_below") + 1).alias("place"),
    )


def requirements_audit(files: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Compare declared and imported packages in repositories that have a requirements file.

    Returns ``(repo_key, package, status)``. ``status`` is ``ok``, ``undeclared`` (only imported)
    or ``unused`` (only declared). Names are compared in lower case, with ``-`` replaced by ``_``.
    """
    package_names = transform(
        split_lines(col("content")),
        lambda line: regexp_extract(line, REQUIREMENT_NAME_PATTERN, 0),
    )
    requirements = materialize(
        files.filter(col("path") == REQUIREMENTS_FILE).select(
            "repo_key", array_remove(package_names, "").alias("names")
        )
    )
    declared = requirements.select("repo_key", explode("names").alias("package"))
    imported = external_libraries(build_repo_filter(requirements)(files), stdlib)
    normalized_name = translate(
        "package", string.ascii_uppercase + "-", string.ascii_lowercase + "_"
    )
    status = when(~col("in_first"), "undeclared").when(~col("in_second"), "unused")
    return _compare_packages(declared, imported, normalized_name).select(
        "repo_key", "package", status.otherwise("ok").alias("status")
    )


def library_changes(
    files: DataFrame, changes: DataFrame, stdlib: DataFrame
) -> DataFrame:
    """Find the packages that the changes add to or remove from each repository.

    Returns ``(repo_key, package, direction)``, where ``direction`` is ``added`` or ``removed``.
    Only changed repositories are analysed, and their unchanged files are analysed only once.
    """
    changed_repo_files = build_repo_filter(materialize(get_changed_repos(changes)))(
        files
    )
    baseline_names = materialize(extract_top_level_names(changed_repo_files))
    unchanged = baseline_names.join(
        changes.select(*FILE_KEY).distinct(), list(FILE_KEY), "left_anti"
    )
    upserted = extract_top_level_names(
        get_latest_changes(changes).filter(~col("is_deleted"))
    )
    usage_before = count_package_uses(baseline_names, stdlib)
    usage_after = count_package_uses(unchanged.unionByName(upserted), stdlib)
    direction = when(col("in_second"), "added").otherwise("removed")
    return (
        _compare_packages(usage_before, usage_after, col("package"))
        .filter(col("in_first") != col("in_second"))
        .select("repo_key", "package", direction.alias("direction"))
    )


def _compare_packages(
    first: DataFrame, second: DataFrame, package_name: Column
) -> DataFrame:
    """Return each distinct ``(repo_key, package)`` with ``in_first`` and ``in_second`` flags."""
    is_first = col("is_first")
    return (
        first.withColumn("is_first", lit(True))
        .unionByName(second.withColumn("is_first", lit(False)))
        .groupBy("repo_key", package_name.alias("package"))
        .agg(bool_or(is_first).alias("in_first"), bool_or(~is_first).alias("in_second"))
    )
