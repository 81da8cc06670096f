"""Metrics aggregated at the owner, host, directory and file level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, explode, when

from codecensus.functions import paths, urls
from codecensus.functions.digests import hash128
from codecensus.functions.metrics import duplication_percent, mean_or_zero
from codecensus.operators.lines import filter_python_files
from codecensus.operators.metrics import with_file_counters, file_nesting
from codecensus.operators.totals import counter_facts, sum_facts, sum_files
from codecensus.scaling.ranks import top_k_per_group
from codecensus.storage.scratch import materialize

TOP_HOTSPOTS = 3

_SIZE_AND_NESTING_COLUMNS = ("python_files", "code_lines", "nesting_score")


def owner_rollup(repos: DataFrame, files: DataFrame) -> DataFrame:
    """Roll up totals and means of the accepted repositories by ``owner``, ``host`` and ``all``.

    The means exclude repositories without code, whose duplication is undefined.
    """
    host, owner = urls.host_and_owner(col("repository_url"))
    repo_metrics = _with_ratios(
        sum_files(with_file_counters(files), _SIZE_AND_NESTING_COLUMNS)
    )
    has_code = col("code_lines") > 0
    level = when(col("host").isNull(), "all").when(col("owner").isNull(), "host")
    return (
        repos.join(repo_metrics, "repo_key", "left")
        .rollup(host.alias("host"), owner.alias("owner"))
        .agg(
            count("*").alias("repos"),
            count_if(has_code).alias("repos_with_code"),
            F.sum("code_lines").alias("total_lines"),
            avg(when(has_code, col("nestingFactor"))).alias("mean_nesting"),
            avg(when(has_code, col("codeDuplication"))).alias("mean_duplication"),
        )
        .select(level.otherwise("owner").alias("level"), "*")
        .fillna({"host": "", "owner": "", "total_lines": 0})
    )


def directory_rollup(files: DataFrame) -> DataFrame:
    """Compute size, nesting and duplication for each directory, treated as its own repository.

    Distinct line counts are not additive across directories, so lines are first deduplicated
    within each file's directory, and only their hashes are then exploded to its ancestors.
    """
    file_counters = with_file_counters(filter_python_files(files)).withColumn(
        "segments", paths.folder_segments(col("path"))
    )
    facts = counter_facts(
        file_counters, _SIZE_AND_NESTING_COLUMNS, ["repo_key", "segments"]
    )
    line_hash = when(col("line").isNotNull(), hash128(col("line")))
    folder_facts = (
        facts.withColumn("line", line_hash)
        .distinct()
        .withColumn("folder", explode(paths.ancestor_paths(col("segments"))))
        .drop("segments")
    )
    return _with_ratios(sum_facts(folder_facts, ["repo_key", "folder"])).select(
        "repo_key",
        "folder",
        "python_files",
        col("code_lines").alias("numberOfLines"),
        "nestingFactor",
        "codeDuplication",
    )


def nesting_hotspots(files: DataFrame, k: int = TOP_HOTSPOTS) -> DataFrame:
    """Find the ``k`` files with the highest nesting score in each repository.

    Returns ``(repo_key, place, path, score, score_share)``.
    """
    scores = materialize(file_nesting(files)).filter(col("score") > 0)
    totals = scores.groupBy("repo_key").agg(F.sum("score").alias("total"))
    score_share = col("score") / col("total")
    return (
        top_k_per_group(scores, ["repo_key"], [desc("score"), "path"], k)
        .join(totals, "repo_key")
        .select("repo_key", "place", "path", "score", score_share.alias("score_share"))
    )


def _with_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "nestingFactor": mean_or_zero(col("nesting_score"), col("python_files")),
            "codeDuplication": duplication_percent(
                col("code_lines"), col("distinct_lines")
            ),
        }
    )
