"""Detection of vendored or forked files, and clustering of the repositories that share them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
)

from codecensus.functions import arrays
from codecensus.functions.digests import digest
from codecensus.graphs.components import connected_components
from codecensus.operators.lines import FILE_KEY, filter_python_files, split_files
from codecensus.scaling.joins import salted_join
from codecensus.storage.scratch import materialize

MIN_CODE_LINES = 10


def copied_files(files: DataFrame, min_code_lines: int = MIN_CODE_LINES) -> DataFrame:
    """Find files with the same sequence of code lines as a file in another repository.

    Returns ``(repo_key, path, code_lines, group_files, group_repos, first_repo_key,
    first_path)``. Only a digest of each file is shuffled.
    """
    digests = materialize(
        split_files(filter_python_files(files)).select(
            *FILE_KEY,
            arrays.count(col("code")).alias("code_lines"),
            digest(array_join("code", "\n")).alias("digest"),
        )
    ).filter(col("code_lines") >= min_code_lines)
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(
            count("*").alias("group_files"),
            count_distinct("repo_key").alias("group_repos"),
            F.min(struct(*FILE_KEY)).alias("first"),
        )
        .filter(col("group_repos") > 1)
    )
    return salted_join(digests, duplicate_groups, ["digest"], FILE_KEY).select(
        *FILE_KEY,
        "code_lines",
        "group_files",
        "group_repos",
        col("first.repo_key").alias("first_repo_key"),
        col("first.path").alias("first_path"),
    )


def cluster_repos_by_copied_files(
    files: DataFrame, min_code_lines: int = MIN_CODE_LINES
) -> DataFrame:
    """Cluster repositories that are transitively connected by copied files.

    Returns ``(repo_key, family_key, family_size)``. Each copy is linked to the first file in its
    group rather than to all other copies, which gives the same connected components with one edge
    per file.
    """
    edges = (
        copied_files(files, min_code_lines)
        .select("repo_key", "first_repo_key")
        .distinct()
    )
    components = materialize(
        connected_components(materialize(edges.toDF("src", "dst")))
    )
    component_sizes = components.groupBy("component").agg(count("*").alias("size"))
    clusters = salted_join(components, component_sizes, ["component"], ["node"])
    repos = files.select("repo_key").distinct()
    return repos.join(
        clusters.withColumnRenamed("node", "repo_key"), "repo_key", "left"
    ).select(
        "repo_key",
        coalesce("component", "repo_key").alias("family_key"),
        coalesce("size", lit(1)).alias("family_size"),
    )
