"""The dependency graph between repositories in the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_extract

from codecensus.graphs.chains import compute_shortest_paths
from codecensus.graphs.rank import page_rank
from codecensus.operators.packages import external_libraries
from codecensus.scaling.joins import salted_join
from codecensus.storage.scratch import materialize

TOP_LEVEL_PACKAGE = r"^([^/]++)/__init__\.py\z"
RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def repo_dependency_edges(files: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Link each repository to the repositories whose top-level packages it imports.

    Returns ``(repo_key, provider_key, packages)``. A package that several repositories provide is
    ambiguous and produces no edge.
    """
    providers = (
        files.filter(col("path").rlike(TOP_LEVEL_PACKAGE))
        .groupBy(regexp_extract("path", TOP_LEVEL_PACKAGE, 1).alias("package"))
        .agg(F.min("repo_key").alias("provider_key"), count("*").alias("providers"))
        .filter(col("providers") == 1)
    )
    imported_packages = materialize(external_libraries(files, stdlib))
    return (
        salted_join(imported_packages, providers, ["package"], ["repo_key"])
        .groupBy("repo_key", "provider_key")
        .agg(count("*").alias("packages"))
    )


def find_transitive_dependencies(files: DataFrame, stdlib: DataFrame) -> DataFrame:
    """Return ``(repo_key, provider_key, hops)`` for every direct or transitive dependency."""
    return compute_shortest_paths(_build_graph_edges(files, stdlib)).toDF(
        "repo_key", "provider_key", "hops"
    )


def compute_repo_page_rank(
    files: DataFrame, stdlib: DataFrame, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank over the dependency graph.

    Returns ``(repo_key, score, dependents)``. Scores sum to 1.
    """
    edges = materialize(_build_graph_edges(files, stdlib))
    repos = materialize(files.select(col("repo_key").alias("node")).distinct())
    in_degrees = edges.groupBy(col("dst").alias("node")).count()
    return (
        page_rank(repos, edges, iterations, RANK_DAMPING)
        .join(in_degrees, "node", "left")
        .fillna({"count": 0})
        .toDF("repo_key", "score", "dependents")
    )


def _build_graph_edges(files: DataFrame, stdlib: DataFrame) -> DataFrame:
    return repo_dependency_edges(files, stdlib).drop("packages").toDF("src", "dst")
