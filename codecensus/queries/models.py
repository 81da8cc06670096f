"""ML queries: clustering, outlier detection, classification, recommendations and topic models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from codecensus.models import categories, profiles, recommendations, topics
from codecensus.models.training import ModelResult
from codecensus.queries.libraries import external_libraries
from codecensus.sources.tables import read_corpus, read_stdlib, read_table

logger = logging.getLogger(__name__)


def repo_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repositories into five clusters by coding style."""
    return profiles.repo_style_clusters(read_corpus(spark, data_dir))


def repo_metric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate outlier score for each repository from its metrics."""
    return profiles.repo_metric_outliers(read_corpus(spark, data_dir))


def repo_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each repository's category and log the model and baseline holdout accuracy."""
    files = read_corpus(spark, data_dir)
    stdlib = read_stdlib(spark, data_dir)
    labels = read_table(spark, data_dir, "repo_labels")
    return _log_evaluation_and_get_output(
        "Categories", categories.repo_category_classifier(files, stdlib, labels)
    )


def library_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten packages per repository and log the model and baseline hit rates."""
    repo_packages = external_libraries(spark, data_dir)
    return _log_evaluation_and_get_output(
        "Suggestions", recommendations.library_recommendations(repo_packages)
    )


def library_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each repository's topic distribution from the packages it imports."""
    files = read_table(spark, data_dir, "source_files")
    return topics.library_topics(files, external_libraries(spark, data_dir))


def _log_evaluation_and_get_output(model_name: str, result: ModelResult) -> DataFrame:
    logger.info(
        "%s on held-out data: %s", model_name, result.evaluation.first().asDict()
    )
    return result.output
