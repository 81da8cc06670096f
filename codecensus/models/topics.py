"""Unsupervised technology topics, from latent Dirichlet allocation (LDA) over imports."""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from codecensus.models.training import SEED, repartition_deterministically
from codecensus.scaling.joins import salted_join
from codecensus.scaling.ranks import top_k_per_group
from codecensus.storage.scratch import materialize

NUM_TOPICS = 8
PACKAGES_PER_LABEL = 5
ITERATIONS = 25

# Feature hashing bounds the model size without dropping any package.
TERMS_PER_PACKAGE = 16
MAX_TERMS = 1 << 18


def library_topics(
    repos: DataFrame,
    usage: DataFrame,
    n_topics: int = NUM_TOPICS,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Return ``(repo_key, topic_no, top_packages, weight)`` for each repository and topic.

    ``top_packages`` labels the topic with the packages that have the highest topic-weighted usage.
    A repository's weights sum to 1 and are uniform if it uses no packages.
    """
    usage = materialize(usage)
    distributions = materialize(_fit_topic_distributions(usage, n_topics, max_terms))
    uniform = array_repeat(lit(1 / n_topics), n_topics)
    label = lit(_build_topic_labels(usage, distributions, n_topics))[col("topic_no")]
    return (
        repos.select("repo_key")
        .distinct()
        .join(distributions, "repo_key", "left")
        .select(
            "repo_key", posexplode(coalesce("mix", uniform)).alias("topic_no", "weight")
        )
        .select("repo_key", "topic_no", label.alias("top_packages"), "weight")
    )


def _fit_topic_distributions(
    usage: DataFrame, n_topics: int, max_terms: int
) -> DataFrame:
    """Fit LDA on ``usage`` and return each repo's topic distribution as ``(repo_key, mix)``."""
    n_packages, n_repos = usage.agg(
        count_distinct("package"), count_distinct("repo_key")
    ).first()
    if not n_packages:
        return usage.select("repo_key", array(lit(0.0)).alias("mix"))
    # Hash before collect_set to bound the row size, however many packages a repository uses.
    hashed = pmod(xxhash64("package"), 4 * MAX_TERMS)
    package_sets = usage.groupBy("repo_key").agg(collect_set(hashed).alias("packages"))
    n_terms = min(TERMS_PER_PACKAGE * n_packages, max_terms)
    hashing_tf = HashingTF(
        numFeatures=n_terms, inputCol="packages", outputCol="features"
    )
    documents = hashing_tf.transform(
        repartition_deterministically(package_sets, n_repos)
    )
    # Each iteration uses the full dataset, so the learning rate can stay close to 1.
    model = LDA(
        k=n_topics,
        seed=SEED,
        maxIter=ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
        learningDecay=0.1,
        optimizeDocConcentration=False,
    ).fit(documents)
    distribution = vector_to_array(col("topicDistribution")).alias("mix")
    return model.transform(documents).select("repo_key", distribution)


def _build_topic_labels(
    usage: DataFrame, distributions: DataFrame, n_topics: int
) -> list[str]:
    topic_usage = (
        salted_join(usage, distributions, ["repo_key"], ["package"])
        .select("package", posexplode("mix").alias("topic_no", "weight"))
        .groupBy("topic_no", "package")
        .agg(F.sum(col("weight").cast("decimal(7,6)")).alias("users"))
    )
    top_packages = top_k_per_group(
        topic_usage, ["topic_no"], [desc("users"), "package"], PACKAGES_PER_LABEL
    )
    rows = sorted(top_packages.collect(), key=lambda row: row.place)
    return [
        ",".join(row.package for row in rows if row.topic_no == i)
        for i in range(n_topics)
    ]
