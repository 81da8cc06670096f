"""Classify repositories by the packages they import, using multinomial naive Bayes.

The model is a table with one row per observed (package, category) pair, so training is an
aggregation and prediction is a join. Neither the vocabulary, the categories nor a single
repository's packages have to fit on one node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    lit,
    log,
    log1p,
    struct,
    zeroifnull,
)

from codecensus.models.training import ModelResult
from codecensus.operators.packages import external_libraries
from codecensus.scaling.joins import lookup_join, salted_join
from codecensus.storage.scratch import materialize

SMOOTHING = 1.0

# Log-probabilities are summed as integer multiples of this unit, so row order cannot affect ties.
_LOG_UNIT = 1e-6


def repo_category_classifier(
    files: DataFrame, stdlib: DataFrame, labels: DataFrame
) -> ModelResult:
    """Predict ``(repo_key, predicted, confidence)`` for every repository in ``files``.

    ``labels`` is ``(repo_key, category, is_holdout)``. Holdout rows are used only for evaluation,
    ``(holdout_repos, accuracy, baseline_accuracy)``, where the baseline always predicts the
    majority class of the training set. Predictions are null if there are no training rows.
    """
    repos = materialize(
        files.select("repo_key").distinct().join(labels, "repo_key", "left")
    )
    labelled = repos.filter(col("category").isNotNull())
    training = labelled.filter(~col("is_holdout")).select("repo_key", "category")
    class_sizes = materialize(
        training.groupBy("category").agg(count("*").alias("size"))
    )
    majority_class = class_sizes.orderBy(desc("size"), "category").first()
    baseline_category = lit(majority_class.category if majority_class else None)
    if majority_class:
        usage = materialize(external_libraries(files, stdlib))
        training_usage = salted_join(usage, training, ["repo_key"], ["package"])
        model = materialize(training_usage.groupBy("package", "category").count())
        baseline = repos.select("repo_key", baseline_category.alias("category"))
        predictions = _predict(baseline, usage, model, class_sizes)
    else:
        null_cols = (lit(None).cast("string"), lit(None).cast("double"))
        predictions = repos.select("repo_key", *null_cols)
    predictions = materialize(predictions.toDF("repo_key", "predicted", "confidence"))

    evaluation = (
        labelled.filter("is_holdout")
        .join(predictions, "repo_key")
        .agg(
            count("*").alias("holdout_repos"),
            _accuracy(col("predicted")).alias("accuracy"),
            _accuracy(baseline_category).alias("baseline_accuracy"),
        )
    )
    return ModelResult(predictions, evaluation)


def _predict(
    baseline: DataFrame, usage: DataFrame, model: DataFrame, class_sizes: DataFrame
) -> DataFrame:
    """Return each repository's most likely category and its probability among the candidates.

    Candidates are its ``baseline`` category and every category observed with any of its packages.
    """
    vocabulary = materialize(model.select("package").distinct())
    in_vocab_counts = (
        salted_join(usage, vocabulary, ["package"], ["repo_key"])
        .groupBy("repo_key")
        .count()
    )
    smoothed_total = zeroifnull("uses") + SMOOTHING * max(vocabulary.count(), 1)
    categories = materialize(
        class_sizes.join(
            model.groupBy("category").agg(F.sum("count").alias("uses")),
            "category",
            "left",
        )
        .withColumn("unseen", log(SMOOTHING / smoothed_total))
        .drop("uses")
    )

    # Score every in-vocabulary package as unseen, then add a log-likelihood gain where observed.
    gain = F.round(log1p(col("count") / SMOOTHING) / _LOG_UNIT).cast("bigint")
    gains = (
        salted_join(usage, model, ["package"], ["repo_key"])
        .select("repo_key", "category", gain.alias("gain"))
        .union(baseline.withColumn("gain", lit(0)))
        .groupBy("repo_key", "category")
        .agg((F.sum("gain") * _LOG_UNIT).alias("gain"))
    )
    score = log("size") + zeroifnull("count") * col("unseen") + col("gain")
    scores = materialize(
        lookup_join(
            gains.join(in_vocab_counts, "repo_key", "left"),
            categories,
            ["category"],
            ["repo_key"],
        ).select("repo_key", "category", score.alias("score"))
    )
    sort_key = struct((-col("score")).alias("cost"), "category")
    odds = exp(col("score") + col("best.cost")).cast("decimal(18,15)")
    return (
        scores.join(
            scores.groupBy("repo_key").agg(F.min(sort_key).alias("best")), "repo_key"
        )
        .groupBy("repo_key", "best.category")
        .agg(1 / F.sum(odds).cast("double"))
    )


def _accuracy(prediction: Column) -> Column:
    return avg((prediction == col("category")).cast("int"))
