"""Tests for the ML jobs: exact results where possible, and baseline comparisons on holdout data."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from codecensus import schemas
from codecensus.models import categories, profiles, recommendations, topics
from codecensus.queries import libraries, models
from codecensus.sources.tables import read_corpus, read_stdlib, read_table
from tests import plain
from tests.support import (
    assert_same_rows,
    create_source_files_df,
    create_df,
    read_rows,
    run_sql,
)

PACKAGE_USAGE_SCHEMA = "repo_key STRING, package STRING"


def compute_reference_profiles(data_dir):
    """Return the keys and the feature matrix of the repositories that contain code."""
    rows = [
        row
        for row in plain.compute_repo_metrics(read_rows(data_dir, "source_files"))
        if row[1]
    ]
    matrix = np.array(
        [
            [np.log(line_count), *other_metrics]
            for _, line_count, _, *other_metrics in rows
        ]
    )
    return [row[0] for row in rows], matrix


def test_outlier_scores_are_squared_mahalanobis_distances(spark, sample_dir):
    keys, matrix = compute_reference_profiles(sample_dir)
    centred = matrix - matrix.mean(axis=0)
    scores = (centred @ np.linalg.inv(np.cov(centred.T, bias=True)) * centred).sum(
        axis=1
    )
    expected = [
        (key, score, score > 20.515) for key, score in zip(keys, scores.tolist())
    ]
    assert_same_rows(models.repo_metric_outliers(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("contents", "score"),
    [
        (["x = 1"], 0.0),
        (["a = 1\nb\nb"] * 3, 0.0),
        (["x = 1", "for a in b:\n c\n c"], 1.0),
    ],
    ids=["alone", "equal", "one-direction"],
)
def test_outlier_scores_ignore_zero_variance_components(spark, contents, score):
    files_df = create_source_files_df(
        spark, [(f"r{i}", "a.py", text) for i, text in enumerate(contents)]
    )
    expected = [(f"r{i}", score, False) for i in range(len(contents))]
    assert_same_rows(profiles.repo_metric_outliers(files_df), expected)


def test_style_clusters_are_compact_and_deterministic(spark, sample_dir):
    keys, matrix = compute_reference_profiles(sample_dir)
    scaled = (matrix - matrix.mean(axis=0)) / matrix.std(axis=0)
    rows_by_repo = {
        row.repo_key: row
        for row in models.repo_style_clusters(spark, sample_dir).collect()
    }
    assert set(rows_by_repo) == set(keys)

    clusters = np.array([rows_by_repo[key].cluster_no for key in keys])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [scaled[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    centroid_distances = np.linalg.norm(scaled[:, None] - centroids, axis=2)
    assigned_distances = centroid_distances[range(len(keys)), clusters]
    assert [rows_by_repo[key].distance for key in keys] == pytest.approx(
        assigned_distances, abs=1e-5
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.75 * np.sum(scaled**2)

    repartitioned_df = read_corpus(spark, sample_dir).repartition(3)
    assert_same_rows(
        profiles.repo_style_clusters(repartitioned_df), rows_by_repo.values()
    )


def test_classifier_beats_baseline_without_holdout_leakage(spark, sample_dir):
    files_df = read_corpus(spark, sample_dir)
    stdlib_df = read_stdlib(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "repo_labels")
    result = categories.repo_category_classifier(files_df, stdlib_df, labels_df)
    rows = result.output.collect()

    predicted = {row.repo_key: row.predicted for row in rows}
    assert set(predicted) == {row[0] for row in read_rows(sample_dir, "source_files")}
    assert all(0 < row.confidence <= 1 for row in rows)
    labelled_rows = [
        row for row in labels_df.collect() if row.category and row.repo_key in predicted
    ]
    is_correct = [
        predicted[row.repo_key] == row.category
        for row in labelled_rows
        if row.is_holdout
    ]
    evaluation = result.evaluation.first()
    assert evaluation[:2] == (len(is_correct), pytest.approx(np.mean(is_correct)))
    assert evaluation.accuracy >= evaluation.baseline_accuracy + 0.3

    corrupted_category = when(col("is_holdout"), "leak").otherwise(col("category"))
    rerun_result = categories.repo_category_classifier(
        files_df, stdlib_df, labels_df.withColumn("category", corrupted_category)
    )
    assert sorted(rerun_result.output.collect()) == sorted(rows)


@pytest.mark.parametrize(
    ("labels", "prediction"),
    [
        (
            [("a", "web", True), ("b", None, False), ("absent", "data", False)],
            (None, None),
        ),
        ([("b", "games", False)], ("games", 1.0)),
    ],
    ids=["no-training-rows", "no-training-packages"],
)
def test_classifier_handles_missing_training_data(spark, labels, prediction):
    files_df = create_source_files_df(
        spark, [("a", "a.py", "import flask"), ("b", "b.txt", None)]
    )
    stdlib_df = create_df(spark, [], schemas.STDLIB_MODULES)
    result = categories.repo_category_classifier(
        files_df, stdlib_df, create_df(spark, labels, schemas.REPO_LABELS)
    )
    assert_same_rows(result.output, [(key, *prediction) for key in "ab"])


def test_classifier_supports_high_cardinality_labels(spark):
    rows = [
        (f"{prefix}{i}", "a.py", f"import p{i}") for prefix in "tu" for i in range(101)
    ]
    labels_df = create_df(
        spark, [(f"t{i}", f"c{i}", False) for i in range(101)], schemas.REPO_LABELS
    )
    stdlib_df = create_df(spark, [], schemas.STDLIB_MODULES)
    result = categories.repo_category_classifier(
        create_source_files_df(spark, rows), stdlib_df, labels_df
    )
    assert_same_rows(
        result.output.drop("confidence"), [(key, f"c{key[1:]}") for key, *_ in rows]
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_recommendations_are_complete_and_recover_holdout_packages(
    spark, request, folder
):
    usage_rows = run_sql(
        libraries.EXTERNAL_LIBRARIES_SQL, request.getfixturevalue(folder)
    )[1]
    training = defaultdict(list)
    for key, package in sorted(usage_rows):
        training[key].append(package)
    holdout = {
        key: packages.pop(len(key) % len(packages))
        for key, packages in training.items()
        if len(packages) >= 3
    }
    counts = Counter(package for packages in training.values() for package in packages)
    ranking = sorted(counts, key=lambda package: (-counts[package], package))
    candidates = {
        key: [p for p in ranking if p not in packages]
        for key, packages in training.items()
    }

    result = recommendations.library_recommendations(
        create_df(spark, usage_rows, PACKAGE_USAGE_SCHEMA)
    )

    recommended = defaultdict(dict)
    for key, rank, package, score in sorted(result.output.collect()):
        assert rank == len(recommended[key]) + 1
        assert all(
            score <= previous_score for previous_score in recommended[key].values()
        )
        recommended[key][package] = score
    for key, eligible in candidates.items():
        assert len(recommended[key]) == min(10, len(eligible))
        assert set(recommended[key]) <= set(eligible)
    hit_rate = np.mean(
        [package in recommended[key] for key, package in holdout.items()]
    )
    baseline = np.mean(
        [package in candidates[key][:10] for key, package in holdout.items()]
    )
    assert_same_rows(
        result.evaluation, [(len(holdout), float(hit_rate), float(baseline))]
    )
    assert hit_rate >= baseline


def test_recommendations_beat_popularity_baseline_on_large_sample(spark, sample_dir):
    usage_df = libraries.external_libraries(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    )
    evaluation = recommendations.library_recommendations(usage_df).evaluation.first()
    assert evaluation.hiding_repos >= 1000
    assert evaluation.hit_rate >= 1.2 * evaluation.baseline_hit_rate


def test_cluster_model_has_linear_size_and_covers_all_packages_of_large_forks(spark):
    usage_rows = [(fork, f"p{i}") for fork in "ab" for i in range(10_000)]
    _, shares_df = recommendations.fit_cluster_model(
        create_df(spark, usage_rows, PACKAGE_USAGE_SCHEMA)
    )
    assert shares_df.count() == recommendations.CLUSTERS_PER_REPO * 10_000
    assert shares_df.select("package").distinct().count() == 10_000


def test_cooccurring_package_outranks_popular_package(spark):
    usage_rows = [
        (f"web{i}", package) for i in range(3) for package in ("flask", "jinja2")
    ]
    usage_rows += [(f"other{i}", "numpy") for i in range(9)] + [("new", "flask")]
    recommended_df = recommendations.recommend(
        create_df(spark, usage_rows, PACKAGE_USAGE_SCHEMA)
    ).filter("repo_key = 'new'")
    assert_same_rows(
        recommended_df.select("place", "package"), [(1, "jinja2"), (2, "numpy")]
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(7)
    topic_names = ("web", "data", "games")
    usage_rows = [
        (f"{topic}-{i}", f"{topic}_{package}")
        for topic in topic_names
        for i in range(60)
        for package in rng.sample(range(10), 5)
    ]
    repos_df = create_df(spark, [*usage_rows, ("loner", None)], PACKAGE_USAGE_SCHEMA)
    rows = topics.library_topics(
        repos_df, create_df(spark, usage_rows, PACKAGE_USAGE_SCHEMA), 3
    ).collect()

    distributions = defaultdict(dict)
    for row in rows:
        distributions[row.repo_key][row.top_packages] = row.weight
    assert list(distributions.pop("loner").values()) == pytest.approx([1 / 3] * 3)
    assert len(distributions) == 180
    for key, weights in distributions.items():
        assert sum(weights.values()) == pytest.approx(1)
        top_packages = max(weights, key=weights.get).split(",")
        assert {package.partition("_")[0] for package in top_packages} == {
            key.partition("-")[0]
        }


def test_topic_model_recovers_topic_of_rare_packages(spark):
    """Recover a topic even when 51,000 other packages are each more frequent than any of its own."""
    common_rows = [
        (f"wide-{repo_idx}", f"common_{i}")
        for repo_idx in range(3)
        for i in range(51_000)
    ]
    rare_rows = [
        (f"niche-{repo_idx}", f"rare_{i}")
        for repo_idx in range(2)
        for i in range(40_000)
    ]
    usage_df = create_df(spark, common_rows + rare_rows, PACKAGE_USAGE_SCHEMA)
    dominant_topics = (
        topics.library_topics(usage_df, usage_df, 2).filter("weight > 0.5").collect()
    )
    assignments = {
        (row.repo_key.split("-")[0], row.top_packages.split("_")[0])
        for row in dominant_topics
    }
    assert assignments == {("wide", "common"), ("niche", "rare")}


def test_repos_without_shared_packages_get_topic_distributions(spark):
    repos_df = create_df(
        spark, [("a", "x"), ("b", "y"), ("c", None)], PACKAGE_USAGE_SCHEMA
    )
    for usage_df in (repos_df.dropna(), repos_df.limit(0)):
        totals_df = (
            topics.library_topics(repos_df, usage_df).groupBy("repo_key").sum("weight")
        )
        assert_same_rows(totals_df, [(key, 1.0) for key in "abc"])
