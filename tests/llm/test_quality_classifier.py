"""The attention model learns which passages determine quality from document-level labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from codecensus.llm import attention, passages, quality_classifier
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import create_df

LABELS_SCHEMA = "doc_id BIGINT, label BIGINT"


def make_document(seed, n_passages, corrupt_index=None):
    """Generate ``n_passages`` passages, adding synthetic noise to the one at ``corrupt_index``."""
    passage_size = passages.PASSAGE_WORDS
    indexed_words = enumerate(words(seed, n_passages * passage_size))
    return " ".join(
        f"{word}$$" if i // passage_size == corrupt_index else word
        for i, word in indexed_words
    )


TRAINING_DOCS = [
    (i, make_document(i, 6, i % 6 if i % 5 < 2 else None)) for i in range(150)
]
TRAINING_LABELS = [(i, int(i % 5 >= 2)) for i, _ in TRAINING_DOCS]


def fit(spark, docs=TRAINING_DOCS, labels=TRAINING_LABELS, **limits):
    docs = with_conflicting_columns(create_texts_df(spark, docs))
    return quality_classifier.fit_quality_model(
        docs, create_df(spark, labels, LABELS_SCHEMA), **limits
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    bags = attention.Bags(rng.normal(size=(9, 4)), np.array([0, 1, 5, 9]))
    labels = np.array([1.0, 0.0, 1.0])
    shapes = (weight.shape for weight in attention.initialize_weights(4, 0))
    weights = attention.Weights(*(rng.normal(size=shape) / 2 for shape in shapes))

    def compute_loss():
        scores = attention.forward(weights, bags).scores
        return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))

    for weight, gradient in zip(
        weights, attention.compute_gradient(weights, bags, labels)
    ):
        for index in np.ndindex(weight.shape):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weight[index] -= 1e-7


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        generate_text(1, 200),
        None,
        "",
        " \n",
        "a a a a a a a",
        "\u00e9 " * 65,
        generate_text(1, 200),
    ]
    batched = passages.extract_passage_features(pa.array(texts))
    per_text = [
        passages.extract_passage_features(pa.array([text], pa.string())).instances
        for text in texts
    ]
    assert np.diff(batched.bounds).tolist() == [4, 1, 1, 1, 1, 2, 4]
    assert np.array_equal(batched.instances, np.concatenate(per_text))


def test_detects_single_corrupt_passage_in_longer_held_out_documents(spark, model):
    rng = random.Random(1)
    corrupt_indices = {
        doc_id: rng.randrange(15) if doc_id % 2 else None
        for doc_id in range(1000, 1100)
    }
    docs_df = create_texts_df(
        spark,
        [
            (doc_id, make_document(doc_id, 15, i))
            for doc_id, i in corrupt_indices.items()
        ],
    )
    rows = quality_classifier.with_quality_scores(docs_df, model).collect()

    assert (
        np.mean(
            [
                (row.score >= 0.7) == (corrupt_indices[row.doc_id] is None)
                for row in rows
            ]
        )
        >= 0.95
    )
    attention_hits = [
        np.argmax(row.attention) == corrupt_indices[row.doc_id]
        for row in rows
        if row.doc_id % 2
    ]
    assert np.mean(attention_hits) >= 0.95


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    docs = [
        *TRAINING_DOCS[::-1],
        *TRAINING_DOCS[:9],
        (None, "no id"),
        (500, "no label"),
    ]
    labels = [*TRAINING_LABELS * 2, (None, 0), (500, None), (501, 0)]
    assert all(map(np.array_equal, fit(spark, docs, labels), model))


@pytest.mark.parametrize(
    ("bound", "bags"), [({"max_documents": 20}, 20), ({"max_passages": 65}, 10)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bound, bags):
    monkeypatch.setattr(
        quality_classifier, "train", lambda sample, labels, seed: sample
    )
    assert fit(spark, **bound).bounds.tolist() == list(range(0, 6 * bags + 1, 6))


def test_scores_every_edge_case_row(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        (4, generate_text(4, 300_000)),
        (5, "same"),
        (5, "same"),
    ]
    scored_rows = quality_classifier.with_quality_scores(
        create_texts_df(spark, rows), model
    ).collect()
    scores = {(row.doc_id, row.score) for row in scored_rows}
    assert len(scored_rows) == 6 and len(scores) == 5
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]
    assert dict(scores)[4] >= 0.7


def test_empty_input_and_conflicting_columns(spark):
    untrained_model = fit(spark, [], [])
    assert (
        quality_classifier.with_quality_scores(
            create_texts_df(spark, []), untrained_model
        ).collect()
        == []
    )
    docs_df = with_conflicting_columns(create_texts_df(spark, [(1, "a")]))
    scored_df = quality_classifier.with_quality_scores(docs_df, untrained_model)
    assert_columns_preserved(scored_df, ["score"])
    assert scored_df.first().score == 0.5
