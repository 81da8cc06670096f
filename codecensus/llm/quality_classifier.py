"""Document quality classification using attention pooling over passages.

Labels apply to whole documents, but a single passage can make a document low quality. The model
therefore encodes every passage, learns attention weights from the document labels, and scores the
weighted encoding.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from codecensus.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    list_array,
    struct_array,
    make_text_udf,
    limit_arrow_batch_size,
)
from codecensus.llm.attention import Bags, Weights, forward, initialize_weights, train
from codecensus.llm.passages import NUM_FEATURES, extract_passage_features
from codecensus.scaling.ranks import top_k_per_group
from codecensus.storage.scratch import materialize

MAX_TRAINING_DOCUMENTS = 8_000
MAX_TRAINING_PASSAGES = 100_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    seed: int = 0,
) -> Weights:
    """Train on the ``text`` of ``docs``, given ``labels`` with ``doc_id`` and a 0/1 ``label``.

    The model is fitted on a seeded sample of whole documents, capped at ``max_documents`` and
    ``max_passages`` in total, so memory usage does not grow with the corpus. Null IDs and labels
    are ignored. Rows are deduplicated by ID, using the mean label and the first text in sort
    order. If there are no labelled documents, the model scores everything 0.5.
    """
    limit_arrow_batch_size(docs)
    sample_df = _sample_training_data(docs, labels, max_documents, seed)
    selected_keys, passage_budget = [], max_passages
    for sample_key, num_values in sorted(
        sample_df.select("draw", F.size("features")).collect()
    ):
        if num_values // NUM_FEATURES <= passage_budget:
            selected_keys.append(sample_key)
            passage_budget -= num_values // NUM_FEATURES
    if not selected_keys:
        return initialize_weights(NUM_FEATURES, seed)

    selected_keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": selected_keys})
    )
    training_table = (
        sample_df.join(broadcast(selected_keys_df), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )
    num_values, lengths = flatten_lists(training_table["features"])
    bags = Bags(
        num_values.reshape(-1, NUM_FEATURES),
        lengths_to_offsets(lengths // NUM_FEATURES),
    )
    return train(bags, training_table["label"].to_numpy(), seed)


def with_quality_scores(docs: DataFrame, model: Weights) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``attention``, the weight of each passage.

    The score depends only on the full ``text``, so identical texts get the same score. A null or
    empty text is scored as one empty passage. No shuffle is required.
    """
    limit_arrow_batch_size(docs)
    prediction = make_text_udf(
        partial(_score_texts, model), "score DOUBLE, attention ARRAY<FLOAT>"
    )("text")
    return docs.withColumns(
        {"score": prediction["score"], "attention": prediction["attention"]}
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` labelled documents by seeded hash, as ``(draw, label, features)``."""
    sampled_labels_df = materialize(
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(size)
    )
    texts_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    features = make_text_udf(_extract_flat_features, "ARRAY<FLOAT>")("text").alias(
        "features"
    )
    deduplicated_df = top_k_per_group(texts_df, ["doc_id"], ["text"], 1)
    return materialize(deduplicated_df.select("draw", "label", features))


def _extract_flat_features(texts: pa.Array) -> pa.ListArray:
    bags = extract_passage_features(texts)
    return list_array(bags.instances.ravel(), bags.bounds * NUM_FEATURES)


def _score_texts(model: Weights, texts: pa.Array) -> pa.StructArray:
    bags = extract_passage_features(texts)
    outputs = forward(model, bags)
    # Round off floating-point noise: matrix products vary slightly with the rows in the batch.
    scores = outputs.scores.round(9)
    attention = list_array(outputs.attention.astype(np.float32), bags.bounds)
    return struct_array(score=scores, attention=attention)
