"""A multiple instance learning classifier with gated attention pooling over bags of vectors.

Based on Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018).
"""

from typing import NamedTuple

import numpy as np

from codecensus.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

ENCODING_SIZE = 16
ATTENTION_SIZE = 8
TRAINING_STEPS = 800
BAGS_PER_STEP = 128
LEARNING_RATE = 0.02
WEIGHT_DECAY = 1e-4


class Bags(NamedTuple):
    instances: np.ndarray  # one row per instance, stored contiguously by bag
    bounds: (
        np.ndarray
    )  # start offset of each bag, then the total row count; bags are non-empty

    def take(self, indices: np.ndarray) -> "Bags":
        sizes = np.diff(self.bounds)[indices]
        return Bags(
            self.instances[concat_ranges(self.bounds[indices], sizes)],
            lengths_to_offsets(sizes),
        )


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray  # per-instance weights that sum to 1 within each bag
    pooled: np.ndarray
    scores: np.ndarray  # per-bag probability of label 1


def forward(weights: Weights, bags: Bags) -> Activations:
    starts = bags.bounds[:-1]
    bag_indices = lengths_to_parent_indices(np.diff(bags.bounds))
    encoded = np.tanh(bags.instances @ weights.encoder + weights.encoder_bias)
    content = np.tanh(encoded @ weights.content)
    gate = _sigmoid(encoded @ weights.gate)
    attn_logits = (content * gate) @ weights.attention
    attention = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_indices]
    )
    attention /= np.add.reduceat(attention, starts)[bag_indices]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = _sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradient(weights: Weights, bags: Bags, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, scores = forward(weights, bags)
    bag_indices = lengths_to_parent_indices(np.diff(bags.bounds))
    d_logit = (scores - labels) / len(labels)
    d_pooled = np.outer(d_logit[bag_indices], weights.output)
    d_attn_logits = attention * ((encoded - pooled[bag_indices]) * d_pooled).sum(axis=1)
    d_gated = np.outer(d_attn_logits, weights.attention) * gate
    d_content = d_gated * (1 - content**2)
    d_gate = d_gated * content * (1 - gate)
    d_encoded = (
        attention[:, None] * d_pooled
        + d_content @ weights.content.T
        + d_gate @ weights.gate.T
    ) * (1 - encoded**2)
    return Weights(
        encoder=bags.instances.T @ d_encoded,
        encoder_bias=d_encoded.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=(content * gate).T @ d_attn_logits,
        output=pooled.T @ d_logit,
        output_bias=d_logit.sum(keepdims=True),
    )


def initialize_weights(num_features: int, seed: int) -> Weights:
    """Initialize random weights with a zeroed output layer, so every bag scores 0.5."""
    rng = np.random.default_rng(seed)

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return Weights(
        encoder=init_layer(num_features, ENCODING_SIZE),
        encoder_bias=np.zeros(ENCODING_SIZE),
        content=init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        gate=init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        attention=init_layer(ATTENTION_SIZE),
        output=np.zeros(ENCODING_SIZE),
        output_bias=np.zeros(1),
    )


def train(bags: Bags, labels: np.ndarray, seed: int) -> Weights:
    """Train with Adam on seeded mini-batches, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    feature_means = bags.instances.mean(axis=0)
    centred_bags = Bags(bags.instances - feature_means, bags.bounds)
    weights = initialize_weights(len(feature_means), seed)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(labels), size=BAGS_PER_STEP)
        grads = compute_gradient(
            weights, centred_bags.take(batch_indices), labels[batch_indices]
        )
        lr = LEARNING_RATE * (1 - step / TRAINING_STEPS)
        for weight, grad, m, v in zip(weights, grads, first_moments, second_moments):
            grad += WEIGHT_DECAY * weight
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weight -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return weights._replace(
        encoder_bias=weights.encoder_bias - feature_means @ weights.encoder
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
