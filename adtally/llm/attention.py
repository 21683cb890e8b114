"""A gated-attention network that scores bags of passages, trained on bag-level labels.

Based on Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018::

    embedding_k = tanh(encoder(passage_k))
    logit_k     = focus(tanh(content(embedding_k)) * sigmoid(gate(embedding_k)))
    weight_k    = softmax of logit_k over the bag
    score       = sigmoid(verdict(sum of weight_k * embedding_k))
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from adtally.llm.arrays import lengths_to_offsets, row_indices
from adtally.llm.passages import FEATURE_COUNT, PassageBags

_EMBEDDING_SIZE = 32
_ATTENTION_SIZE = 16
# Input and output size of each layer. Its weight matrix has one extra row for the bias.
_LAYER_SHAPES = {
    "encoder": (FEATURE_COUNT, _EMBEDDING_SIZE),
    "content": (_EMBEDDING_SIZE, _ATTENTION_SIZE),
    "gate": (_EMBEDDING_SIZE, _ATTENTION_SIZE),
    "focus": (_ATTENTION_SIZE, 1),
    "verdict": (_EMBEDDING_SIZE, 1),
}

_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.02
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999


class ForwardOutput(NamedTuple):
    """Forward-pass activations. ``pooled`` and ``scores`` are per bag, the rest per passage."""

    codes: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork:
    """A trainable gated-attention classifier with a few thousand parameters."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.layers = {
            name: self._random.normal(0, fan_in**-0.5, (fan_in + 1, fan_out))
            for name, (fan_in, fan_out) in _LAYER_SHAPES.items()
        }

    @classmethod
    def accepting_all(cls) -> AttentionNetwork:
        """Create a network that gives every bag a score of 1."""
        network = cls()
        network.layers["verdict"][-1] = np.inf
        return network

    def read(self, bags: PassageBags) -> ForwardOutput:
        """Run the forward pass: embed the passages, apply attention pooling and score each bag."""
        bag_starts = lengths_to_offsets(bags.sizes)[:-1]
        bag_ids = row_indices(bags.sizes)
        embeddings = np.tanh(self._apply("encoder", bags.features))
        content = np.tanh(self._apply("content", embeddings))
        gate = _sigmoid(self._apply("gate", embeddings))
        attn_logits = self._apply("focus", content * gate)
        weights = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_ids]
        )
        weights /= np.add.reduceat(weights, bag_starts)[bag_ids]
        pooled = np.add.reduceat(weights * embeddings, bag_starts)
        scores = _sigmoid(self._apply("verdict", pooled))[:, 0]
        return ForwardOutput(embeddings, content, gate, weights, pooled, scores)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss for each layer."""
        embeddings, content, gate, weights, pooled, scores = self.read(bags)
        bag_ids = row_indices(bags.sizes)
        grads = {}

        def backward(
            name: str, inputs: np.ndarray, grad_outputs: np.ndarray
        ) -> np.ndarray:
            grads[name] = np.vstack([inputs.T @ grad_outputs, grad_outputs.sum(axis=0)])
            return grad_outputs @ self.layers[name][:-1].T

        grad_pooled = backward(
            "verdict", pooled, (scores - labels)[:, None] / len(labels)
        )[bag_ids]
        grad_attn_logits = weights * np.sum(
            grad_pooled * (embeddings - pooled[bag_ids]), axis=1, keepdims=True
        )
        grad_gated = backward("focus", content * gate, grad_attn_logits)
        grad_embeddings = (
            weights * grad_pooled
            + backward("content", embeddings, grad_gated * gate * (1 - content**2))
            + backward("gate", embeddings, grad_gated * content * gate * (1 - gate))
        )
        backward("encoder", bags.features, grad_embeddings * (1 - embeddings**2))
        return grads

    def fit(
        self, bags: PassageBags, labels: np.ndarray, steps: int
    ) -> AttentionNetwork:
        """Train with AdamW on random mini-batches, decaying the learning rate linearly to zero."""
        exp_avg = dict.fromkeys(self.layers, 0.0)
        exp_avg_sq = dict.fromkeys(self.layers, 0.0)
        for step in range(1, steps + 1):
            batch = self._random.choice(
                len(labels), min(len(labels), _BATCH_SIZE), replace=False
            )
            lr = _LEARNING_RATE * (1 - step / (steps + 1))
            bias_correction = (1 - _SCALE_MEMORY**step) ** 0.5 / (1 - _MOMENTUM**step)
            for name, grad in self.gradients(bags.take(batch), labels[batch]).items():
                exp_avg[name] = _MOMENTUM * exp_avg[name] + (1 - _MOMENTUM) * grad
                exp_avg_sq[name] = (
                    _SCALE_MEMORY * exp_avg_sq[name] + (1 - _SCALE_MEMORY) * grad**2
                )
                update = (
                    bias_correction * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )
                self.layers[name] -= lr * (update + _WEIGHT_DECAY * self.layers[name])
        return self

    def _apply(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.layers[name][:-1] + self.layers[name][-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
