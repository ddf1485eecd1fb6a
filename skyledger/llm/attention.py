"""A small causal self-attention language model in NumPy: parameters, forward pass and gradients.

A single attention head with a learned bias for each pair of positions adds context to each token's embedding. With
one head, the query and key matrices only appear as a product, as do the value and output matrices, so each pair is
fused into one parameter, and the leading embedding dimensions serve as keys and values. The next token is predicted
by a hierarchical softmax: a group, a leaf within the group, and then a token within the leaf by its corpus count.
Groups and leaves are token ranges of roughly equal total frequency, with tokens ordered so that those that follow
similar contexts are adjacent.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, concat_ranges

NO_TOKEN = -1

_LOGIT_LIMIT = 30


@dataclass(frozen=True)
class ModelShape:
    """Model dimensions. Windows of ``context`` tokens slide by ``stride`` and predict their last ``stride`` tokens.

    Tokens outside the ``embeddings`` most frequent share the less frequent half of the embedding table. Embeddings
    have ``width`` dimensions; attention is more expensive, so it uses only ``head_width`` of them. The defaults are
    small enough to train on a full corpus at over half a million tokens per second per core.
    """

    width: int = 16
    head_width: int = 4
    context: int = 16
    stride: int = 12
    branching: int = 40
    embeddings: int = 2048

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context or not 1 < self.branching < 256:
            raise ValueError(
                "stride must be from 1 to context, and branching from 2 to 255"
            )
        if (
            not 0 < self.head_width <= self.width
            or self.width % 2
            or self.head_width % 2
        ):
            raise ValueError("head_width must be from 2 to width, and both even")

    @property
    def layout(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.embeddings, self.width),
            "query_key": (self.width, self.head_width),
            "value_output": (self.head_width, self.width),
            "position_bias": (self.stride, self.context),
            "tree": (self.branching + 1, self.branching, self.width),
        }


class Windows(NamedTuple):
    """A batch of windows, one per row. Positions before the start or after the end of a text hold ``NO_TOKEN``."""

    inputs: np.ndarray
    targets: np.ndarray
    texts: np.ndarray


def build_windows(
    tokens: np.ndarray, lengths: np.ndarray, shape: ModelShape
) -> Windows:
    """Build sliding windows over concatenated texts. Each token is a target once, and no window spans two texts."""
    window_counts = -(-lengths // shape.stride)
    left_pad = shape.context - shape.stride + 1
    text_offsets = lengths_to_offsets(left_pad + window_counts * shape.stride)
    padded = np.full(text_offsets[-1] + shape.context + 1, NO_TOKEN, np.int32)
    for start, text_tokens in zip(
        text_offsets + left_pad, np.split(tokens, lengths_to_offsets(lengths)[1:-1])
    ):
        padded[start : start + len(text_tokens)] = text_tokens
    text_ids = np.repeat(np.arange(len(lengths)), window_counts)
    window_starts = text_offsets[text_ids] + shape.stride * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    windows = np.lib.stride_tricks.sliding_window_view(padded, shape.context + 1)[
        window_starts
    ]
    return Windows(windows[:, :-1], windows[:, -shape.stride :], text_ids)


class AttentionModel:
    """Language model over a vocabulary with the given token counts. Before training, it is a unigram model.

    ``order`` lists all token ids in their softmax tree order, and defaults to ascending.
    """

    def __init__(
        self,
        counts: np.ndarray,
        shape: ModelShape = ModelShape(),
        order: np.ndarray | None = None,
        seed: int = 0,
    ):
        self.shape = shape
        unigram_probs = (counts + 0.5) / (counts + 0.5).sum()
        by_frequency = np.argsort(-unigram_probs, kind="stable")
        ranks = by_frequency.argsort() + 1
        half = shape.embeddings // 2
        self._row_of = np.append(
            np.where(ranks < shape.embeddings, ranks, half + ranks % half), 0
        )

        order = np.arange(len(counts)) if order is None else order
        leaf_ids = _assign_balanced_classes(unigram_probs[order], shape.branching**2)[
            order.argsort()
        ]
        leaf_probs = np.bincount(leaf_ids, unigram_probs)
        self._group_of, self._branch_of = np.divmod(
            leaf_ids.astype(np.uint16), shape.branching
        )
        self._log_share_in_leaf = np.log(unigram_probs / leaf_probs[leaf_ids])
        self._visible = np.tri(
            shape.stride, shape.context, shape.context - shape.stride, np.float32
        )

        self.parameters = np.zeros(
            sum(map(math.prod, shape.layout.values())), np.float32
        )
        weights = self._parts(self.parameters)
        rng = np.random.default_rng(seed)
        for name, scale in (
            ("embedding", 0.3),
            ("query_key", 0.1),
            ("value_output", 0.2),
        ):
            weights[name][:] = rng.normal(0, scale, weights[name].shape)
        probs_by_group = leaf_probs.reshape(shape.branching, -1)
        priors = np.vstack([probs_by_group.sum(axis=1), probs_by_group])
        weights["tree"][..., -1] = np.log(priors / priors.mean(axis=1, keepdims=True))

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each target, or 0 for padding."""
        hidden, _ = self._attend(inputs)
        compute_log_probs, _ = self._predict(hidden, targets.ravel())
        return compute_log_probs().reshape(targets.shape)

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the targets' total negative log-likelihood, in the layout of ``parameters``."""
        gradient = np.zeros_like(self.parameters)
        hidden, attention_backward = self._attend(inputs)
        _, prediction_backward = self._predict(hidden, targets.ravel())
        attention_backward(
            prediction_backward(self._parts(gradient)), self._parts(gradient)
        )
        return gradient

    def _parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        views, offset = {}, 0
        for name, dimensions in self.shape.layout.items():
            views[name] = vector[offset : offset + math.prod(dimensions)].reshape(
                dimensions
            )
            offset += views[name].size
        return views

    def _attend(self, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Apply attention, and return the hidden state for each target position and the backward function."""
        weights = self._parts(self.parameters)
        stride = self.shape.stride
        head_width = self.shape.head_width
        embedding_ids = self._row_of.take(inputs)
        query_embeddings = weights["embedding"].take(
            embedding_ids[:, -stride:].ravel(), axis=0
        )
        keys = weights["embedding"][:, :head_width].take(embedding_ids, axis=0)
        # Small batched matmuls are much faster on contiguous operands than on transposed views.
        keys_transposed = np.ascontiguousarray(keys.mT)
        queries = (query_embeddings @ weights["query_key"]).reshape(
            -1, stride, head_width
        )
        attention = queries @ keys_transposed
        attention += weights["position_bias"]
        _clipped_exp_in_place(attention)
        attention *= self._visible
        scale = 1 / _row_sums(attention)
        head_output = attention @ keys
        head_output *= scale

        def backward(d_hidden: np.ndarray, gradients: dict[str, np.ndarray]) -> None:
            gradients["value_output"][:] = (
                head_output.reshape(-1, head_width).T @ d_hidden
            )
            d_head_output = (d_hidden @ weights["value_output"].T).reshape(
                head_output.shape
            )
            d_head_output *= scale
            d_scores = d_head_output @ keys_transposed
            d_scores -= _row_sums(d_head_output * head_output)
            d_scores *= attention
            gradients["position_bias"][:] = d_scores.sum(axis=0)
            d_queries = (d_scores @ keys).reshape(-1, head_width)
            gradients["query_key"][:] = query_embeddings.T @ d_queries
            d_keys = attention.mT @ d_head_output
            d_keys += d_scores.mT @ queries
            d_hidden += d_queries @ weights["query_key"].T
            _scatter_add_rows(gradients["embedding"], embedding_ids, d_keys)
            _scatter_add_rows(
                gradients["embedding"], embedding_ids[:, -stride:], d_hidden
            )

        return (
            query_embeddings
            + head_output.reshape(-1, head_width) @ weights["value_output"],
            backward,
        )

    def _predict(
        self, hidden: np.ndarray, targets: np.ndarray
    ) -> tuple[Callable, Callable]:
        """Return functions that compute the targets' log probabilities and the gradient of the hidden states.

        Targets are sorted by group so that each group's softmax needs one matmul over a slice of the states. The
        last column of the states is set to 1 to include the biases in that matmul.
        """
        weights = self._parts(self.parameters)
        groups = np.where(
            targets == NO_TOKEN, self.shape.branching, self._group_of.take(targets)
        ).astype(np.uint8)
        group_offsets = lengths_to_offsets(
            np.bincount(groups, minlength=self.shape.branching + 1)
        )[:-1]
        order = groups.argsort(kind="stable")[: group_offsets[-1]]
        states = hidden.take(order, axis=0)
        target_ids = targets.take(order)
        states[:, -1] = 1
        nodes = [
            (0, slice(None)),
            *((1, slice(*bounds)) for bounds in pairwise(group_offsets.tolist())),
        ]
        exp_logits = np.empty((2, self.shape.branching, len(order)), hidden.dtype)
        for node, (level, span) in enumerate(nodes):
            np.matmul(
                weights["tree"][node], states[span].T, out=exp_logits[level, :, span]
            )
        _clipped_exp_in_place(exp_logits)
        labels = np.stack(
            [
                self._group_of.take(target_ids),
                self.shape.branching + self._branch_of.take(target_ids),
            ]
        )
        label_indices = labels.astype(np.int64) * len(order) + np.arange(len(order))
        exp_sums = exp_logits.sum(axis=1)

        def compute_log_probs() -> np.ndarray:
            log_probs = np.zeros(len(targets))
            leaf_probs = (exp_logits.take(label_indices) / exp_sums).prod(
                axis=0, dtype=np.float64
            )
            log_probs[order] = np.log(leaf_probs) + self._log_share_in_leaf.take(
                target_ids
            )
            return log_probs

        def backward(gradients: dict[str, np.ndarray]) -> np.ndarray:
            d_logits = np.multiply(exp_logits, 1 / exp_sums[:, None], out=exp_logits)
            d_logits.ravel()[label_indices] -= 1
            d_states_by_level = np.empty(
                (2, len(order) + 1, self.shape.width), hidden.dtype
            )
            d_states_by_level[:, -1] = 0
            for node, (level, span) in enumerate(nodes):
                np.matmul(
                    d_logits[level, :, span], states[span], out=gradients["tree"][node]
                )
                np.matmul(
                    d_logits[level, :, span].T,
                    weights["tree"][node],
                    out=d_states_by_level[level, :-1][span],
                )
            d_states = np.add(*d_states_by_level, out=d_states_by_level[0])
            d_states[:, -1] = 0
            inverse_order = np.full(len(targets), len(order))
            inverse_order[order] = np.arange(len(order))
            return d_states.take(inverse_order, axis=0)

        return compute_log_probs, backward


class RMSPropOptimiser:
    """Gradient descent with each step scaled by the running root mean square of its parameter's gradients."""

    _DECAY = 0.99

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._learning_rate = learning_rate
        self._squares = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._squares *= self._DECAY
        self._squares += gradient * gradient + 1e-8
        effective_steps = (1 - self._DECAY**self._steps) / (1 - self._DECAY)
        self._parameters -= (
            self._learning_rate
            * math.sqrt(effective_steps)
            * gradient
            / np.sqrt(self._squares)
        )


def _assign_balanced_classes(probs: np.ndarray, num_classes: int) -> np.ndarray:
    """Assign consecutive tokens to classes, giving each class an equal share of the remaining probability mass."""
    if len(probs) < num_classes:
        raise ValueError(
            f"the model needs a vocabulary of at least {num_classes} tokens"
        )
    cumulative = np.append(0, probs.cumsum())
    starts = [0]
    for remaining in range(num_classes, 1, -1):
        end = cumulative.searchsorted(
            cumulative[starts[-1]] + (1 - cumulative[starts[-1]]) / remaining
        )
        starts.append(int(np.clip(end, starts[-1] + 1, len(probs) - remaining + 1)))
    return np.repeat(np.arange(num_classes), np.diff(starts, append=len(probs)))


def _clipped_exp_in_place(logits: np.ndarray) -> None:
    """Exponentiate ``logits`` in place, clipping them first so that every sum stays finite and positive."""
    np.exp(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to the leading columns of ``table`` at ``row_indices``, which may contain duplicates.

    Viewing pairs of floats as complex numbers halves the work.
    """
    pairs = table.view(np.result_type(table.dtype, 1j))
    flat_indices = (
        np.arange(pairs.size)
        .reshape(pairs.shape)[:, : values.shape[-1] // 2]
        .take(row_indices, axis=0)
    )
    np.add.at(pairs.ravel(), flat_indices.ravel(), values.view(pairs.dtype).ravel())


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matmul, which is several times faster than a reduction on a short axis."""
    *leading_dims, last_dim = values.shape
    return (values.reshape(-1, last_dim) @ np.ones(last_dim, values.dtype)).reshape(
        *leading_dims, 1
    )
