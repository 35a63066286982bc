"""A small neural network that predicts a masked token from its left and right context.

The context embeddings pass through one tanh layer. The output is a two-level hierarchical softmax,
first over vocabulary branches and then within the branch, so the cost per token scales with the
square root of the vocabulary size. Activations have one column per token, which lets numpy reduce
along rows.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from gaugewatch.llm.arrays import sizes_to_offsets, concat_ranges


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``radius`` context tokens per side, ``branches ** 2`` vocabulary size."""

    radius: int = 2
    embedding: int = 12
    hidden: int = 31
    branches: int = 48

    @property
    def n_tokens(self) -> int:
        """The vocabulary size, also used as the padding token id at text boundaries."""
        return self.branches**2

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """The weight shape of each layer. Output layers store their biases in the last column."""
        return [
            (self.n_tokens + 1, self.embedding),
            (self.hidden, 2 * self.radius * self.embedding),
            (self.branches, self.hidden + 1),
            (self.branches, self.branches, self.hidden + 1),
        ]

    def windows(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each token's context window, padded so that it never crosses text ``bounds``."""
        sizes = np.diff(bounds)
        positions = concat_ranges(
            sizes_to_offsets(sizes + self.radius)[:-1] + self.radius, sizes
        )
        padded = np.full(
            len(tokens) + len(bounds) * self.radius, self.n_tokens, np.int32
        )
        padded[positions] = tokens
        shifts = [shift for shift in range(-self.radius, self.radius + 1) if shift]
        return np.column_stack([padded[positions + shift] for shift in shifts])


class WindowNetwork:
    """A network whose layers are views of the flat ``weights`` vector, which is trained in place."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray) -> None:
        self.shape, self.weights = shape, weights
        parts = np.split(
            weights, np.cumsum([math.prod(layer) for layer in shape.layers[:-1]])
        )
        layers = [part.reshape(layer) for part, layer in zip(parts, shape.layers)]
        self.embeddings, self.mixer, self.to_branch, self.to_token = layers

    @classmethod
    def untrained(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialise a network that predicts the smoothed unigram distribution of ``counts``."""
        network = cls(shape, np.zeros(sum(map(math.prod, shape.layers)), np.float32))
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        network.mixer[:] = rng.normal(
            0, network.mixer.shape[1] ** -0.5, network.mixer.shape
        )
        smoothed = counts.reshape(shape.branches, -1) + 0.5
        network.to_branch[:, -1] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        network.to_token[:, :, -1] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        return network

    def log_probabilities(
        self,
        windows: np.ndarray,
        tokens: np.ndarray,
        gradient: "WindowNetwork | None" = None,
    ) -> np.ndarray:
        """Return the log-probability of each token given its context window.

        If ``gradient`` is given, overwrite it with the gradient of the negative log-likelihood.
        """
        shape = self.shape
        order = np.argsort((tokens // shape.branches).astype(np.uint16), kind="stable")
        windows, (branch_idx, leaf_idx) = windows[order], np.divmod(
            tokens[order], shape.branches
        )
        branch_bounds = np.searchsorted(branch_idx, np.arange(shape.branches + 1))
        branch_slices = [
            slice(start, end) for start, end in pairwise(branch_bounds.tolist())
        ]

        inputs = self.embeddings.take(windows, axis=0).reshape(len(tokens), -1)
        hidden = np.ones((shape.hidden + 1, len(tokens)), self.weights.dtype)
        np.tanh(self.mixer @ inputs.T, out=hidden[:-1])
        branch_logits = self.to_branch @ hidden
        token_logits = np.empty_like(branch_logits)
        for weights, columns in zip(self.to_token, branch_slices):
            np.matmul(weights, hidden[:, columns], out=token_logits[:, columns])
        log_probs = np.empty(len(tokens), self.weights.dtype)
        compute_grad = gradient is not None
        log_probs[order] = _target_log_softmax(
            branch_logits, branch_idx, compute_grad
        ) + _target_log_softmax(token_logits, leaf_idx, compute_grad)

        if compute_grad:
            gradient.to_branch[:] = branch_logits @ hidden.T
            hidden_grad = self.to_branch.T @ branch_logits
            for weights, weight_grad, columns in zip(
                self.to_token, gradient.to_token, branch_slices
            ):
                np.matmul(
                    token_logits[:, columns], hidden[:, columns].T, out=weight_grad
                )
                hidden_grad[:, columns] += weights.T @ token_logits[:, columns]
            hidden_grad = hidden_grad[:-1] * (1 - np.square(hidden[:-1]))
            gradient.mixer[:] = hidden_grad @ inputs
            input_grad = (self.mixer.T @ hidden_grad).reshape(
                -1, shape.embedding, len(tokens)
            )
            context_tokens = windows.T.ravel().astype(np.int64)
            for dim, dim_grad in enumerate(input_grad.swapaxes(0, 1)):
                sums = np.bincount(context_tokens, dim_grad.ravel(), shape.n_tokens + 1)
                gradient.embeddings[:, dim] = sums
        return log_probs


def _target_log_softmax(
    logits: np.ndarray, targets: np.ndarray, compute_grad: bool
) -> np.ndarray:
    """Return the log-softmax of each column at its target row.

    Overwrites ``logits``. With ``compute_grad``, it holds the cross-entropy gradient on return.
    """
    target_idx = targets, np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits[target_idx]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        logits[target_idx] -= 1
    return target_logits - np.log(sum_exp)
