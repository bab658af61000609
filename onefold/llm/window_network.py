"""A small neural network that predicts a masked token from its context window.

The window's embeddings feed one hidden layer. A softmax over the whole vocabulary would dominate
the cost, so a hierarchical softmax predicts the token id digit by digit, each digit conditioned on
the window and the preceding digits. The output biases come from the corpus token frequencies: an
untrained network is the unigram model, and training only has to learn what the context adds.
"""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

from onefold.llm.arrays import is_run_start, concat_ranges

_SCORING_BATCH_SIZE = 1000
_MAX_LOGIT = 60

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """Network shape: `radius` context tokens per side, embedding and hidden sizes, and the base of each id digit."""

    radius: int = 2
    embedding: int = 16
    hidden: int = 32
    digits: tuple[int, ...] = (32, 16, 16)

    @property
    def tokens(self) -> int:
        return math.prod(self.digits)

    @property
    def neighbours(self) -> np.ndarray:
        return np.array([*range(-self.radius, 0), *range(1, self.radius + 1)])

    def levels(self) -> list[tuple[int, int]]:
        """Return each digit's number of possible prefixes (combinations of the preceding digits) and its base."""
        return [
            (math.prod(self.digits[:level]), base)
            for level, base in enumerate(self.digits)
        ]

    def lay_out(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the texts with padding around each, and return the sequence and every token's position in it."""
        lengths = np.diff(offsets)
        positions = concat_ranges(
            offsets[:-1] + self.radius * np.arange(1, len(offsets)), lengths
        )
        sequence = np.full(
            len(tokens) + self.radius * len(offsets), self.tokens, np.int32
        )
        sequence[positions] = tokens
        return sequence, positions


@dataclass(frozen=True)
class _DigitForwardPass:
    """One digit's forward pass. `odds` / `totals` is the softmax, and `truth` holds the targets' flat indices."""

    prefix: np.ndarray
    truth: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    architecture: Architecture
    biases: list[np.ndarray]
    parameters: Parameters

    @classmethod
    def untrained(
        cls, architecture: Architecture, token_counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        rng = np.random.default_rng(seed)
        input_dim = 2 * architecture.radius * architecture.embedding
        parameters = {
            "embeddings": rng.normal(
                0, 0.1, (architecture.tokens + 1, architecture.embedding)
            ),
            "window": rng.normal(
                0, math.sqrt(2 / input_dim), (input_dim, architecture.hidden)
            ),
        }
        biases = []
        for level, (num_prefixes, base) in enumerate(architecture.levels()):
            parameters[f"prefix_{level}"] = np.zeros(
                (num_prefixes, architecture.hidden)
            )
            parameters[f"output_{level}"] = np.zeros((architecture.hidden, base))
            counts = (token_counts + 0.01).reshape(-1, base, num_prefixes).sum(axis=0).T
            biases.append(
                np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
                    np.float32, order="C"
                )
            )
        return cls(
            architecture,
            biases,
            {name: values.astype(np.float32) for name, values in parameters.items()},
        )

    def flattened(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.parameters.values()])

    def with_values(self, flat_params: np.ndarray) -> "WindowNetwork":
        """Return a network with the same architecture and a copy of the given flattened parameters."""
        parts = np.split(
            flat_params.astype(np.float32),
            np.cumsum([values.size for values in self.parameters.values()]),
        )
        reshaped = {
            name: part.reshape(values.shape)
            for (name, values), part in zip(self.parameters.items(), parts)
        }
        return WindowNetwork(self.architecture, self.biases, reshaped)

    def log_probabilities(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the token at each position, given only its context window."""
        # The parameters are fixed, so precompute each token's hidden-layer contribution per window position.
        position_weights = self.parameters["window"].reshape(
            2 * self.architecture.radius, self.architecture.embedding, -1
        )
        tables = self.parameters["embeddings"] @ position_weights
        log_probs = np.zeros(len(positions))
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            window = sequence[self.architecture.neighbours[:, None] + positions[batch]]
            context = reduce(
                operator.iadd,
                (table.take(tokens, axis=0) for table, tokens in zip(tables, window)),
            )
            for digit in self._digits(context, sequence[positions[batch]]):
                log_probs[batch] += np.log(digit.odds.take(digit.truth)) - np.log(
                    digit.totals
                )
        return log_probs

    def gradients(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return each parameter's sparse gradient of the loss summed over `positions`, as (row indices, values)."""
        window = sequence[positions[:, None] + self.architecture.neighbours]
        inputs = (
            self.parameters["embeddings"]
            .take(window, axis=0)
            .reshape(len(positions), -1)
        )
        gradients, grad_context = {}, 0
        for level, digit in enumerate(
            self._digits(inputs @ self.parameters["window"], sequence[positions])
        ):
            grad_logits = digit.odds / digit.totals[:, None]
            grad_logits.ravel()[digit.truth] -= 1
            grad_hidden = grad_logits @ self.parameters[f"output_{level}"].T
            grad_hidden *= digit.hidden > 0
            gradients[f"output_{level}"] = slice(None), digit.hidden.T @ grad_logits
            gradients[f"prefix_{level}"] = _sum_by_row(digit.prefix, grad_hidden)
            grad_context = grad_context + grad_hidden
        grad_inputs = (grad_context @ self.parameters["window"].T).reshape(
            window.size, -1
        )
        gradients["window"] = slice(None), inputs.T @ grad_context
        gradients["embeddings"] = _sum_by_row(window.ravel(), grad_inputs)
        return gradients

    def train(
        self,
        sequence: np.ndarray,
        masked_positions: np.ndarray,
        batch_size: int,
        learning_rate: float,
    ) -> None:
        """Update the parameters in place with one epoch of AdaGrad over the masked positions."""
        accumulators = {
            name: np.ones(len(values), np.float32)
            for name, values in self.parameters.items()
        }
        for start in range(0, len(masked_positions), batch_size):
            for name, (rows, gradient) in self.gradients(
                sequence, masked_positions[start : start + batch_size]
            ).items():
                accumulators[name][rows] += (
                    np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
                )
                self.parameters[name][rows] -= (
                    gradient
                    * (learning_rate / np.sqrt(accumulators[name][rows]))[:, None]
                )

    def _digits(
        self, context: np.ndarray, targets: np.ndarray
    ) -> Iterator[_DigitForwardPass]:
        for level, (num_prefixes, base) in enumerate(self.architecture.levels()):
            remaining_digits, prefix = np.divmod(targets, num_prefixes)
            hidden = self.parameters[f"prefix_{level}"].take(prefix, axis=0)
            hidden += context
            np.maximum(hidden, 0, out=hidden)
            logits = hidden @ self.parameters[f"output_{level}"]
            logits += self.biases[level].take(prefix, axis=0)
            exp_logits = np.exp(
                np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
            )
            target_indices = (
                np.arange(0, exp_logits.size, base) + remaining_digits % base
            )
            yield _DigitForwardPass(
                prefix,
                target_indices,
                hidden,
                exp_logits,
                exp_logits @ np.ones(base, exp_logits.dtype),
            )


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group `values` by row index, and return the distinct indices and their sums."""
    order = np.argsort(rows.astype(np.min_scalar_type(rows.max())), kind="stable")
    group_starts = np.flatnonzero(is_run_start(rows[order]))
    return rows[order[group_starts]], np.add.reduceat(
        values.take(order, axis=0), group_starts
    )
