"""Forward-backward inference for a linear-chain model, vectorised over all words in a batch of texts.

The recursion is sequential, so stepping word by word would leave numpy nothing to vectorise on a long
text. Instead, words are split into segments that are processed in parallel, each from an estimate of its
incoming message. Segments whose incoming message changes are recomputed until convergence. The estimate's
influence decays quickly, so this usually takes two passes, and it always converges to the sequential result.
"""

from dataclasses import dataclass

import numpy as np

_SEGMENT_WORDS = 64
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Posterior:
    """The result of forward-backward inference. Messages and potentials have one row per label and one column per word."""

    forward: np.ndarray
    potentials: np.ndarray
    backward: np.ndarray
    transitions: np.ndarray
    opens_text: np.ndarray

    def label_probabilities(self) -> np.ndarray:
        """Return the marginal probability of each label for each word, conditioned on the word's full text."""
        joint = self.forward * self.potentials * self.backward
        return joint / joint.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        prefix_scores = (self.forward * self.potentials)[:, :-1]
        suffix_scores = (self.backward * self.potentials)[:, 1:]
        weight = ~self.opens_text[1:] / (
            prefix_scores * (self.transitions @ suffix_scores)
        ).sum(axis=0)
        return (prefix_scores * weight) @ suffix_scores.T * self.transitions


def forward_backward(
    emission_scores: np.ndarray,
    transition_scores: np.ndarray,
    is_text_start: np.ndarray,
) -> Posterior:
    """Run inference on emission (labels x words) and transition (labels x labels) log-potentials, restarting at each text."""
    potentials = np.exp(emission_scores - emission_scores.max(axis=0), dtype=np.float32)
    transitions = np.exp(transition_scores - transition_scores.max(), dtype=np.float32)
    forward = _compute_forward_messages(
        potentials, transitions, np.roll(is_text_start, -1)
    )
    backward = _compute_forward_messages(
        potentials[:, ::-1], transitions.T, is_text_start[::-1]
    )[:, ::-1]
    return Posterior(forward, potentials, backward, transitions, is_text_start)


def _compute_forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_text_end: np.ndarray
) -> np.ndarray:
    """Return each word's label distribution conditioned on the preceding words."""
    num_labels, num_words = potentials.shape
    padding = -num_words % _SEGMENT_WORDS
    num_segments = (num_words + padding) // _SEGMENT_WORDS
    segments = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        num_labels, num_segments, _SEGMENT_WORDS
    )
    reset_masks = np.pad(is_text_end, (0, padding)).reshape(
        num_segments, _SEGMENT_WORDS
    )

    messages = np.empty_like(segments)
    incoming = np.full((num_labels, num_segments + 1), 1 / num_labels, np.float32)
    stale_indices = np.arange(num_segments)
    while len(stale_indices):
        steps = segments[:, stale_indices].transpose(2, 0, 1).copy()
        message = incoming[:, stale_indices]
        for step, reset_mask in zip(steps, reset_masks[stale_indices].T.copy()):
            next_message = transitions.T @ (message * step)
            next_message[:, np.flatnonzero(reset_mask)] = 1
            step[:], message = message, next_message / next_message.sum(axis=0)
        messages[:, stale_indices] = steps.transpose(1, 2, 0)
        changed = (
            np.abs(message - incoming[:, stale_indices + 1]) > _TOLERANCE * message
        ).any(axis=0)
        incoming[:, stale_indices + 1] = message
        stale_indices = stale_indices[changed & (stale_indices + 1 < num_segments)] + 1
    return messages.reshape(num_labels, num_segments * _SEGMENT_WORDS)[:, :num_words]
