"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyveil.llm.fitting import minimize_adam, sigmoid

UNKNOWN = -1

WEIGHT_DECAY = 1e-4
STEPS = 120
LEARNING_RATE = 0.2


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a labelling by ``features @ weights`` for each 1, plus ``transitions[from, to]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return the most likely labels for concatenated sequences, using Viterbi decoding.

        ``start_mask`` marks the first item of each sequence. Ties resolve to label 1.
        """
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        best_0 = best_1 = 0.0
        backpointers = []
        for emission, is_start in zip(
            (features @ self.weights).tolist(), start_mask.tolist()
        ):
            if is_start:
                backpointers.append((best_1 >= best_0,) * 2)
                best_0, best_1 = 0.0, emission
            else:
                to_0 = (best_0 + trans_00, best_1 + trans_10)
                to_1 = (best_0 + trans_01, best_1 + trans_11)
                backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
                best_0, best_1 = max(to_0), max(to_1) + emission

        labels, label = [], best_1 >= best_0
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return np.array(labels[::-1], bool)

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> LinearChainCRF:
        """Fit on short, concatenated sequences by maximising the likelihood of the known labels.

        ``UNKNOWN`` labels are marginalised out, so the gradient is the difference between the
        unconstrained expectations and those clamped to the known labels (Tsuboi et al., 2008).
        """
        num_features = features.shape[1]
        if not len(labels):
            return cls(np.zeros(num_features), np.zeros((2, 2)))
        starts = np.cumsum(lengths) - lengths
        step_indices = [
            starts[lengths > step] + step for step in range(1, lengths.max())
        ]
        label_mask = np.stack([labels != 1, labels != 0])

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            emissions = features @ parameters[:num_features]
            potentials = np.stack([sigmoid(-emissions), sigmoid(emissions)])
            transitions = np.exp(parameters[num_features:].reshape(2, 2))
            marginals, counts = forward_backward(potentials, transitions, step_indices)
            clamped_marginals, clamped_counts = forward_backward(
                potentials * label_mask, transitions, step_indices
            )
            gradient = np.append(
                (marginals - clamped_marginals) @ features, counts - clamped_counts
            )
            return gradient / len(labels) + WEIGHT_DECAY * parameters

        parameters = minimize_adam(
            compute_gradient, np.zeros(num_features + 4), STEPS, LEARNING_RATE
        )
        return cls(parameters[:num_features], parameters[num_features:].reshape(2, 2))


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, step_indices: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1, and the expected transition counts.

    ``potentials`` has one row per label. ``step_indices`` holds the item indices of all sequences
    at each time step, starting from the second step.
    """
    forward = _normalize_columns(potentials)
    backward = np.ones_like(potentials)
    for indices in step_indices:
        forward[:, indices] = _normalize_columns(
            potentials[:, indices] * (transitions.T @ forward[:, indices - 1])
        )
    counts = np.zeros((2, 2))
    for indices in reversed(step_indices):
        prev_forward = forward[:, indices - 1]
        weighted_backward = potentials[:, indices] * backward[:, indices]
        prev_backward = transitions @ weighted_backward
        backward[:, indices - 1] = _normalize_columns(prev_backward)
        counts += transitions * (
            (prev_forward / (prev_forward * prev_backward).sum(axis=0))
            @ weighted_backward.T
        )
    return _normalize_columns(forward * backward)[1], counts


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
