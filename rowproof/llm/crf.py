"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

Each position in a sequence has named features, whose weights apply when its label is 1, and an edge
type linking it to the previous position, which selects one of ``n_joints`` transition matrices.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from rowproof.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges


@dataclass(frozen=True)
class LinearChainCRF:
    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], edge_types: Sequence[int]
    ) -> list[int]:
        """Return the most probable label sequence using the Viterbi algorithm. Ties resolve to 0."""
        if not features:
            return []
        emissions = [
            sum(filter(None, map(self.weights.get, names))) for names in features
        ]
        score_zero, score_one, backpointers = 0.0, emissions[0], []
        for emission, edge_type in zip(emissions[1:], edge_types[1:]):
            from_zero, from_one = self.transitions[edge_type]
            path_scores = [
                (score_zero + from_zero[label], score_one + from_one[label])
                for label in (0, 1)
            ]
            backpointers.append(
                [int(via_one > via_zero) for via_zero, via_one in path_scores]
            )
            score_zero, score_one = max(path_scores[0]), max(path_scores[1]) + emission
        labels = [int(score_one > score_zero)]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def fit(
    features: Sequence[Sequence[str]],
    edge_types: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    *,
    n_joints: int,
    steps: int = 80,
    penalty: float = 0.5,
) -> LinearChainCRF:
    """Fit a CRF to concatenated labelled sequences by maximising the log-likelihood with an L2 ``penalty``.

    The optimiser is Rprop: each weight has its own step size, which grows while its gradient keeps the same sign.
    """
    position_indices = parent_indices(np.array([len(names) for names in features], int))
    feature_ids, feature_names = pd.factorize(
        np.array([name for names in features for name in names], object)
    )
    parameters, direction = np.zeros((2, len(feature_names) + 4 * n_joints))
    step_sizes = np.full(len(parameters), 0.05)
    weights = parameters[: len(feature_names)]
    transitions = parameters[len(feature_names) :].reshape(n_joints, 2, 2)

    edge_targets = np.flatnonzero(concat_ranges(0, lengths))
    observed = np.zeros_like(transitions)
    np.add.at(
        observed,
        (edge_types[edge_targets], labels[edge_targets - 1], labels[edge_targets]),
        1,
    )
    for _ in range(steps if len(labels) else 0):
        emissions = np.bincount(position_indices, weights[feature_ids], len(labels))
        marginals, pair_marginals = compute_marginals(
            emissions, transitions[edge_types], lengths
        )
        expected = [
            pair_marginals[edge_targets[edge_types[edge_targets] == edge_type]].sum(
                axis=0
            )
            for edge_type in range(n_joints)
        ]
        feature_gradient = np.bincount(
            feature_ids, (labels - marginals)[position_indices], len(feature_names)
        )
        gradient = (
            np.append(feature_gradient, observed - expected) - penalty * parameters
        )
        sign_agreement = direction * gradient
        step_sizes *= np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1)
        direction = np.where(sign_agreement < 0, 0, np.sign(gradient))
        parameters += direction * step_sizes
    return LinearChainCRF(
        dict(zip(feature_names, weights.tolist())), transitions.tolist()
    )


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on all sequences at once. Return each position's marginal probability of label 1 and
    its pairwise marginals over (previous label, current label). ``transitions`` has a 2 x 2 matrix per position.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    forward = np.column_stack([np.zeros_like(emissions), emissions])
    log_potentials = transitions + forward[:, None, :]
    backward = np.zeros_like(forward)
    indices_by_timestep = [
        starts[lengths > timestep] + timestep for timestep in range(1, lengths.max())
    ]
    for indices in indices_by_timestep:
        forward[indices] = np.logaddexp.reduce(
            forward[indices - 1, :, None] + log_potentials[indices], axis=1
        )
    for indices in reversed(indices_by_timestep):
        backward[indices - 1] = np.logaddexp.reduce(
            log_potentials[indices] + backward[indices, None, :], axis=2
        )
    log_partition = np.logaddexp.reduce(forward + backward, axis=1)
    pair_log_probs = (
        np.roll(forward, 1, axis=0)[:, :, None]
        + log_potentials
        + backward[:, None, :]
        - log_partition[:, None, None]
    )
    pair_log_probs[starts[lengths > 0]] = -np.inf
    return np.exp(forward[:, 1] + backward[:, 1] - log_partition), np.exp(
        pair_log_probs
    )
