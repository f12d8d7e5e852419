"""Generative label model that combines noisy labelling functions into label probabilities.

Follows Ratner et al., "Data Programming" (2016). Each labelling function (LF) fires or abstains
with a probability conditioned on the true label and on one other LF. The dependencies form a
Chow-Liu tree (Chow and Liu, 1968), so correlated LFs are not counted as independent evidence.
"""

from dataclasses import dataclass

import numpy as np

UNLABELLED = -1

_NUM_ITERATIONS = 100

# LFs with an absolute correlation below this threshold are treated as independent.
_MIN_CORRELATION = 0.25

# Prior firing rates of an LF on texts of its own label and of the opposite label.
# The strength of the prior is given as a pseudo-count of texts.
_PRIOR_RATES = (0.3, 0.01)
_PRIOR_TEXTS = 2.0


@dataclass(frozen=True)
class LabelModel:
    """A label model fitted to the votes of labelling functions (LFs).

    Attributes:
        sides: Polarity of each LF: the label, 0 or 1, that it votes for.
        balance: Class prior of label 1.
        parents: Parent of each LF in the dependency tree, or its own index if it has none.
        rates: Firing probabilities, indexed by label, parent vote and LF.
        accuracies: Probability that each LF is correct when it fires.
        correlations: Pairwise within-class correlations between LFs.
    """

    sides: np.ndarray
    balance: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        polarities: np.ndarray,
    ) -> "LabelModel":
        """Fit by expectation-maximization, starting from a soft majority vote.

        Each row of ``votes`` records which LFs fired. ``counts`` gives the number of texts per row,
        and ``labels`` gives their known label, or ``UNLABELLED``.
        """
        probs = sigmoid(votes @ (2 * polarities - 1) - 1.0)
        for _ in range(_NUM_ITERATIONS):
            probs = np.where(labels == UNLABELLED, probs, labels)
            model = cls._most_likely(
                votes, np.stack([1 - probs, probs]) * counts, polarities
            )
            probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        rates = self.rates[
            :, _parent_votes(votes, self.parents), np.arange(len(self.sides))
        ]
        log_probs = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(
            log_probs[1] - log_probs[0] + np.log(self.balance / (1 - self.balance))
        )

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, soft_counts: np.ndarray, polarities: np.ndarray
    ) -> "LabelModel":
        """Run the M-step. ``soft_counts`` holds the expected number of texts per label and row."""
        correlations = _correlations(votes, soft_counts)
        parents = _maximum_spanning_tree(np.abs(correlations))
        prior = np.where(polarities == np.arange(2)[:, None], *_PRIOR_RATES)

        def estimate_rate(mask: np.ndarray) -> np.ndarray:
            masked_fire_counts = soft_counts @ (votes & mask) + _PRIOR_TEXTS * prior
            return masked_fire_counts / (soft_counts @ mask + _PRIOR_TEXTS)

        fire_counts = soft_counts @ votes + _PRIOR_TEXTS * prior
        parent_votes = _parent_votes(votes, parents)
        return cls(
            sides=polarities,
            balance=float((soft_counts[1].sum() + 1) / (soft_counts.sum() + 2)),
            parents=parents,
            rates=np.stack(
                [estimate_rate(parent_votes == 0), estimate_rate(parent_votes == 1)],
                axis=1,
            ),
            accuracies=fire_counts[polarities, np.arange(len(polarities))]
            / fire_counts.sum(axis=0),
            correlations=correlations,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents != np.arange(len(parents)))).astype(np.int8)


def _correlations(votes: np.ndarray, soft_counts: np.ndarray) -> np.ndarray:
    scatter = _PRIOR_TEXTS * np.eye(votes.shape[1])
    for weights in soft_counts:
        centred = votes - weights @ votes / max(weights.sum(), 1e-9)
        scatter += (centred.T * weights) @ centred
    scales = np.sqrt(np.diag(scatter))
    return scatter / np.outer(scales, scales)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree, using Prim's algorithm from node 0.

    A node whose edge weight is below ``_MIN_CORRELATION`` is its own parent.
    """
    parents = np.zeros(len(weights), int)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), weights, -1)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child] = parent if cut_weights.max() >= _MIN_CORRELATION else child
        visited[child] = True
    return parents
