"""A linear-chain conditional random field (CRF) that labels lines as content or boilerplate.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from feedloom.llm.ragged import Ragged

_TRAINING_STEPS = 150
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class LineField:
    """A CRF that scores ``features @ weights`` per content line, minus label transition costs.

    Attributes:
        weights: Feature weights. Positive values favour content.
        change_costs: Transition costs from boilerplate to content, and from content to boilerplate.
    """

    weights: np.ndarray
    change_costs: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return whether each line is content in its text's best labelling. Ties favour content.

        Uses the Viterbi algorithm. With two labels, it is enough to track the score margin of the
        best path ending in content over the best path ending in boilerplate.
        """
        enter_cost, exit_cost = self.change_costs.tolist()
        margins = (features * self.weights).sum(axis=1).tolist()
        labels = [False] * len(margins)
        for start, end in pairwise(offsets.tolist()):
            for line in range(start + 1, end):
                prev_margin = margins[line - 1]
                margins[line] += max(prev_margin, -enter_cost) - max(
                    prev_margin - exit_cost, 0
                )
            threshold = 0.0
            for line in reversed(range(start, end)):
                labels[line] = margins[line] >= threshold
                threshold = -enter_cost if labels[line] else exit_cost
        return np.array(labels, bool)

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1
    ) -> "LineField":
        """Return the MAP estimate for labelled chains, with a Gaussian prior centred on this model.

        ``labels`` has one row per chain, and ``features`` has an additional feature axis.
        ``l2_penalty`` is the precision of the prior. Optimizes by gradient ascent with AdaGrad.
        """
        prior = np.append(self.weights, self.change_costs)
        params = prior.copy()
        sum_sq_gradients = np.full(len(prior), 1e-9)
        for _ in range(_TRAINING_STEPS):
            model = LineField(params[:-2], params[-2:])
            gradient = model.likelihood_slope(features, labels) - l2_penalty * (
                params - prior
            )
            sum_sq_gradients += gradient**2
            params = params + _LEARNING_RATE * gradient / np.sqrt(sum_sq_gradients)
        return LineField(params[:-2], params[-2:])

    def likelihood_slope(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the chains' log-likelihood gradient using the forward-backward algorithm."""
        enter_potential, exit_potential = np.exp(-self.change_costs)
        transitions = np.array([[1, enter_potential], [exit_potential, 1]])
        odds = np.exp(features @ self.weights).T
        emissions = np.stack([np.ones_like(odds), odds], axis=2)
        # Both the forward and backward messages include the current line's emission.
        forward = emissions.copy()
        backward = emissions.copy()
        for line in range(1, len(emissions)):
            forward[line] *= _normalize(forward[line - 1]) @ transitions
            backward[-line - 1] *= _normalize(backward[-line]) @ transitions.T

        content_probs = _normalize(forward * backward / emissions)[:, :, 1].T
        pair_scores = forward[:-1, :, :, None] * transitions * backward[1:, :, None, :]
        expected = (pair_scores / pair_scores.sum(axis=(2, 3), keepdims=True)).sum(
            axis=(0, 1)
        )
        changes = np.diff(labels.astype(int), axis=1)
        return np.append(
            np.tensordot(labels - content_probs, features, 2),
            [
                expected[0, 1] - (changes > 0).sum(),
                expected[1, 0] - (changes < 0).sum(),
            ],
        )


def build_spliced_chains(
    lines: Ragged, run_length: int = 4, chain_length: int = 16
) -> np.ndarray:
    """Build chains of line indices by concatenating shuffled runs of lines from different texts.

    When every line inherits its text's label, splicing is the only source of label transitions.
    """
    position_in_text = np.arange(len(lines.values)) - lines.offsets[lines.owners]
    offsets = np.append(
        np.flatnonzero(position_in_text % run_length == 0), len(lines.values)
    )
    runs = Ragged(np.arange(len(lines.values)), offsets)
    shuffled = runs.take(np.random.default_rng(0).permutation(len(runs))).values
    return shuffled[: len(shuffled) // chain_length * chain_length].reshape(
        -1, chain_length
    )


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
