"""Weakly supervised toxicity scoring: labeling functions, a label model and a linear classifier."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.batches import (
    Columns,
    with_computed_columns,
    chunk_texts,
    filter_by_text,
)
from feedloom.llm.label_model import UNLABELLED, LabelModel, sigmoid
from feedloom.llm.lexicons import Lexicons, TermMiner, Terms
from feedloom.llm.samples import (
    SampleLimit,
    binary_labels,
    draw_balanced_sample,
    labelled_sizes,
)
from feedloom.llm.toxicity_voters import (
    LABELING_POLARITIES,
    LabelingFunctions,
    get_abusive_terms,
)

_TOXICITY_THRESHOLD = 0.5
_VOTER_BITS = 1 << np.arange(len(LABELING_POLARITIES))

# Reference document length, in words, for feature normalization.
_TYPICAL_WORD_COUNT = 100

_L2_PENALTY = 0.3
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the words and stems of a text.

    Attributes:
        label_model: Labeling function accuracies and correlations, in ``LABELING_POLARITIES`` order.
        lexicons: The terms used for feature extraction.
        weights: The coefficient of each feature.
    """

    label_model: LabelModel
    lexicons: Lexicons
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_limit: SampleLimit = SampleLimit(rows=12_000, text_bytes=2**24),
    ) -> "ToxicityModel":
        """Train on ``docs``, given ``labels`` with ``toxic`` (1 or 0) for some ``doc_id`` values.

        1. Extend the fixed labeling functions with lexicons mined from the labeled texts in a
           sample capped by ``sample_limit``.
        2. Apply all labeling functions to all documents and fit the label model to vote pattern
           counts. The number of patterns is bounded by the number of functions, not corpus size.
        3. Train the classifier on the sample, using the posteriors as soft labels.

        Null labels are treated as missing. With no labels, only the fixed functions contribute.
        """
        candidates = labelled_sizes(docs, labels, "toxic", "left").fillna(
            {"label": UNLABELLED}
        )
        sample = draw_balanced_sample(docs, candidates, sample_limit)
        miner = TermMiner(sample.texts)
        chunks = chunk_texts(sample.texts)
        labeling_fns = LabelingFunctions(*miner.mine(sample.labels))
        label_model = _fit_label_model(docs, labels, labeling_fns)

        posterior = label_model.posterior(
            np.vstack([labeling_fns.votes(texts) for texts in chunks])
        )
        soft_labels = np.where(sample.labels == UNLABELLED, posterior, sample.labels)
        lexicons = Lexicons([get_abusive_terms(), *miner.mine(np.rint(soft_labels))])
        features = np.vstack([_extract_features(lexicons, texts) for texts in chunks])
        return cls(
            label_model,
            lexicons,
            _fit_logistic_regression(features, soft_labels, sample.weights),
        )

    def score(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add a toxicity ``score`` in [0, 1] and a ``predicted`` label (1 if the score is >= 0.5).

        Scoring takes a single scan with no shuffle and depends only on the full ``text``, so
        identical texts get identical scores. Null or empty text scores as text with no matches.
        """

        def predict(texts: pa.Array) -> Columns:
            scores = self.scores(texts)
            return scores, (scores >= _TOXICITY_THRESHOLD).astype(np.int32)

        return with_computed_columns(
            docs, ["text"], predict, "score double, predicted int", keep
        )

    def without_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out documents that ``score`` predicts to be toxic, leaving the rest unchanged."""
        return filter_by_text(
            docs, lambda texts: self.scores(texts) < _TOXICITY_THRESHOLD
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            (_extract_features(self.lexicons, texts) * self.weights).sum(axis=1)
        )


def _fit_label_model(
    docs: DataFrame, labels: DataFrame, labeling_fns: LabelingFunctions
) -> LabelModel:
    def compute_vote_masks(texts: pa.Array) -> Columns:
        return [labeling_fns.votes(texts) @ _VOTER_BITS]

    vote_counts = (
        with_computed_columns(
            docs, ["text"], compute_vote_masks, "votes bigint", ["doc_id"]
        )
        .join(binary_labels(labels, "toxic"), "doc_id", "left")
        .fillna({"label": UNLABELLED})
        .groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    vote_masks, gold_labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    polarities = np.array(list(LABELING_POLARITIES.values()))
    return LabelModel.fit(
        (vote_masks[:, None] & _VOTER_BITS) > 0, counts, gold_labels, polarities
    )


def _extract_features(lexicons: Lexicons, texts: pa.Array) -> np.ndarray:
    """Build the feature matrix: intercept, lexicon presence and density, and term frequencies."""
    terms = Terms.of(texts)
    hits, row_indices, term_indices = lexicons.find(terms)
    length_norm = np.maximum(terms.words.lengths / _TYPICAL_WORD_COUNT, 1)[:, None]
    term_counts = np.zeros((len(length_norm), len(lexicons.terms)), np.float32)
    np.add.at(term_counts, (row_indices, term_indices), 1)
    columns = (
        np.ones_like(length_norm),
        hits > 0,
        hits > 1,
        np.minimum(hits / length_norm, 2),
        np.log1p(hits / np.sqrt(length_norm)),
        np.log1p(term_counts / np.sqrt(length_norm)),
    )
    return np.hstack(columns)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit weights that minimize cross-entropy against soft labels, using Newton's method.

    L2 regularization shrinks the weights toward 0 and the intercept toward a non-toxic prior.
    """
    sample_weights = sample_weights * len(sample_weights) / max(sample_weights.sum(), 1)
    prior = np.zeros(features.shape[1])
    prior[0] = -3

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = _L2_PENALTY / 2 * ((weights - prior) ** 2).sum()
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    weights = prior
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - targets)) + _L2_PENALTY * (
            weights - prior
        )
        scaled = features * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + _L2_PENALTY * np.eye(len(prior)), gradient
        )
        weights = min((weights - step / 2**halvings for halvings in range(6)), key=loss)
        if gradient @ step < 1e-3:
            break
    return weights
