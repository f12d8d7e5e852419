"""Quality filtering of documents that are too short, repetitive or mostly boilerplate."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.batches import with_computed_columns, filter_by_text
from feedloom.llm.line_features import FEATURES, compute_text_metrics
from feedloom.llm.line_field import LineField, build_spliced_chains
from feedloom.llm.ragged import Ragged
from feedloom.llm.samples import (
    Sample,
    SampleLimit,
    draw_balanced_sample,
    labelled_sizes,
)

# Line feature weights before training. Positive favours content, negative favours boilerplate.
_RULE_WEIGHTS = {
    "always": 4.0,
    "symbols": -10.0,
    "exclamations": -4.0,
    "capitals": -5.0,
    "digits": -5.0,
    "stutter": -10.0,
    "repeated_windows": -2.0,
    "repeated_line": -6.0,
    "notice": -7.0,
    "shortness": -3.0,
    "unfinished": -2.0,
}
RULE_FIELD = LineField(
    np.array([_RULE_WEIGHTS[name] for name in FEATURES]), np.full(2, 1.5)
)

_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, base_failed boolean, kept boolean, content_share double,"
    " content_lines array<boolean>"
)


@dataclass(frozen=True)
class QualityRules:
    """Criteria that a document must meet to pass the quality filter.

    Attributes:
        field: Model that labels each line as content or boilerplate.
        min_content_share: Minimum fraction of word characters that are in content lines.
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words that are in repeated windows.
    """

    field: LineField = RULE_FIELD
    min_content_share: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        limit: SampleLimit = SampleLimit(rows=2000, text_bytes=2**22),
    ) -> "QualityRules":
        """Return these rules with ``field`` trained on a sample within ``limit``; see ``fit_sample``.

        ``labels`` maps a subset of ``doc_id`` values to ``quality``: 1 for good and 0 for bad.
        """
        candidates = labelled_sizes(docs, labels, "quality", "inner")
        return self.fit_sample(draw_balanced_sample(docs, candidates, limit))

    def fit_sample(self, sample: Sample) -> "QualityRules":
        """Return these rules with ``field`` trained on ``sample``.

        Lines of good texts are labelled as content, except for notices and repeated lines. Training
        needs both good and bad texts; otherwise the rules are returned unchanged.
        """
        if len(np.unique(sample.labels)) < 2:
            return self
        metrics = compute_text_metrics(Ragged.of_bytes(sample.texts))
        features = metrics.features
        chains = build_spliced_chains(metrics.line_chars)
        boilerplate_cols = [FEATURES.index("notice"), FEATURES.index("repeated_line")]
        is_high_quality = sample.labels[metrics.line_chars.owners] == 1
        is_content = is_high_quality & ~features[:, boilerplate_cols].any(axis=1)
        return replace(
            self, field=self.field.fitted(features[chains], is_content[chains])
        )

    def judge(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add quality metrics and flags for each full ``text``, in one scan without a shuffle.

        The new columns are the five counts of ``TextMetrics``; ``base_failed``, for too few words
        or too many repeats; ``kept``; ``content_share``; and ``content_lines``, the label of each
        line that contains a word. Thresholds are inclusive. A null or empty text gets all-zero
        counts and fails. Rows are evaluated independently, including duplicates.
        """
        return with_computed_columns(
            docs, ["text"], lambda texts: self.verdicts(texts).values(), _SCHEMA, keep
        )

    def passing(self, docs: DataFrame) -> DataFrame:
        """Return the documents that ``judge`` marks as ``kept``, with their columns unchanged."""
        return filter_by_text(docs, lambda texts: self.verdicts(texts)["kept"])

    def verdicts(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Compute the columns that ``judge`` adds, for a batch of texts."""
        metrics = compute_text_metrics(Ragged.of_bytes(texts))
        line_chars = metrics.line_chars
        is_content = self.field.decode(metrics.features, line_chars.offsets)
        content_share = line_chars.sums(line_chars.values * is_content) / np.maximum(
            metrics.word_chars, 1
        )
        is_repetitive = (
            100 * metrics.n_repeat_words > self.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < self.min_words) | is_repetitive
        return {
            "n_words": metrics.n_words,
            "word_chars": metrics.word_chars,
            "n_symbols": metrics.n_symbols,
            "n_dup_lines": metrics.n_dup_lines,
            "n_repeat_words": metrics.n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= self.min_content_share),
            "content_share": content_share,
            "content_lines": Ragged(is_content, line_chars.offsets).to_lists(),
        }
