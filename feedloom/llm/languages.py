"""Language identification using averaged hashed subword embeddings and a linear softmax.

The model follows fastText: Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from feedloom.llm.batches import Columns, with_computed_columns
from feedloom.llm.ragged import Ragged, lengths_to_offsets
from feedloom.llm.samples import Sample, SampleLimit, draw_balanced_sample
from feedloom.llm.words import CharacterClasses, sanitize_utf8

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 17
_DIMENSIONS = 16

# Mini-batch size, and the minimum and maximum excerpt length in characters.
_EXCERPTS_PER_STEP = 32
_EXCERPT_CHARACTERS = (8, 256)
_STEPS_PER_LANGUAGE = 120
_EMBEDDING_RATE, _OUTPUT_RATE = 8.0, 0.05

# Every nth text of each language is held out from training to calibrate the scores.
_CALIBRATION_INTERVAL = 8
_CALIBRATION_EXCERPTS = 4000

_OTHER, _MARK, _LETTER = range(3)
_CHAR_CLASSES = CharacterClasses(
    lambda character: {"L": _LETTER, "M": _MARK}.get(
        unicodedata.category(character)[0], _OTHER
    )
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    Attributes:
        languages: Supported languages, sorted.
        embeddings: Embedding matrix with one column per subword hash bucket.
        output: Weight matrix that maps a mean embedding to per-language logits.
        least_score: Score threshold below which a prediction is rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    least_score: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        limit: SampleLimit = SampleLimit(rows=20_000, text_bytes=2**23),
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` columns of a balanced sample capped at ``limit``."""
        size = octet_length("text").alias("size")
        candidates = docs.select("doc_id", size, col("lang").alias("label"))
        return cls.from_sample(draw_balanced_sample(docs, candidates, limit))

    @classmethod
    def from_sample(
        cls, sample: Sample, false_rejection_rate: float = 0.02
    ) -> "LanguageModel":
        """Train by stochastic gradient descent on random excerpts of the texts.

        Excerpts of held-out texts then calibrate the softmax temperature and the rejection
        threshold, so that only ``false_rejection_rate`` of the correct predictions are rejected.
        """
        texts, has_letter = _normalize_texts(sample.texts)
        languages = np.unique(sample.labels[has_letter]).tolist()
        rows_by_lang = [
            np.flatnonzero(has_letter & (sample.labels == lang)) for lang in languages
        ]
        rng = np.random.default_rng(0)
        embeddings = np.zeros((_DIMENSIONS, 2**_BUCKET_BITS), np.float32)
        output = rng.normal(0, 0.5, (_DIMENSIONS, len(languages)))
        model = cls(tuple(languages), embeddings, output)
        if not languages:
            return model

        holdout = slice(_CALIBRATION_INTERVAL - 1, None, _CALIBRATION_INTERVAL)
        train_rows = [np.delete(rows, holdout) for rows in rows_by_lang]
        for lr_scale in np.linspace(
            1, 0, _STEPS_PER_LANGUAGE * len(languages), endpoint=False
        ):
            model._descend(
                *_sample_excerpts(texts, train_rows, _EXCERPTS_PER_STEP, rng), lr_scale
            )
        calibration_rows = [
            rows[holdout] if len(rows[holdout]) else rows for rows in rows_by_lang
        ]
        excerpts, labels = _sample_excerpts(
            texts, calibration_rows, _CALIBRATION_EXCERPTS, rng
        )
        return model._narrowed()._calibrated(excerpts, labels, false_rejection_rate)

    def identify(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add ``lang_pred``, its calibrated ``score``, and a ``rejected`` flag for low scores.

        Uses only the full ``text``, in one scan without a shuffle, so identical texts get identical
        results. Ties resolve to the first language. Null texts and texts without letters are
        rejected as ``und`` with score 0, as is every text if the model had no training data.
        """
        schema = "lang_pred string, score double, rejected boolean"
        return with_computed_columns(docs, ["text"], self.predict, schema, keep)

    def predict(self, texts: pa.Array) -> Columns:
        """Return the ``lang_pred``, ``score`` and ``rejected`` columns for a batch of texts."""
        normalized, has_letter = _normalize_texts(texts)
        probs = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            probs[has_letter, 1:] = _softmax(self._logits(normalized))[has_letter]
        scores = probs.max(axis=1)
        lang_codes = pa.array([UNDETERMINED, *self.languages])
        rejected = (scores < self.least_score) | (scores == 0)
        return lang_codes.take(probs.argmax(axis=1)), scores, rejected

    def _logits(self, texts: Ragged) -> np.ndarray:
        return self._means(list(_hash_subwords(texts)))[0] @ self.output

    def _means(self, subwords: list[Ragged]) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean embedding and subword count of each text."""
        counts = np.maximum(sum(ngrams.lengths for ngrams in subwords), 1)
        sums = [
            sum(
                ngrams.sums(dim_weights.take(ngrams.values), np.float32)
                for ngrams in subwords
            )
            for dim_weights in self.embeddings
        ]
        return np.transpose(sums / counts), counts

    def _descend(self, excerpts: Ragged, labels: np.ndarray, lr_scale: float) -> None:
        subwords = list(_hash_subwords(excerpts))
        means, counts = self._means(subwords)
        errors = _softmax(means @ self.output)
        errors[np.arange(len(labels)), labels] -= 1
        updates = (
            -lr_scale * _EMBEDDING_RATE * self.output @ errors.T / counts
        ).astype(np.float32)
        self.output[:] -= lr_scale * _OUTPUT_RATE * means.T @ errors
        buckets = np.concatenate([ngrams.values for ngrams in subwords])
        excerpt_ids = np.concatenate([ngrams.owners for ngrams in subwords])
        for dim_weights, update in zip(self.embeddings, updates):
            np.add.at(dim_weights, buckets, update[excerpt_ids])

    def _narrowed(self) -> "LanguageModel":
        """Precompute subword logits to speed up inference with fewer languages than dimensions."""
        if len(self.languages) >= len(self.embeddings):
            return self
        logits = (self.output.T @ self.embeddings).astype(np.float32)
        return replace(self, embeddings=logits, output=np.eye(len(logits)))

    def _calibrated(
        self, excerpts: Ragged, labels: np.ndarray, false_rejection_rate: float
    ) -> "LanguageModel":
        logits = self._logits(excerpts)
        rows = np.arange(len(labels))

        def log_loss(inv_temperature: float) -> float:
            return -np.log(
                _softmax(inv_temperature * logits)[rows, labels] + 1e-12
            ).mean()

        inv_temperature = min(np.geomspace(0.25, 4, 25), key=log_loss)
        scores = _softmax(inv_temperature * logits).max(axis=1)
        min_score = float(
            np.quantile(scores[logits.argmax(axis=1) == labels], false_rejection_rate)
        )
        return replace(
            self, output=inv_temperature * self.output, least_score=min_score
        )


def _normalize_texts(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's lowercase code points, with words delimited by 0, and a has-letter flag."""
    lowered = [f" {text.lower()} " for text in sanitize_utf8(texts).to_pylist()]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    classes = _CHAR_CLASSES.of_code_points(code_points)
    lengths = np.fromiter(map(len, lowered), np.int64)
    normalized = Ragged(code_points * (classes != _OTHER), lengths_to_offsets(lengths))
    return normalized, normalized.sums(classes == _LETTER, bool)


def _hash_subwords(texts: Ragged) -> Iterator[Ragged]:
    """Yield subword hash buckets for each n-gram length. Word delimiters count as characters."""
    size = len(texts.values)
    code_points = np.append(texts.values, np.zeros(_MAX_SUBWORD_LENGTH, np.uint32))
    in_word = code_points != 0
    hashes = np.ones(size, np.uint32)
    is_subword = in_word[:size]
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes += code_points[offset : offset + size]
        hashes ^= hashes >> 15
        hashes *= np.uint32(0x9E3779B1)
        if offset == 1:
            is_subword = is_subword | in_word[1 : size + 1]
        elif offset > 1:
            is_subword = is_subword & in_word[offset - 1 : offset - 1 + size]
        positions = np.flatnonzero(is_subword)
        buckets = (hashes.take(positions) >> (32 - _BUCKET_BITS)).astype(np.intp)
        yield Ragged(buckets, np.searchsorted(positions, texts.offsets))


def _sample_excerpts(
    texts: Ragged, rows_by_lang: list[np.ndarray], count: int, rng: np.random.Generator
) -> tuple[Ragged, np.ndarray]:
    """Sample random excerpts from each language's rows and return them with their labels."""
    labels = rng.integers(len(rows_by_lang), size=count)
    draws = zip(labels.tolist(), rng.random(count).tolist())
    rows = np.array(
        [
            rows_by_lang[lang][int(draw * len(rows_by_lang[lang]))]
            for lang, draw in draws
        ]
    )
    lengths = np.exp(rng.uniform(*np.log(_EXCERPT_CHARACTERS), count)).astype(np.int64)
    lengths = np.minimum(lengths, texts.lengths[rows])
    starts = texts.offsets[rows] + rng.integers(texts.lengths[rows] - lengths + 1)
    excerpts = texts.slices(starts, lengths)
    excerpts.values[excerpts.offsets[:-1]] = excerpts.values[
        excerpts.offsets[1:] - 1
    ] = 0
    return excerpts, labels


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
