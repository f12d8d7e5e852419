"""Match word and stem lexicons against texts, and mine new terms from labelled texts.

A term is a 64-bit integer: either the hash of a lowercased word, or its leading bytes (a stem).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.batches import chunk_texts
from feedloom.llm.ragged import Ragged, run_offsets
from feedloom.llm.words import (
    BYTE_MASKS,
    HASH_MULTIPLIER,
    CharacterClasses,
    Words,
    read_uint64_windows,
    splitmix64,
    sanitize_utf8,
    hash_shingles,
)

_STEM_BYTES = range(4, 9)
_WORD_CHARS = CharacterClasses(str.isalnum)
_FILTER_BITS = 18

# Minimum hit count and hits per word for hits to count as frequent within a text.
_MIN_FREQUENT_HITS = 2
_MIN_HIT_DENSITY = 0.005

# Minimum document frequency of a mined term, and its minimum lift in texts with label 1.
_MIN_DOC_FREQUENCY = 3
_MIN_LIFT = 6

# Approximate number of terms allowed to pass by chance, per type of evidence.
_EXPECTED_FALSE_POSITIVES = 0.1


def has_frequent_hits(hit_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return whether each text meets both the minimum hit count and the minimum hit density."""
    return hit_counts >= np.maximum(_MIN_FREQUENT_HITS, _MIN_HIT_DENSITY * word_counts)


@dataclass(frozen=True)
class Terms:
    """Word hashes and prefixes for a batch of texts.

    Attributes:
        words: Hashes of the alphanumeric tokens in each text.
        heads: Prefix of each word, up to eight bytes long.
    """

    words: Ragged
    heads: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenize full texts into words. Null texts produce no words."""
        lowered = Ragged.of_bytes(pc.utf8_lower(sanitize_utf8(texts)))
        words = Words.of(lowered, _WORD_CHARS.of_bytes(lowered.values).view(bool))
        prefixes = read_uint64_windows(lowered.values)[words.starts.values]
        return cls(words.hashes, prefixes & BYTE_MASKS[np.minimum(words.lengths, 8)])

    def kinds(self) -> Iterator[np.ndarray]:
        """Yield whole-word terms, then stems of each length, with 0 where a word is too short."""
        yield self.words.values
        for length in _STEM_BYTES:
            yield (self.heads & BYTE_MASKS[length]) * (
                self.heads > BYTE_MASKS[length - 1]
            )


def words_to_terms(words: Iterable[str]) -> np.ndarray:
    """Convert words to sorted, deduplicated whole-word terms."""
    return np.unique(Terms.of(pa.array([" ".join(words)])).words.values)


class Lexicons:
    """A combined index for looking up several lexicons at once.

    Attributes:
        terms: Sorted union of the terms in all lexicons.
    """

    def __init__(self, lexicons: Sequence[np.ndarray]) -> None:
        self.terms = np.unique(np.concatenate(lexicons))
        self._members = [np.isin(self.terms, lexicon) for lexicon in lexicons]
        self._may_be_term = np.zeros(2**_FILTER_BITS, bool)
        self._may_be_term[_slots(self.terms)] = True

    def find(self, terms: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return matched word counts per text and lexicon, and each match's text and term index."""
        matches = []
        for word_terms in terms.kinds():
            word_ids = np.flatnonzero(self._may_be_term.take(_slots(word_terms)))
            term_ids = np.searchsorted(self.terms, word_terms[word_ids], "right") - 1
            is_match = self.terms[term_ids] == word_terms[word_ids]
            matches.append((word_ids[is_match], term_ids[is_match]))
        word_ids, term_ids = map(np.concatenate, zip(*matches))
        offsets = terms.words.offsets
        hit_offsets = [
            np.searchsorted(np.unique(word_ids[mask[term_ids]]), offsets)
            for mask in self._members
        ]
        return (
            np.diff(hit_offsets).T,
            np.searchsorted(offsets, word_ids, "right") - 1,
            term_ids,
        )


class TermMiner:
    """Mines a sample for terms that discriminate texts with label 1."""

    def __init__(self, texts: pa.Array) -> None:
        postings = [[] for _ in range(1 + len(_STEM_BYTES))]
        signatures = []
        n_texts = 0
        for terms in map(Terms.of, chunk_texts(texts)):
            for kind_postings, word_terms in zip(postings, terms.kinds()):
                kind_postings.append(_sightings(terms.words, word_terms, n_texts))
            signatures.append(_minhash_shingles(terms.words))
            n_texts += len(terms.words)
        # Drop most near-duplicates, which would make all their rare words look significant.
        first_ids = [
            np.unique(row, return_index=True)[1] for row in np.hstack(signatures)
        ]
        self._is_original = np.bincount(
            np.concatenate(first_ids), minlength=n_texts
        ) == len(first_ids)
        self._kinds = [
            _filter_by_doc_frequency(postings.pop(0)) for _ in range(len(postings))
        ]

    def mine(
        self, labels: np.ndarray, top_k: int = 192
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``top_k`` most discriminative words and stems, using texts labelled 0 or 1.

        A term qualifies if it is present, or frequent, in far more texts with label 1 than expected
        by chance.
        """
        class_masks = [self._is_original & (labels == label) for label in (0, 1)]
        candidates = []
        for vocab, term_ids, text_ids, is_frequent in self._kinds:
            scores = np.zeros(len(vocab))
            for posting_mask in (True, is_frequent):
                ids_by_class = (
                    term_ids[mask[text_ids] & posting_mask] for mask in class_masks
                )
                doc_freqs = [
                    np.bincount(ids, minlength=len(vocab)) for ids in ids_by_class
                ]
                scores = np.maximum(
                    scores, _significance_scores(*doc_freqs, *map(np.sum, class_masks))
                )
            candidates.append((vocab[scores > 0], scores[scores > 0]))
        groups = (candidates[0], map(np.concatenate, zip(*candidates[1:])))
        return tuple(
            vocab[np.lexsort((vocab, -scores))[:top_k]] for vocab, scores in groups
        )


def _slots(terms: np.ndarray) -> np.ndarray:
    return ((terms * HASH_MULTIPLIER) >> (64 - _FILTER_BITS)).view(np.int64)


def _sightings(
    words: Ragged, terms: np.ndarray, text_offset: int
) -> tuple[np.ndarray, ...]:
    """Return one posting per distinct term and text: the term, text index and is-frequent flag."""
    encoded = pa.array(terms).dictionary_encode()
    pairs = np.sort(
        (encoded.indices.to_numpy().astype(np.int64) << 32 | words.owners)[terms != 0]
    )
    runs = run_offsets(pairs)
    term_ids = pairs[runs[:-1]] >> 32
    text_ids = pairs[runs[:-1]].astype(np.int32)
    is_frequent = has_frequent_hits(np.diff(runs), words.lengths[text_ids])
    return encoded.dictionary.to_numpy()[term_ids], text_offset + text_ids, is_frequent


def _filter_by_doc_frequency(
    postings: list[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, ...]:
    """Drop rare terms and return the vocabulary and its postings, with terms encoded as indices."""
    terms, text_ids, is_frequent = map(np.concatenate, zip(*postings))
    vocab, doc_freqs = np.unique(terms, return_counts=True)
    vocab = vocab[doc_freqs >= _MIN_DOC_FREQUENCY]
    term_ids = pc.index_in(terms, pa.array(vocab)).fill_null(-1).to_numpy()
    return vocab, *(
        column[term_ids >= 0] for column in (term_ids, text_ids, is_frequent)
    )


def _minhash_shingles(words: Ragged, n_hashes: int = 3) -> np.ndarray:
    """Compute each text's MinHash signature over five-word shingles to detect near-duplicates."""
    shingles = hash_shingles(words, 5)
    signatures = np.zeros((n_hashes, len(words)), np.uint64)
    non_empty = np.flatnonzero(shingles.lengths)
    hashes = shingles.values
    for row in signatures:
        hashes = splitmix64(hashes)
        row[non_empty] = np.minimum.reduceat(hashes, shingles.offsets[non_empty])
    return signatures


def _significance_scores(
    neg_counts: np.ndarray, pos_counts: np.ndarray, n_neg: int, n_pos: int
) -> np.ndarray:
    """Score terms by their log-likelihood ratio minus a multiple-testing threshold."""
    doc_freqs = neg_counts + pos_counts
    scores = np.zeros(len(pos_counts))
    has_min_lift = pos_counts * n_neg > _MIN_LIFT * (neg_counts + 0.5) * n_pos
    candidates = np.flatnonzero(has_min_lift & (pos_counts >= _MIN_DOC_FREQUENCY))
    n_tests_by_freq = np.cumsum(np.bincount(doc_freqs)[::-1])[::-1]
    scores[candidates] = -np.log(
        n_tests_by_freq[doc_freqs[candidates]] / _EXPECTED_FALSE_POSITIVES
    )
    for observed, class_size in (
        (neg_counts[candidates], n_neg),
        (pos_counts[candidates], n_pos),
    ):
        expected = doc_freqs[candidates] * class_size / (n_neg + n_pos)
        scores[candidates] += observed * np.log(np.maximum(observed, 1) / expected)
    return scores
