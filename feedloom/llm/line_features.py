"""Per-text counts and per-line features used by the quality rules."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from feedloom.llm.ragged import Ragged, is_run_start, concat_ranges
from feedloom.llm.words import (
    HASH_MULTIPLIER,
    Words,
    is_in_byte_set,
    is_in_ascii_range,
    is_utf8_start_byte,
    hash_spans,
    hash_shingles,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Legal notice and site boilerplate phrases, matched only in lines of up to _NOTICE_WORDS words.
_NOTICE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie",
    "copyright",
    "javascript",
    "licensed under",
    "log in",
    "privacy policy",
    "read more",
    "released under",
    "sign up",
    "subscribe",
    "terms of use",
)
_NOTICE_WORDS = 20

# All feature values are in the range [0, 1].
FEATURES = (
    "always",
    "symbols",
    "exclamations",
    "capitals",
    "digits",
    "stutter",
    "repeated_windows",
    "repeated_line",
    "notice",
    "shortness",
    "unfinished",
)


@dataclass(frozen=True)
class TextMetrics:
    """Quality metrics for a batch of texts. Words are split on ASCII whitespace.

    Attributes:
        n_words: Number of words per text.
        word_chars: Number of code points in those words.
        n_symbols: Number of ``SYMBOLS`` characters per text.
        n_dup_lines: Number of non-blank lines that duplicate an earlier line of the same text.
        n_repeat_words: Number of words in ``REPEAT_WINDOW``-word shingles that repeat in the text.
        line_chars: Number of word code points in each non-blank line, grouped by text.
        features: One row of ``FEATURES`` per non-blank line.
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    line_chars: Ragged
    features: np.ndarray


def compute_text_metrics(texts: Ragged) -> TextMetrics:
    """Compute quality metrics for full texts, given as UTF-8 bytes."""
    data, words = texts.values, Words.of(texts)
    hashes = words.hashes
    word_starts = words.starts.values

    # Split into lines, keeping trailing newlines. Lines without words are skipped.
    line_offsets = np.union1d(texts.offsets, np.flatnonzero(data == ord("\n")) + 1)
    all_lines = Ragged(data, line_offsets)
    word_offsets = np.searchsorted(word_starts, line_offsets)
    non_blank = np.flatnonzero(np.diff(word_offsets))
    starts = line_offsets[non_blank]
    ends = line_offsets[non_blank + 1]
    lengths = ends - starts - (data[ends - 1] == ord("\n"))
    lines = Ragged(
        hash_spans(data, starts, lengths), np.searchsorted(starts, texts.offsets)
    )
    line_words = Ragged(
        hashes.values, np.append(word_offsets[non_blank], len(word_starts))
    )

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), line_offsets))[non_blank]

    word_counts = line_words.lengths
    char_counts = line_words.sums(words.lengths) - count_per_line(
        ~is_utf8_start_byte(data)
    )
    symbol_counts = count_per_line(is_in_byte_set(data, SYMBOLS))
    in_repeat = _in_repeated_window(hashes)
    is_duplicate = _is_duplicate(lines)
    last_bytes = data[(word_starts + words.lengths - 1)[line_words.offsets[1:] - 1]]
    is_notice = word_counts <= _NOTICE_WORDS
    short_lines = all_lines.take(non_blank[is_notice]).to_binary()
    is_notice[is_notice] = pc.match_substring_regex(
        short_lines, "|".join(_NOTICE_PHRASES), ignore_case=True
    )

    features = {
        "always": np.ones(len(non_blank)),
        "symbols": symbol_counts / word_counts,
        "exclamations": count_per_line(data == ord("!")) / word_counts,
        "capitals": count_per_line(is_in_ascii_range(data, "A", "Z"))
        / np.maximum(char_counts, 1),
        "digits": count_per_line(is_in_ascii_range(data, "0", "9"))
        / np.maximum(char_counts, 1),
        "stutter": line_words.sums(_repeats_previous_word(line_words)) / word_counts,
        "repeated_windows": line_words.sums(in_repeat) / word_counts,
        "repeated_line": is_duplicate,
        "notice": is_notice,
        "shortness": 1 / word_counts,
        "unfinished": (last_bytes < 0x80) & ~is_in_byte_set(last_bytes, b".!?\"')"),
    }
    return TextMetrics(
        n_words=hashes.lengths,
        word_chars=lines.sums(char_counts),
        n_symbols=lines.sums(symbol_counts),
        n_dup_lines=lines.sums(is_duplicate),
        n_repeat_words=hashes.sums(in_repeat),
        line_chars=Ragged(char_counts, lines.offsets),
        features=np.minimum(np.column_stack([features[name] for name in FEATURES]), 1),
    )


def _salt_hashes_by_row(hashes: Ragged) -> np.ndarray:
    return hashes.values + hashes.owners.astype(np.uint64) * HASH_MULTIPLIER


def _is_duplicate(hashes: Ragged) -> np.ndarray:
    is_duplicate = np.ones(len(hashes.values), bool)
    is_duplicate[np.unique(_salt_hashes_by_row(hashes), return_index=True)[1]] = False
    return is_duplicate


def _repeats_previous_word(line_words: Ragged) -> np.ndarray:
    is_repeat = ~is_run_start(line_words.values)
    is_repeat[line_words.offsets[:-1]] = False
    return is_repeat


def _in_repeated_window(words: Ragged) -> np.ndarray:
    shingles = hash_shingles(words, REPEAT_WINDOW)
    keys = _salt_hashes_by_row(shingles)
    order = np.argsort(keys)
    dup_idx = np.flatnonzero(~is_run_start(keys[order]))
    starts = concat_ranges(words.offsets[:-1], shingles.lengths)[
        order[np.append(dup_idx, dup_idx - 1)]
    ]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered
