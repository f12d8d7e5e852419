"""Pre-tokenization: split texts into the words within which BPE merges are applied.

Tokenizers define this step with regular expressions, which take longer than the merges themselves.
This module finds the same boundaries by comparing the character classes of adjacent bytes.
"""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import normalizers, pre_tokenizers

from feedloom.llm.ragged import Ragged, is_run_start, concat_ranges
from feedloom.llm.words import (
    BYTE_MASKS,
    CharacterClasses,
    read_uint64_windows,
    is_utf8_start_byte,
    sanitize_utf8,
)

# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Normalizer and pre-tokenizer steps of the two supported tokenizer types, without the options that
# do not affect token ids.
_SPACED_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_BARE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

_LETTER, _NUMBER, _SIGN, _SPACE = range(4)

# Characters below U+0300 are already in NFC, and their casing is stable across Unicode versions.
_NEEDS_NORMALIZATION = re.compile("[^\x00-\u02ff]")
_NEEDS_NORMALIZATION_RUN = re.compile("[\x00-\u02ff]?[^\x00-\u02ff]+")


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
    matches = (
        char_class
        for char_class, example in examples.items()
        if len(pre_tokenize(example + character)) == 1
    )
    return next(matches, _SPACE)


_CHAR_CLASSES = CharacterClasses(_classify_character)


@dataclass(frozen=True)
class Pretokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    Attributes:
        distinct: The unique pre-tokens, as an Arrow binary array.
        numbers: For each text, the indices of its pre-tokens in ``distinct``.
    """

    distinct: pa.Array
    numbers: Ragged


def preserves_whitespace(tokenizer_json: str) -> bool:
    """Return whether the tokenizer keeps whitespace, or raise ``ValueError`` if it is unsupported.

    True corresponds to ``pretokenize_byte_level`` and False to ``pretokenize_normalized``.
    """
    config, steps = json.loads(tokenizer_json), []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[stage]:
            steps += config[stage].get(sequence_key, [config[stage]])
    steps = [
        {key: step[key] for key in step.keys() - {"trim_offsets"}} for step in steps
    ]
    unsupported_options = ("single_word", "lstrip", "rstrip")
    has_unsupported = any(
        token[option]
        for token in config["added_tokens"]
        for option in unsupported_options
    )
    if has_unsupported or steps not in (_SPACED_STEPS, _BARE_STEPS):
        raise ValueError("the tokenizer splits words in a way that is not supported")
    return steps == _SPACED_STEPS


def pretokenize_byte_level(texts: pa.Array, special_tokens: Iterable[str]) -> Pretokens:
    """Losslessly split texts into runs of letters, digits, symbols or whitespace.

    Each run includes its leading space. Contractions and special tokens are separate pre-tokens.
    """
    text_bytes = Ragged.of_bytes(sanitize_utf8(texts))
    data = text_bytes.values
    classes = _CHAR_CLASSES.of_bytes(text_bytes.values)
    special_starts, special_ends = _find_special_token_spans(text_bytes, special_tokens)
    is_boundary = _indices_to_mask(
        len(data), text_bytes.offsets, special_starts, special_ends
    )
    is_word_start = np.append(is_run_start(classes), True) | is_boundary

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    is_space = classes == _SPACE
    last_space_indices = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    )
    is_word_start[last_space_indices + 1] = data[last_space_indices] != ord(" ")
    while (is_continuation := ~is_utf8_start_byte(data[last_space_indices])).any():
        last_space_indices -= is_continuation
    is_word_start[last_space_indices] = True

    _split_contractions(data, is_word_start, is_boundary)
    is_word_start[
        concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    return _dictionary_encode_words(text_bytes, is_word_start)


def pretokenize_normalized(
    texts: pa.Array, special_tokens: Iterable[str]
) -> tuple[Pretokens, np.ndarray]:
    """Split NFC-normalized, lowercased texts into letter runs, symbol runs and single digits.

    Special tokens are removed first and whitespace is dropped. Returns the pre-tokens and the
    number of special tokens in each text.
    """
    special_pattern = re.compile(_special_tokens_pattern(special_tokens))
    normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])

    def normalize(text: str) -> str:
        if _NEEDS_NORMALIZATION.search(text):
            text = _NEEDS_NORMALIZATION_RUN.sub(
                lambda match: normalizer.normalize_str(match[0]), text
            )
        return text.lower()

    replaced = [
        special_pattern.subn(" ", text) for text in sanitize_utf8(texts).to_pylist()
    ]
    text_bytes = Ragged.of_bytes(
        pa.array([normalize(text) for text, _ in replaced], pa.large_string())
    )
    data = text_bytes.values
    classes = _CHAR_CLASSES.of_bytes(text_bytes.values)
    is_boundary = _indices_to_mask(len(data), text_bytes.offsets)
    is_word_start = np.append(
        is_run_start(classes) | (classes == _NUMBER) & is_utf8_start_byte(data), True
    )
    is_word_start |= is_boundary
    _split_contractions(data, is_word_start, is_boundary)

    in_word = classes != _SPACE
    pretokens = _dictionary_encode_words(
        text_bytes.where(in_word), is_word_start[np.append(in_word, True)]
    )
    return pretokens, np.array([count for _, count in replaced], np.int64)


def _special_tokens_pattern(special_tokens: Iterable[str]) -> str:
    return (
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )


def _find_special_token_spans(
    text_bytes: Ragged, special_tokens: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    finditer = re.compile(_special_tokens_pattern(special_tokens).encode()).finditer
    view = memoryview(text_bytes.values)
    bounds = zip(text_bytes.offsets[:-1].tolist(), text_bytes.offsets[1:].tolist())
    spans = [
        match.span() for start, end in bounds for match in finditer(view, start, end)
    ]
    return tuple(np.array(spans, np.int64).reshape(-1, 2).T)


def _indices_to_mask(size: int, *indices: np.ndarray) -> np.ndarray:
    mask = np.zeros(size + 1, bool)
    mask[np.concatenate(indices)] = True
    return mask


def _split_contractions(
    data: np.ndarray, is_word_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    next_bytes = read_uint64_windows(data)[apostrophes + 1]
    for suffix in _CONTRACTIONS:
        matches = apostrophes[
            next_bytes & BYTE_MASKS[len(suffix)] == int.from_bytes(suffix, "little")
        ]
        matches = matches[
            ~is_boundary[matches + 1] & ~is_boundary[matches + len(suffix)]
        ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True


def _dictionary_encode_words(
    text_bytes: Ragged, is_word_start: np.ndarray
) -> Pretokens:
    offsets = np.flatnonzero(is_word_start)
    encoded = Ragged(text_bytes.values, offsets).to_binary().dictionary_encode()
    indices = Ragged(
        encoded.indices.to_numpy(), np.searchsorted(offsets, text_bytes.offsets)
    )
    return Pretokens(encoded.dictionary, indices)
