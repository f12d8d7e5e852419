"""Vectorized character classification, word splitting and shingling for batches of UTF-8 text."""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from feedloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Bitmasks that select the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The odd integer nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Longer spans are rare, so they are hashed individually.
_MAX_BATCHED_SPAN_BYTES = 48


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset from 0 through ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    blocks = read_uint64_windows(data)
    is_long = lengths > _MAX_BATCHED_SPAN_BYTES
    hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
    active = np.flatnonzero(~is_long)
    offsets = starts[active]
    remaining = lengths[active]
    while len(active):
        hashes[active] = splitmix64(
            hashes[active] ^ (blocks[offsets] & BYTE_MASKS[np.minimum(remaining, 8)])
        )
        pending = np.flatnonzero(remaining > 8)
        active = active[pending]
        offsets = offsets[pending] + 8
        remaining = remaining[pending] - 8
    view = memoryview(data)
    spans = zip(starts[is_long].tolist(), lengths[is_long].tolist())
    digests = (
        xxhash.xxh3_64_intdigest(view[start : start + size]) for start, size in spans
    )
    hashes[is_long] = np.fromiter(digests, np.uint64)
    return hashes


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash each shingle of ``width`` words. Shorter non-empty rows produce a single shingle."""
    counts = np.maximum(
        word_hashes.lengths - width + 1, np.minimum(word_hashes.lengths, 1)
    )
    # Zero-pad each row so a short row's shingle does not extend into the next row.
    padded = np.zeros(
        len(word_hashes.values) + width * (len(word_hashes) + 1), np.uint64
    )
    starts = word_hashes.offsets[:-1] + width * np.arange(len(word_hashes))
    padded[concat_ranges(starts, word_hashes.lengths)] = word_hashes.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes *= HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    return Ragged(
        splitmix64(hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def is_in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes that occur in ``byte_set``. Intended for small sets."""
    mask = np.zeros(len(data), bool)
    for byte in byte_set:
        mask |= data == byte
    return mask


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def lower_ascii(texts: Ragged) -> Ragged:
    """Convert ASCII letters to lowercase."""
    is_upper = is_in_ascii_range(texts.values, "A", "Z")
    return Ragged(
        texts.values + is_upper * np.uint8(ord("a") - ord("A")), texts.offsets
    )


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    contents = Ragged.of_bytes(texts).to_binary()
    try:
        return contents.cast(pa.large_string())
    except pa.ArrowInvalid:
        repaired = [
            content.decode(errors="replace") for content in contents.to_pylist()
        ]
        return pa.array(repaired, pa.large_string())


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Attributes:
        data: The concatenated bytes of all texts.
        starts: The start offset of each word in ``data``, grouped by text.
        lengths: The length of each word in bytes.
    """

    data: np.ndarray
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray | None = None) -> "Words":
        """Split texts into runs of bytes in ``word_mask``. By default, split on ASCII whitespace."""
        data = texts.values
        if word_mask is None:
            word_mask = ~((data == ord(" ")) | is_in_ascii_range(data, "\t", "\r"))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
        return cls(
            data, Ragged(starts, np.searchsorted(starts, texts.offsets)), lengths
        )

    @cached_property
    def hashes(self) -> Ragged:
        """The hash of each word, grouped by text."""
        return Ragged(
            hash_spans(self.data, self.starts.values, self.lengths), self.starts.offsets
        )


class CharacterClasses:
    """A lookup table from characters to small class IDs, lazily populated by ``classify``."""

    _UNSEEN = 255

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._classify = classify
        self._classes = np.full(sys.maxunicode + 1, self._UNSEEN, np.uint8)

    def of_code_points(self, code_points: np.ndarray) -> np.ndarray:
        """Return the class of each code point."""
        classes = self._classes[code_points]
        unseen = np.unique(code_points[classes == self._UNSEEN])
        self._classes[unseen] = [
            self._classify(chr(code_point)) for code_point in unseen.tolist()
        ]
        return self._classes[code_points] if len(unseen) else classes

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character each byte belongs to. Input must be valid UTF-8."""
        byte_table = self.of_code_points(np.arange(256)).tobytes()
        classes = np.frombuffer(bytearray(data).translate(byte_table), np.uint8)
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = (data[starts] & (0x7F >> width)).astype(np.int64)
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            char_classes = self.of_code_points(code_points)
            for offset in range(width):
                classes[starts + offset] = char_classes
        return classes
