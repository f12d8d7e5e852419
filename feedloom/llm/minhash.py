"""b-bit MinHash signatures, based on Li and König, "b-Bit Minwise Hashing" (2010)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from feedloom.llm.ragged import Ragged, is_run_start
from feedloom.llm.words import (
    HASH_MULTIPLIER,
    Words,
    lower_ascii,
    splitmix64,
    hash_shingles,
)

# Pairs estimated up to this many standard deviations below the threshold are still verified.
_NUM_STD_DEVS = 6


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and signature computation for finding similar texts.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity between shingle sets for two texts to be linked.
        band_rows: Number of MinHash values per band. Texts matching on a whole band are candidates.
        bits: Number of low bits of each MinHash value stored in a signature.
        miss_chance: False negative rate, the probability that texts exactly at the threshold share
            no band. It determines the number of bands and drops sharply for more similar texts.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    band_rows: int = 6
    bits: int = 2
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"the threshold lies between 0 and 1, not at {self.threshold}"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return math.ceil(
            math.log(self.miss_chance, 1 - float(self.threshold) ** self.band_rows)
        )

    @property
    def permutations(self) -> int:
        """The number of MinHash values per set."""
        return self.bands * self.band_rows

    @property
    def least_estimate(self) -> float:
        """The estimated similarity below which a pair almost certainly misses the threshold."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return self.threshold - _NUM_STD_DEVS * std_dev

    def shingle_sets(self, texts: Ragged) -> Ragged:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        shingles = hash_shingles(
            Words.of(lower_ascii(texts)).hashes, self.shingle_words
        )
        for start, end in pairwise(shingles.offsets.tolist()):
            shingles.values[start:end].sort()
        is_first_occurrence = is_run_start(shingles.values)
        is_first_occurrence[shingles.offsets[:-1][shingles.lengths > 0]] = True
        return shingles.where(is_first_occurrence)

    def minima(self, sets: Ragged) -> np.ndarray:
        """Return each set's hashed minimum per permutation; empty sets use a minimum of zero."""
        minima = np.zeros((self.permutations, len(sets)), np.uint32)
        non_empty = np.flatnonzero(sets.lengths)
        elements = sets.values.astype(np.uint32) | 1
        starts = sets.offsets[non_empty]
        permuted = np.empty_like(elements)
        for row, multiplier in zip(minima, self._seeds().astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts
            )
        # The low bits of a product are poorly mixed, so apply a bijective hash to the minima.
        return splitmix64(minima.T + self._seeds())

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one hash per band for each set."""
        return (
            minima.reshape(len(minima), self.bands, self.band_rows)
            .sum(axis=2)
            .astype(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's minima into bit planes of 64-bit words."""
        num_words = math.ceil(self.permutations / 64)
        planes = np.zeros((len(minima), self.bits, 64 * num_words), np.uint8)
        for bit in range(self.bits):
            planes[:, bit, : self.permutations] = (minima >> bit) & 1
        return np.packbits(planes, axis=2).view(np.uint64)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for random collisions."""
        mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def _seeds(self) -> np.ndarray:
        return splitmix64(
            np.arange(1, self.permutations + 1, dtype=np.uint64) * HASH_MULTIPLIER
        )
