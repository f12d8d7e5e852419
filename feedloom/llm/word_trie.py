"""Batch byte-pair encoding of words in a single trie traversal.

Dropping the last token of an encoding gives the encoding of a prefix. A token sequence is a valid
encoding if and only if every adjacent pair is itself a valid encoding (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The last token of a prefix can therefore be derived from
those of shorter prefixes, and words with a common prefix share that computation.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from feedloom.llm.vocabulary import ID_BITS, Vocabulary

_MAX_CACHE_ENTRIES = 2**19


@dataclass(frozen=True)
class WordTrie:
    """A trie stored as node arrays in depth-first order, excluding the root.

    Attributes:
        depths: The length of each node's prefix.
        labels: The last byte of each node's prefix.
        word_nodes: The terminal node of each word.
    """

    depths: np.ndarray
    labels: np.ndarray
    word_nodes: np.ndarray

    @classmethod
    def of(cls, distinct_words: pa.Array) -> "WordTrie":
        """Build a trie from distinct words, sorting them so neighbors share their common prefix."""
        order = pc.sort_indices(distinct_words).to_numpy().astype(np.int64)
        words = Ragged.of_bytes(distinct_words.take(order))
        starts = words.offsets[:-1]
        lengths = words.lengths
        prefix_lengths = np.zeros(len(words), np.int64)
        active = np.arange(1, len(words))
        while len(active):
            # No word is a prefix of its predecessor, so only the predecessor needs a bounds check.
            active = active[prefix_lengths[active] < lengths[active - 1]]
            pos = starts[active] + prefix_lengths[active]
            prev_pos = starts[active - 1] + prefix_lengths[active]
            active = active[words.values[pos] == words.values[prev_pos]]
            prefix_lengths[active] += 1
        suffixes = words.slices(starts + prefix_lengths, lengths - prefix_lengths)
        word_nodes = np.empty(len(words), np.int64)
        word_nodes[order] = suffixes.offsets[1:] - 1
        return cls(
            concat_ranges(prefix_lengths + 1, suffixes.lengths),
            suffixes.values,
            word_nodes,
        )


class TrieEncoder:
    """Encodes the words in a trie using a BPE vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merges = vocabulary.merges
        # (merge rank, left ID, right ID) for each token reachable through merges.
        self._origins = {token: (-1, token, token) for token in vocabulary.byte_ids()}
        seen_tokens = set(self._origins)
        for pair, (rank, token) in self._merges.items():
            left, right = divmod(pair, 2**ID_BITS)
            if token in seen_tokens or not seen_tokens >= {left, right}:
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            seen_tokens.add(token)
            if self._origins.keys() >= {left, right} and self._stay_apart(pair, rank):
                self._origins[token] = (rank, left, right)

        # Automaton states track the longest input suffix that is also a token prefix.
        self._ids = {vocabulary.tokens[token]: token for token in self._origins}
        prefixes = {
            text[:length] for text in self._ids for length in range(1, len(text) + 1)
        }
        self._beginnings = [b"", *prefixes]
        self._states = {text: state for state, text in enumerate(self._beginnings)}
        self._steps, self._fits = _BoundedCache(self._step), _BoundedCache(
            self._stay_apart
        )

    def encode(self, trie: WordTrie) -> Ragged:
        """Return the token IDs of each word by backtracking from its terminal node."""
        last_tokens, backpointers = self._walk(trie)
        lengths = np.zeros(len(trie.word_nodes), np.int64)
        word_indices = np.arange(len(lengths))
        nodes = trie.word_nodes
        steps = []
        while len(word_indices):
            steps.append((word_indices, last_tokens[nodes]))
            lengths[word_indices] += 1
            nodes = backpointers[nodes]
            word_indices = word_indices[nodes >= 0]
            nodes = nodes[nodes >= 0]
        offsets = lengths_to_offsets(lengths)
        ids = np.empty(offsets[-1], np.int32)
        for offset_from_end, (word_indices, tokens) in enumerate(steps, 1):
            ids[offsets[word_indices + 1] - offset_from_end] = tokens
        return Ragged(ids, offsets)

    def _walk(self, trie: WordTrie) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token of each node's prefix and the node before it (-1 if none)."""
        height = int(trie.depths.max(initial=0)) + 1
        # Automaton state, last token and node at each depth of the path to the current node.
        states = [0] * height
        left_tokens = [0] * height
        path = [-1] * height
        transitions = self._steps
        is_valid_pair = self._fits
        last_tokens = []
        backpointers = []
        for node, (depth, byte) in enumerate(
            zip(trie.depths.tolist(), trie.labels.tobytes())
        ):
            states[depth], candidates = transitions[states[depth - 1] | byte]
            for token, length in candidates:
                if (
                    length == depth
                    or is_valid_pair[left_tokens[depth - length] | token]
                ):
                    break
            left_tokens[depth], path[depth] = token << ID_BITS, node
            last_tokens.append(token)
            backpointers.append(path[depth - length])
        return np.array(last_tokens, np.int32), np.array(backpointers, np.int64)

    def _step(self, state_and_byte: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        """Return the next state and the (ID, length) of each token ending there, longest first."""
        state, byte = divmod(state_and_byte, 256)
        text = self._beginnings[state] + bytes([byte])
        while text not in self._states:
            text = text[1:]
        suffixes = (text[start:] for start in range(len(text)))
        candidates = tuple(
            (self._ids[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._ids
        )
        return self._states[text] * 256, candidates

    def _stay_apart(self, pair: int, rank_limit: int = 2**ID_BITS) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes each token's merges in reverse order. At every stage, the boundary symbols must not
        merge before that stage ends. Rank ties are resolved left to right.
        """
        left, right = divmod(pair, 2**ID_BITS)
        while True:
            merge = self._merges.get(left << ID_BITS | right)
            if merge and merge[0] < rank_limit:
                return False
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_start
            else:
                return True


class _BoundedCache(dict):
    """A memoization cache that evicts all entries when full."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: int):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value
