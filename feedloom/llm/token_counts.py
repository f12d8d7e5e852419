"""BPE token counting without materializing the token sequences."""

from collections.abc import Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.batches import Columns, with_computed_columns
from feedloom.llm.pretokens import (
    pretokenize_normalized,
    preserves_whitespace,
    pretokenize_byte_level,
)
from feedloom.llm.ragged import Ragged
from feedloom.llm.vocabulary import ID_BITS, Vocabulary

# Each distinct word is processed once per chunk, so larger chunks save work.
_CHUNK_BYTES = 2**22

# Limits of the per-worker token count cache: number of entries and word length in bytes.
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_BYTES = 32

# Marks symbols removed by a merge and the ends of the linked list. Never occurs in a merge rule.
_SENTINEL_ID = 2**ID_BITS - 1


def count_tokens(
    docs: DataFrame, tokenizer: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full ``text``, in one scan without a shuffle.

    ``tokenizer`` is the content of a tokenizer JSON file. Counts match the ``tokenizers`` library
    with no special tokens added; a special token already in a text counts as one. A null or empty
    text has zero bytes and tokens. Rows are counted independently, including duplicates.
    """
    preserves_whitespace(tokenizer)

    def count_batch(texts: pa.Array) -> Columns:
        return Ragged.of_bytes(texts).lengths, _get_token_counter(tokenizer).of_texts(
            texts
        )

    return with_computed_columns(
        docs,
        ["text"],
        count_batch,
        "n_bytes bigint, n_tokens bigint",
        keep,
        _CHUNK_BYTES,
    )


class TokenCounter:
    """Counts a word's tokens as its initial symbol count minus the number of merges applied."""

    def __init__(self, tokenizer: str) -> None:
        vocabulary = Vocabulary.parse(tokenizer)
        self._keeps_spaces = preserves_whitespace(tokenizer)
        self._specials = vocabulary.specials
        self._special_words = {token.encode() for token in vocabulary.specials}
        self._merges = vocabulary.merges
        self._inner_ids = vocabulary.byte_ids()
        self._last_ids = vocabulary.byte_ids(vocabulary.word_end)
        self._remembered = lru_cache(_MAX_CACHED_WORDS)(self.of_word)

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._keeps_spaces:
            pretokens, special_counts = pretokenize_byte_level(texts, self._specials), 0
        else:
            pretokens, special_counts = pretokenize_normalized(texts, self._specials)
        tokens_per_word = [
            (
                self._remembered(word)
                if len(word) <= _MAX_CACHED_WORD_BYTES
                else self.of_word(word)
            )
            for word in pretokens.distinct.to_numpy(zero_copy_only=False)
        ]
        return (
            pretokens.numbers.sums(
                np.array(tokens_per_word, np.int64)[pretokens.numbers.values]
            )
            + special_counts
        )

    def of_word(self, word: bytes) -> int:
        """Return the number of tokens in a word, in O(n log n) time for n bytes.

        Symbols are stored in a doubly linked list, and a heap orders adjacent pairs by merge rank
        and position. Entries invalidated by an earlier merge are skipped when popped.
        """
        if word in self._special_words:
            return 1
        n_bytes, get_merge = len(word), self._merges.get
        symbols = [self._inner_ids[byte] for byte in word]
        symbols[-1:] = self._last_ids[word[-1]], _SENTINEL_ID
        prev_links = list(range(-1, n_bytes))
        next_links = list(range(1, n_bytes + 1))
        heap = [
            (merge, left)
            for left in range(n_bytes - 1)
            if (merge := get_merge(symbols[left] << ID_BITS | symbols[left + 1]))
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            merge, left = heappop(heap)
            right = next_links[left]
            if get_merge(symbols[left] << ID_BITS | symbols[right]) is not merge:
                continue
            n_merges += 1
            merged_symbol = merge[1]
            prev_index = prev_links[left]
            next_index = next_links[right]
            symbols[left], symbols[right] = merged_symbol, _SENTINEL_ID
            next_links[left], prev_links[next_index] = next_index, left
            if merge := get_merge(symbols[prev_index] << ID_BITS | merged_symbol):
                heappush(heap, (merge, prev_index))
            if merge := get_merge(merged_symbol << ID_BITS | symbols[next_index]):
                heappush(heap, (merge, left))
        return n_bytes - n_merges


@lru_cache(1)
def _get_token_counter(tokenizer: str) -> TokenCounter:
    return TokenCounter(tokenizer)
