"""Encode text to byte-level BPE token IDs and decode token IDs to text."""

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.llm.batches import Columns, with_computed_columns, iter_chunks
from feedloom.llm.pretokens import preserves_whitespace, pretokenize_byte_level
from feedloom.llm.ragged import Ragged
from feedloom.llm.vocabulary import Vocabulary
from feedloom.llm.word_trie import TrieEncoder, WordTrie
from feedloom.llm.words import sanitize_utf8

# Bytes of text per batch. All words in a batch share one trie.
TRIE_BYTES = 6 * 2**20


def encode(
    docs: DataFrame, tokenizer: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Tokenize the full ``text`` into an ``ids`` column, in a single scan with no shuffle.

    ``tokenizer`` is the content of a tokenizer JSON file. IDs match the ``tokenizers`` library with
    no special tokens inserted; special tokens already in the text map to their IDs. Null or empty
    text yields no IDs. Rows are encoded independently, without deduplication.
    """
    require_reversible(tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        return [encode_texts(tokenizer, texts).to_lists()]

    return with_computed_columns(
        docs, ["text"], encode_batch, "ids array<int>", keep, TRIE_BYTES
    )


def decode(
    df: DataFrame, tokenizer: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    require_reversible(tokenizer)

    def decode_batch(ids: pa.Array) -> Columns:
        return [decode_ids(tokenizer, Ragged.of_lists(ids))]

    return with_computed_columns(df, ["ids"], decode_batch, "decoded string", keep)


def round_trip(
    docs: DataFrame, tokenizer: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Fuse ``encode`` and ``decode`` so each task needs one Python worker instead of two."""
    require_reversible(tokenizer)

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = encode_texts(tokenizer, texts).to_lists()
        id_chunks = (
            Ragged.of_lists(chunk["ids"])
            for chunk in iter_chunks(pa.record_batch({"ids": ids}))
        )
        return ids, pa.concat_arrays(
            [decode_ids(tokenizer, id_chunk) for id_chunk in id_chunks]
        )

    return with_computed_columns(
        docs,
        ["text"],
        round_trip_batch,
        "ids array<int>, decoded string",
        keep,
        TRIE_BYTES,
    )


def require_reversible(tokenizer: str) -> None:
    """Raise ``ValueError`` unless the tokenizer is lossless."""
    if not preserves_whitespace(tokenizer):
        raise ValueError(
            "the tokenizer drops white space, so its tokens can only be counted"
        )


def encode_texts(tokenizer: str, texts: pa.Array) -> Ragged:
    """Return the token IDs of each text, encoding each distinct word and prefix only once."""
    special_tokens = _get_vocabulary(tokenizer).specials
    words = pretokenize_byte_level(texts, special_tokens)
    encodings = _get_encoder(tokenizer).encode(WordTrie.of(words.distinct))
    starts = encodings.offsets[:-1]
    lengths = encodings.lengths.copy()
    for special_token, token_id in special_tokens.items():
        if (word_index := words.distinct.index(special_token.encode()).as_py()) >= 0:
            encodings.values[starts[word_index]], lengths[word_index] = token_id, 1
    indices = words.numbers
    return encodings.slices(starts[indices.values], lengths[indices.values]).joined(
        indices.offsets
    )


def decode_ids(tokenizer: str, ids: Ragged) -> pa.Array:
    """Decode each row of token IDs to text."""
    token_bytes = _get_token_bytes(tokenizer)
    unknown_id = len(token_bytes) - 1
    lookup_ids = np.where(
        (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
    )
    return sanitize_utf8(
        token_bytes.take(lookup_ids.astype(np.int64)).joined(ids.offsets).to_binary()
    )


@lru_cache(1)
def _get_vocabulary(tokenizer: str) -> Vocabulary:
    return Vocabulary.parse(tokenizer)


@lru_cache(1)
def _get_encoder(tokenizer: str) -> TrieEncoder:
    return TrieEncoder(_get_vocabulary(tokenizer))


@lru_cache(1)
def _get_token_bytes(tokenizer: str) -> Ragged:
    """Return token bytes indexed by ID, with a trailing empty row for unknown IDs."""
    vocabulary = _get_vocabulary(tokenizer)
    tokens = vocabulary.tokens | {
        id_: text.encode() for text, id_ in vocabulary.specials.items()
    }
    return Ragged.of_bytes(
        pa.array([tokens.get(id_, b"") for id_ in range(max(tokens) + 2)])
    )
