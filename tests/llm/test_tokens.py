"""Token counts, token IDs and decoded texts match the tokenizers library."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from feedloom.llm import queries, token_ids
from feedloom.llm.ragged import Ragged
from feedloom.llm.token_counts import TokenCounter, count_tokens
from feedloom.llm.word_trie import WordTrie
from feedloom.sources.tables import create_small_df
from tests.building import collect_sorted_rows
from tests.comparing import physical_plan
from tests.llm.texts import documents, create_edge_case_documents

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  \u3000\u200b\ufeff\x00'’.!-_<|>019²½٣aAsStTdmΣςİıẞßéÅ日🙂",
    *[
        "  ",
        "'s",
        "'re",
        "'ll",
        "'ve",
        "'LL",
        "re",
        "ll",
        "the",
        " the",
        "ing",
        "aaaa",
        "=====",
    ],
    *["é", "\u0338", "\u0323\u0307", "각", "ᲐᲑ", "\U00011f04"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endoftext"],
]


def make_edge_case_texts():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xD800, 7),
        *range(0xF900, 0x20000, 3),
    ]
    runs = [char * count for char in "a =é" for count in (*range(1, 40), 5000)]
    return [
        *random_texts,
        *runs,
        *(f"A{chr(code_point)}1 {chr(code_point)}!" for code_point in code_points),
    ]


def reference_token_ids(tokenizer, texts):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_str(tokenizer).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_edge_case_texts_match_reference_ids_and_round_trip(byte_tokenizer):
    texts = make_edge_case_texts()
    ids = token_ids.encode_texts(byte_tokenizer, pa.array(texts))
    cases = zip(
        texts, ids.to_lists().to_pylist(), reference_token_ids(byte_tokenizer, texts)
    )
    assert [text for text, actual, expected in cases if actual != expected] == []
    assert token_ids.decode_ids(byte_tokenizer, ids).to_pylist() == texts


@pytest.mark.parametrize("name", ["word_tokenizer", "byte_tokenizer"])
def test_edge_case_texts_match_reference_counts(request, name):
    tokenizer = request.getfixturevalue(name)
    texts = make_edge_case_texts()
    counts = TokenCounter(tokenizer).of_texts(pa.array(texts))
    cases = zip(texts, counts, reference_token_ids(tokenizer, texts))
    assert [
        text for text, count, expected_ids in cases if count != len(expected_ids)
    ] == []


def test_decoding_random_ids_matches_reference(byte_tokenizer):
    ids = np.random.default_rng(0).integers(0, [300, 300, 50_300, 300], (3000, 4))
    expected = Tokenizer.from_str(byte_tokenizer).decode_batch(ids.tolist(), False)
    assert (
        token_ids.decode_ids(byte_tokenizer, Ragged.of_matrix(ids)).to_pylist()
        == expected
    )


def test_trie_stores_shared_prefixes_once():
    trie = WordTrie.of(pa.array([b"ten", b"tea", b"a", b"te"]))
    assert (trie.labels.tobytes(), trie.depths.tolist()) == (b"atean", [1, 1, 2, 3, 3])
    assert trie.word_nodes.tolist() == [4, 3, 0, 2]


def test_token_counts_query(spark, tables, corpus, word_tokenizer):
    counts_df = queries.token_counts(spark, tables)
    pairs = zip(corpus.items(), reference_token_ids(word_tokenizer, corpus.values()))
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for (doc_id, text), ids in pairs
    ]
    assert collect_sorted_rows(counts_df) == sorted(expected)
    assert "Exchange" not in physical_plan(counts_df)


def test_token_round_trip_query(spark, tables, corpus, byte_tokenizer):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for (doc_id, text), ids in zip(
            corpus.items(), reference_token_ids(byte_tokenizer, corpus.values())
        )
    ]
    assert collect_sorted_rows(queries.token_round_trip(spark, tables)) == sorted(
        expected
    )


def test_counts_tokens_in_edge_case_rows(spark, word_tokenizer):
    docs = create_edge_case_documents(spark, "N_TOKENS")
    actual = count_tokens(docs, word_tokenizer).toArrow().to_pydict()
    assert list(actual) == ["doc_id", "text", "a.b", "n_bytes", "n_tokens"]
    assert len(actual["text"]) == docs.count()
    assert actual["n_tokens"] == list(
        map(len, reference_token_ids(word_tokenizer, actual["text"]))
    )


def test_encodes_and_decodes_edge_case_rows(spark, byte_tokenizer):
    docs = create_edge_case_documents(spark, "ids", "decoded")
    actual = token_ids.decode(
        token_ids.encode(docs, byte_tokenizer), byte_tokenizer
    ).toArrow()
    texts = actual["text"].fill_null("").to_pylist()
    assert len(actual) == docs.count() and actual["decoded"].to_pylist() == texts
    assert actual["ids"].to_pylist() == reference_token_ids(byte_tokenizer, texts)
    assert (
        token_ids.round_trip(docs, byte_tokenizer).toArrow().to_pydict()
        == actual.to_pydict()
    )


def test_decode_skips_null_and_unknown_ids(spark, byte_tokenizer):
    ids_df = create_small_df(
        spark, [(0, None), (1, [64, None, -1, 10**6, 65])], "n int, ids array<int>"
    )
    assert collect_sorted_rows(token_ids.decode(ids_df, byte_tokenizer, ["n"])) == [
        (0, ""),
        (1, "ab"),
    ]


def test_empty_tables(spark, byte_tokenizer):
    docs = documents(spark, [])
    assert collect_sorted_rows(count_tokens(docs, byte_tokenizer)) == []
    assert collect_sorted_rows(token_ids.round_trip(docs, byte_tokenizer)) == []
    assert (
        collect_sorted_rows(
            token_ids.decode(token_ids.encode(docs, byte_tokenizer), byte_tokenizer)
        )
        == []
    )


def test_batch_with_only_null_and_empty_texts(byte_tokenizer, word_tokenizer):
    texts = pa.array([None, ""], pa.string())
    assert token_ids.encode_texts(byte_tokenizer, texts).to_lists().to_pylist() == [
        [],
        [],
    ]
    assert TokenCounter(word_tokenizer).of_texts(texts).tolist() == [0, 0]


def test_rejects_unsupported_tokenizers(spark, byte_tokenizer, word_tokenizer):
    unsupported_tokenizer = json.dumps(
        json.loads(byte_tokenizer) | {"pre_tokenizer": {"type": "Whitespace"}}
    )
    with pytest.raises(ValueError, match="not supported"):
        count_tokens(documents(spark, []), unsupported_tokenizer)
    with pytest.raises(ValueError, match="only be counted"):
        token_ids.encode(documents(spark, []), word_tokenizer)
