"""Tests that sequence packing includes each token once, respects limits and needs little padding."""

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import queries
from feedloom.llm.packing import (
    SequenceCapacity,
    best_fit,
    tokenize_and_split,
    pack,
    build_training_sequences,
)
from tests.building import collect_sorted_rows
from tests.llm.test_tokens import reference_token_ids
from tests.llm.texts import documents, create_edge_case_documents


def pack_sequentially(lengths, capacity):
    limits, remaining, placements = capacity.limits, [], []
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    for length in lengths:
        demand = np.minimum([length, 1, length**2], limits)
        residuals = {
            n: free - demand for n, free in enumerate(remaining) if all(free >= demand)
        }
        norms = {n: (weights * residual**2).sum() for n, residual in residuals.items()}
        best_sequence = min(norms, key=norms.get, default=len(remaining))
        remaining += [limits.copy()] * (not norms)
        placements.append(
            (best_sequence, capacity.tokens - remaining[best_sequence][0])
        )
        remaining[best_sequence] -= demand
    return placements


def sequence_lengths(packed_df):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 16), max_size=60),
    st.integers(1, 6),
    st.sampled_from([0.25, 0.5, 1.0]),
    st.sampled_from([(1, 0, 0), (1, 1, 1), (0.25, 1, 4)]),
)
def test_best_fit_matches_sequential_packing(lengths, max_pieces, attention, weights):
    capacity = SequenceCapacity(16, max_pieces, attention, weights)
    lengths = sorted(lengths, reverse=True)
    sequence_ids, offsets = best_fit(np.array(lengths, int), capacity)
    assert list(zip(sequence_ids, offsets)) == pack_sequentially(lengths, capacity)


def test_query_packs_all_tokens_with_little_padding(
    spark, tables, corpus, byte_tokenizer
):
    expected = []
    for doc_id, ids in zip(
        corpus, reference_token_ids(byte_tokenizer, corpus.values())
    ):
        ids = np.array([*ids, 0], "<u4")
        ends = range(len(ids), 0, -2048)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_df = queries.packed_pieces(spark, tables)
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sorted(
        expected
    )
    token_counts = list(map(sum, sequence_lengths(packed_df)))
    assert (
        max(token_counts) <= 2048
        and len(token_counts) <= math.ceil(sum(token_counts) / 2048) + 1
    )


def test_sharded_packing_respects_limits_and_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 61 + 1 AS length"
    )
    capacity = SequenceCapacity(tokens=64, documents=3, attention=0.5)
    packed_df = pack(pieces_df, capacity, shard_pieces=400)
    sequences = sequence_lengths(packed_df)
    assert sum(map(len, sequences)) == 3000
    for lengths in sequences:
        assert sum(lengths) <= 64 and len(lengths) <= 3
        assert len(lengths) == 1 or sum(length**2 for length in lengths) <= 64**2 / 2
    assert collect_sorted_rows(
        pack(pieces_df.repartition(3), capacity, shard_pieces=400)
    ) == collect_sorted_rows(packed_df)


def test_packing_preserves_edge_case_rows(spark, byte_tokenizer):
    docs_df = create_edge_case_documents(spark, "length", "ids")
    pieces_df = tokenize_and_split(docs_df, byte_tokenizer).selectExpr(
        "*", "7 AS row", "7 AS offset"
    )
    packed_df = pack(pieces_df)
    assert collect_sorted_rows(packed_df.select("row").distinct()) == [(7,)]
    assert (
        collect_sorted_rows(packed_df.where("doc_id < 2"), "length", "ids")
        == [(1, bytes(4))] * 2
    )

    token_bytes = b"".join(
        row.ids for row in build_training_sequences(packed_df).collect()
    )
    encoded = reference_token_ids(
        byte_tokenizer, [row.text for row in docs_df.collect()]
    )
    expected = np.concatenate([[*ids, 0] for ids in encoded])
    assert np.array_equal(np.sort(np.frombuffer(token_bytes, "<u4")), np.sort(expected))


def test_splits_only_documents_over_max_length(spark, byte_tokenizer):
    pieces_df = tokenize_and_split(
        documents(spark, [" a" * 3, " a" * 4, " a" * 7]), byte_tokenizer, 4
    )
    expected = [(0, 0, 0, 4), (1, 0, 0, 1), (1, 1, 1, 4), (2, 0, 0, 4), (2, 1, 4, 4)]
    assert collect_sorted_rows(pieces_df.drop("ids")) == expected


def test_best_fit_raises_on_oversized_piece():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        best_fit(np.array([9]), SequenceCapacity(tokens=8))


def test_handles_empty_input(spark, byte_tokenizer):
    assert (
        collect_sorted_rows(
            pack(tokenize_and_split(documents(spark, []), byte_tokenizer))
        )
        == []
    )
