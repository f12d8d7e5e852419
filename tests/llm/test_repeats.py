"""Repeated passage removal matches a brute-force count of all sliding windows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import queries, segments
from feedloom.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from feedloom.llm.ragged import Ragged
from feedloom.llm.repeats import (
    remove_repeats,
    with_repeated_spans,
    strip_repeated_spans,
)
from tests.building import collect_sorted_rows
from tests.llm.texts import documents, create_edge_case_documents, generate_text


def brute_force_repeated_spans(texts, min_length):
    contents = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(c[i : i + min_length]) for i in range(len(c) - min_length + 1)]
        for c in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for content, doc_hashes in zip(contents, window_hashes):
        repeat_mask = bytearray(len(content))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + min_length] = b"x" * min_length
        kept_bytes = b"".join(
            content[slice(*gap.span())] for gap in re.finditer(b"\0+", repeat_mask)
        )
        yield [run.span() for run in re.finditer(b"x+", repeat_mask)], kept_bytes


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=80),
    st.integers(1, 40),
)
def test_lcp_array_matches_sorted_rotations(values, limit):
    data = np.array(values, np.uint8)
    suffix_array = build_suffix_array(data, limit)
    rotations = [
        (bytes(values) * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert build_lcp_array(data[suffix_array - 1], limit).tolist() == [
        -1,
        *expected,
        -1,
    ]


def test_segments_cover_each_window_once_and_equal_windows_share_anchor(monkeypatch):
    monkeypatch.setattr(segments, "_WINDOWS_PER_PASS", 1500)
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=size)) for size in (12, 3, 4000, 0, 13)] + [
        "ab" * 1400
    ]
    text_segments = segments.split_into_segments(
        Ragged.of_bytes(pa.array(texts)), 12, 4
    )
    positions, anchor_by_window = [], {}
    for row, start, length, anchor, _, periodic in zip(*text_segments):
        windows = [texts[row][i : i + 12] for i in range(start, start + length - 11)]
        positions += [(row, start + offset) for offset in range(len(windows))]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert periodic or len(set(windows)) == len(windows)
    assert positions == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 11)
    ]


def test_repeated_passages_query_matches_brute_force(spark, tables, corpus):
    expected = []
    for (doc_id, text), (spans, kept_bytes) in zip(
        corpus.items(), brute_force_repeated_spans(corpus.values(), 200)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert collect_sorted_rows(queries.repeated_passages(spark, tables)) == sorted(
        expected
    )


def test_resplitting_skewed_anchors_preserves_spans(spark, nothing_is_small):
    rng = random.Random(0)
    passage = generate_text(0, 12)
    texts = [
        generate_text(rng.randrange(200), 4) + passage + generate_text(seed, 5)
        for seed in range(150)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=200)) for _ in range(20)]
    spans_df = with_repeated_spans(
        documents(spark, texts), min_length=30, anchor_bytes=400
    )
    spans = [
        list(map(tuple, row.spans)) for row in spans_df.orderBy("doc_id").collect()
    ]
    assert spans == [expected for expected, _ in brute_force_repeated_spans(texts, 30)]


def test_edge_case_rows_and_min_length_boundary(spark):
    text_a, text_b = (generate_text(seed).replace("é", "e") for seed in (10, 11))
    boundary_texts = [
        "z" * 200,
        "y" * 201,
        f"<{text_a[:200]}>",
        f"[{text_a[:200]}]",
        f"<{text_b[:199]}>",
    ]
    boundary_texts += [
        f"[{text_b[:199]}]",
        generate_text(12)[:100],
        generate_text(12)[100:210],
        generate_text(12),
    ]
    docs = create_edge_case_documents(spark, "spans", "text_id", "n_bytes")
    docs = docs.unionByName(documents(spark, boundary_texts), allowMissingColumns=True)
    rows = remove_repeats(docs).collect()
    assert len(rows) == docs.count()
    for row, (spans, kept_bytes) in zip(
        rows, brute_force_repeated_spans([row.text for row in rows], 200)
    ):
        assert (list(map(tuple, row.spans)), row.kept_bytes) == (spans, kept_bytes)
        assert row.n_bytes == len((row.text or "").encode()) and row.text_id in (
            "extra",
            None,
        )


def test_stripping_spans_respects_utf8_boundaries(spark):
    # The two accented characters share their first UTF-8 byte, so the span ends mid-character.
    docs = documents(
        spark, ["1 the same passage é.", "2 the same passage è!", None, "other"]
    )
    assert collect_sorted_rows(strip_repeated_spans(docs, 10)) == [
        (0, "1."),
        (1, "2!"),
        (2, None),
        (3, "other"),
    ]


def test_empty_table(spark):
    assert collect_sorted_rows(remove_repeats(documents(spark, []))) == []
