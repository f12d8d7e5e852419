"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from feedloom.llm import linking, queries
from feedloom.llm.minhash import MinHash
from feedloom.llm.near_duplicates import near_duplicates, remove_near_duplicates
from feedloom.llm.ragged import Ragged
from feedloom.llm.rare_shingles import groups_by_rare_shingles
from feedloom.sources.tables import create_small_df
from tests.building import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    generate_text,
    split_words,
)

STRICT_MINHASH = MinHash(shingle_words=3, threshold=Fraction(85, 100))


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(texts, minhash):
    shingle_sets = {
        doc_id: shingles(text, minhash.shingle_words) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    numerator, denominator = minhash.threshold.as_integer_ratio()
    for (a, left), (b, right) in combinations(
        sorted(shingle_sets.items(), key=lambda s: len(s[1])), 2
    ):
        if left and len(left) * denominator >= numerator * len(right):
            overlap = len(left & right)
            if overlap * denominator >= numerator * (len(left) + len(right) - overlap):
                merged_group = groups[a] | groups[b]
                groups |= dict.fromkeys(merged_group, merged_group)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force(spark, tables, corpus):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, tables)
    ) == brute_force_groups(corpus, STRICT_MINHASH)


def test_splitting_buckets_and_candidate_groups_preserves_links(
    spark, nothing_is_small
):
    rng = random.Random(0)
    texts = [generate_text(0, 150)]
    for _ in range(250):
        texts.append(
            apply_random_edits(
                rng.choice([texts[0], rng.choice(texts)]), rng, rng.randint(0, 7)
            )
        )
    rng.shuffle(texts)
    result_df = near_duplicates(
        documents(spark, texts), STRICT_MINHASH, block_documents=16, block_bytes=20_000
    )
    expected = brute_force_groups(dict(enumerate(texts)), STRICT_MINHASH)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert collect_sorted_rows(result_df) == expected


def test_shared_template_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(1)
    template = generate_text(0, 150)
    texts = [
        f"{template} {generate_text(seed, rng.randint(16, 60))}"
        for seed in range(1, 600)
    ]
    texts += [
        apply_random_edits(text, rng, rng.randint(1, 6))
        for text in rng.sample(texts, 60)
    ]
    tile_row_counts = Counter()
    original_resolve_tiles = linking._resolve_tiles

    def resolve_tiles_spy(tiles_df, columns, predicate_factory):
        tile_row_counts[columns[-1]] += tiles_df.count()
        return original_resolve_tiles(tiles_df, columns, predicate_factory)

    monkeypatch.setattr(linking, "_resolve_tiles", resolve_tiles_spy)
    result_df = near_duplicates(
        documents(spark, texts), STRICT_MINHASH, block_documents=24, block_bytes=30_000
    )
    expected = brute_force_groups(dict(enumerate(texts)), STRICT_MINHASH)
    assert 20 < sum(not is_kept for *_, is_kept in expected) < 60
    assert collect_sorted_rows(result_df) == expected
    assert tile_row_counts["text"] < 3 * len(texts)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similar_sets_share_rare_shingle_group(spark, threshold):
    rng = random.Random(2)
    shingle_sets = [
        set(rng.sample(range(12), rng.randint(1, 12))) | {-doc_id // 2}
        for doc_id in range(150)
    ]
    rows = [
        (doc_id, len(shingle_set), shingle)
        for doc_id, shingle_set in enumerate(shingle_sets)
        for shingle in shingle_set
    ]
    shingles_df = create_small_df(
        spark, rows, "doc_id bigint, size bigint, shingle bigint"
    )
    groups = defaultdict(set)
    for row in groups_by_rare_shingles(shingles_df, threshold).collect():
        groups[row.doc_id].add(row.group)
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = [
        (a, b) for (a, x), (b, y) in pairs if len(x & y) >= threshold * len(x | y)
    ]
    assert similar_pairs and all(groups[a] & groups[b] for a, b in similar_pairs)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text(9, 22).split()
    # A Jaccard similarity of 17/20 is exactly at the threshold; 14/17 falls below it.
    boundary_texts = [" ".join(words[:count]) for count in (22, 19, 16)]
    boundary_texts += ["A  b", "a\nB", "a b c", "É", "é"]
    boundary_df = documents(spark, boundary_texts).selectExpr(
        "doc_id + 100 AS doc_id", "text"
    )
    docs_df = create_edge_case_documents(spark, "kept", "group", "root").unionByName(
        boundary_df, True
    )
    expected = brute_force_groups(
        dict(enumerate(EDGE_CASE_TEXTS)) | dict(enumerate(boundary_texts, 100)),
        STRICT_MINHASH,
    )
    assert [row[2] for row in expected[-8:]] == [100, 100, 102, 103, 103, 105, 106, 107]
    assert collect_sorted_rows(near_duplicates(docs_df, STRICT_MINHASH)) == sorted(
        [*expected, expected[7]]
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = create_edge_case_documents(spark, "kept")
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (n, "extra") for n in range(10) if n != 8
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_rows(near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 100, 180])
def test_jaccard_estimates_correct_for_random_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)

    def compute_signatures(start):
        texts = [
            " ".join(f"{pair}-{n}" for n in range(start, start + 200))
            for pair in range(200)
        ]
        shingle_sets = minhash.shingle_sets(Ragged.of_bytes(pa.array(texts)))
        return minhash.signatures(minhash.minima(shingle_sets))

    estimates = minhash.estimates(
        compute_signatures(0), compute_signatures(200 - shared)
    )
    assert np.mean(estimates) == pytest.approx(shared / (400 - shared), abs=0.015)
    assert (estimates >= minhash.least_estimate).all() == (shared == 180)
