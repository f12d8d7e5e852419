"""Quality counts match a Python reference, and line labels maximize the line model's score."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import queries
from feedloom.llm.line_field import LineField
from feedloom.llm.quality import RULE_FIELD, QualityRules
from feedloom.sources.tables import create_small_df
from tests.building import collect_sorted_rows
from tests.llm.texts import (
    index_by_id,
    read_column_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
    split_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)


def score_labels(field, features, labels):
    transitions = np.diff(np.array(labels, int))
    transition_cost = field.change_costs @ [
        (transitions > 0).sum(),
        (transitions < 0).sum(),
    ]
    return features @ field.weights @ labels - transition_cost


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(["a ", "a a a a ", *"é|\n\n\r\xa0"])), min_size=1)
)
def test_counts_match_python_reference(fragments):
    texts = list(map("".join, fragments))
    verdicts = QualityRules().verdicts(pa.array(texts))
    assert list(zip(*(verdicts[name] for name in BASE_COLUMNS))) == list(
        map(plain_counts, texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_labelling(seed):
    rng = np.random.default_rng(seed)
    field = LineField(rng.normal(size=3), rng.normal(1, 1, 2))
    features = rng.normal(size=(11, 3))
    labels = field.decode(features, np.array([0, 7, 7, 11]))
    for doc_slice in (slice(0, 7), slice(7, 11)):
        labellings = product([0, 1], repeat=len(labels[doc_slice]))
        best_score = max(
            score_labels(field, features[doc_slice], labelling)
            for labelling in labellings
        )
        assert score_labels(
            field, features[doc_slice], labels[doc_slice]
        ) == pytest.approx(best_score)


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1, 0, 0, 1, 0])
    params = rng.normal(size=5)
    features = rng.normal(size=(5, 3))

    def log_likelihood(params):
        field = LineField(params[:3], params[3:])
        scores = [
            score_labels(field, features, labelling)
            for labelling in product([0, 1], repeat=5)
        ]
        return score_labels(field, features, labels) - np.logaddexp.reduce(scores)

    expected = [
        (log_likelihood(params + direction / 1e6) - log_likelihood(params)) * 1e6
        for direction in np.eye(5)
    ]
    actual = LineField(params[:3], params[3:]).likelihood_slope(
        features[None], labels[None]
    )
    assert actual == pytest.approx(expected, abs=1e-4)


def test_ambiguous_line_gets_label_of_adjacent_lines():
    menu = "Home | News | Sport | Contact"
    texts = [
        f"{generate_text(1)}\nMore\n{generate_text(2)}",
        f"{menu}\nMore\n{menu} | Shop\n\n{generate_text(2)}",
    ]
    labels = QualityRules().verdicts(pa.array(texts))["content_lines"].to_pylist()
    assert labels == [[True, True, True], [False, False, False, True]]


def test_quality_verdicts_query_matches_reference_counts_and_labels(
    spark, tables, corpus
):
    verdicts = index_by_id(queries.quality_verdicts(spark, tables))
    assert {doc_id: row[1:7] for doc_id, row in verdicts.items()} == {
        doc_id: plain_counts(text) for doc_id, text in corpus.items()
    }
    assert not any(row.kept and row.base_failed for row in verdicts.values())
    labels = read_column_by_id(tables, "labels", "quality").items()
    matches = [
        verdicts[doc_id].kept == label
        for doc_id, label in labels
        if not verdicts[doc_id].base_failed
    ]
    assert np.mean(matches) >= 0.99


def test_edge_case_rows(spark):
    docs = create_edge_case_documents(spark, "kept", "n_words")
    label_rows = [(7, 1), (7, 1), (4, 0), (2, 0), (0, 0), (8, None), (None, 1)]
    rules = QualityRules().fit(
        docs, create_small_df(spark, label_rows, "doc_id bigint, quality int")
    )
    verdicts = rules.judge(docs).collect()
    assert len(verdicts) == docs.count()
    assert all(
        tuple(row[name] for name in BASE_COLUMNS) == plain_counts(row.text)
        for row in verdicts
    )
    expected = [(doc_id, "extra") for doc_id in (None, 7, 7, 8, 9)]
    assert collect_sorted_rows(rules.passing(docs), "doc_id", "kept") == expected


def test_empty_tables(spark):
    docs = documents(spark, [])
    rules = QualityRules().fit(
        docs, create_small_df(spark, [], "doc_id bigint, quality int")
    )
    assert rules.field is RULE_FIELD and collect_sorted_rows(rules.judge(docs)) == []
