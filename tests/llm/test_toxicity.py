"""The label model recovers labeling function accuracies, and the classifier detects unseen abuse."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from feedloom.llm import queries
from feedloom.llm.label_model import UNLABELLED, LabelModel
from feedloom.llm.lexicons import TermMiner, words_to_terms
from feedloom.llm.tables import read_corpus_table
from feedloom.llm.toxicity import ToxicityModel
from feedloom.llm.toxicity_voters import LABELING_POLARITIES, LabelingFunctions
from feedloom.sources.tables import create_small_df
from tests.building import collect_sorted_rows
from tests.llm.texts import (
    index_by_id,
    read_column_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def f1(y_pred, y_true):
    return 2 * np.dot(y_pred, y_true) / (sum(y_pred) + sum(y_true))


def test_held_out_f1_score(spark, large_tables):
    scores = index_by_id(queries.toxicity_scores(spark, large_tables))
    labels = read_column_by_id(large_tables, "labels", "toxic").items()
    pairs = [
        (scores[doc_id].predicted, label)
        for doc_id, label in labels
        if scores[doc_id].held_out
    ]
    for row in scores.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    assert f1(*zip(*pairs)) >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, tables, tmp_path):
    baseline_df = queries.toxicity_scores(spark, tables)
    flipped_label = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels = read_corpus_table(spark, tables, "labels").withColumn(
        "toxic", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        read_corpus_table(spark, tables, "documents")
        .drop("lang", "source")
        .repartition(3)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(baseline_df)


def test_builtin_labeling_functions_detect_english_abuse_without_labels(spark, tables):
    docs = read_corpus_table(spark, tables, "documents").where("lang = 'en'")
    scores = index_by_id(
        ToxicityModel.fit(docs, create_small_df(spark, [], LABEL_SCHEMA)).score(
            docs, ["doc_id"]
        )
    )
    labels = read_column_by_id(tables, "labels", "toxic")
    assert (
        f1(
            *zip(
                *(
                    (scores[doc_id].predicted, labels[doc_id])
                    for doc_id in scores.keys() & labels
                )
            )
        )
        >= 0.9
    )


def test_accuracies_and_correlations_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.where(
        y_true[:, None], [0.8, 0.6, 0.7, 0.1, 0.5], [0.05, 0.02, 0.1, 0.7, 0.2]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    # Duplicate the least accurate labeling function; this must not double its weight.
    votes, polarities = np.column_stack([votes, votes[:, 4]]), np.array(
        [1, 1, 1, 0, 1, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), UNLABELLED), polarities
    )

    expected = [
        (y_true[fired] == polarity).mean()
        for fired, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies == pytest.approx(expected, abs=0.05)
    assert model.correlations[4, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]], bool))[0] < 0.2


def test_mines_stems_but_ignores_words_from_near_duplicates():
    abusive_texts = [f"{generate_text(n, 40)} Zorgl{n} zorgl{n}x" for n in range(30)]
    near_duplicates = [f"{generate_text(999, 200)} rarity {n}" for n in range(30)]
    texts = pa.array(
        [*abusive_texts, *near_duplicates, *(generate_text(n) for n in range(100, 400))]
    )
    words, stems = TermMiner(texts).mine(np.arange(len(texts)) < 60)
    assert (
        int.from_bytes(b"zorgl", "little") in stems
        and words_to_terms(["rarity"])[0] not in words
    )


# The abusive texts are synthetic test data.
@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "You are such a stupid “FOOL”",
            {"name_calling", "insults", "contempt", "much_abuse"},
        ),
        ("shut up, I hate you, f**k", {"dismissal", "threat", "masked_swearing"}),
        (
            "Please take out the trash. Thanks!",
            {"contempt", "courteous", "passing_mention"},
        ),
        ("a foolproof plan", {"nothing_found"}),
    ],
)
def test_builtin_labeling_functions(text, expected):
    (votes,) = LabelingFunctions(words_to_terms([]), words_to_terms([])).votes(
        pa.array([text])
    )
    assert {
        name for name, fired in zip(LABELING_POLARITIES, votes) if fired
    } == expected


def test_edge_case_rows(spark):
    docs = create_edge_case_documents(spark, "score", "votes", "label")
    labels = create_small_df(
        spark, [(7, 0), (7, 0), (0, 1), (8, None), (None, 1), (9, 5)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(docs, labels)
    scores = collect_sorted_rows(model.score(docs), "score", "predicted")
    assert scores == [(scores[0][0], 0)] * docs.count()
    assert collect_sorted_rows(
        model.without_toxic(docs), "doc_id", "score"
    ) == collect_sorted_rows(docs, "doc_id", "score")


def test_empty_tables(spark):
    docs = documents(spark, [])
    model = ToxicityModel.fit(docs, create_small_df(spark, [], LABEL_SCHEMA))
    assert (
        collect_sorted_rows(model.score(docs)) == []
        and model.scores(pa.array(["anything"]))[0] < 0.5
    )
