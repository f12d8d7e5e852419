"""Tests for language identification accuracy and score calibration on held-out texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from feedloom.llm import queries
from feedloom.llm.languages import LanguageModel
from feedloom.llm.samples import SampleLimit, draw_balanced_sample
from feedloom.llm.tables import read_corpus_table
from tests.building import collect_sorted_rows
from tests.llm.texts import (
    index_by_id,
    read_column_by_id,
    documents,
    create_edge_case_documents,
)


@pytest.fixture(scope="module")
def model(spark, tables):
    return LanguageModel.fit(
        read_corpus_table(spark, tables, "documents").where("doc_id < 600")
    )


def test_held_out_accuracy(spark, tables):
    labels = read_column_by_id(tables, "documents", "lang")
    predictions = index_by_id(queries.document_languages(spark, tables))
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == set(
        held_out
    )
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out]
        )
        >= 0.98
    )
    assert np.mean([predictions[doc_id].rejected for doc_id in held_out]) <= 0.03


def test_short_text_scores_are_calibrated(model, tables, corpus):
    labels = read_column_by_id(tables, "documents", "lang")
    held_out = [
        doc_id for doc_id in corpus if doc_id >= 600 and len(corpus[doc_id]) > 400
    ]
    predictions, scores, rejected = model.predict(
        pa.array([corpus[doc_id][200:230] for doc_id in held_out])
    )
    is_correct = np.array(predictions.to_pylist()) == [
        labels[doc_id] for doc_id in held_out
    ]
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert is_correct[~rejected].mean() >= is_correct.mean()


def test_rejects_unknown_script(model):
    predictions, _, rejected = model.predict(
        pa.array(["Это предложение написано на другом языке."])
    )
    assert predictions[0].as_py() in model.languages and rejected[0]


def test_handles_edge_case_rows(spark, model):
    docs_df = create_edge_case_documents(spark, "score", "lang_pred")
    result_df = model.identify(docs_df)
    assert (
        result_df.count() == docs_df.count()
        and result_df.where("score NOT BETWEEN 0 AND 1").isEmpty()
    )
    undetermined = collect_sorted_rows(
        result_df.where("lang_pred = 'und'"), "doc_id", "score", "rejected"
    )
    assert undetermined == [(doc_id, 0, True) for doc_id in (0, 1, 2, 4)]
    assert (
        len(
            set(
                collect_sorted_rows(
                    result_df.where("doc_id IN (7, 8)"), "lang_pred", "score"
                )
            )
        )
        == 1
    )


@pytest.mark.parametrize("lang, expected", [(None, "und"), ("xx", "xx")])
def test_fits_with_zero_or_one_language(spark, lang, expected):
    model = LanguageModel.fit(
        create_edge_case_documents(spark).withColumn("lang", lit(lang).cast("string"))
    )
    assert collect_sorted_rows(
        model.identify(documents(spark, ["word"])), "lang_pred"
    ) == [(expected,)]


def test_handles_empty_input(spark):
    docs_df = documents(spark, []).withColumn("lang", lit("en"))
    assert collect_sorted_rows(LanguageModel.fit(docs_df).identify(docs_df)) == []


@pytest.mark.parametrize("bound", [SampleLimit(100, 10**6), SampleLimit(10**6, 1000)])
def test_balanced_sample_respects_limit_and_keeps_rare_labels(spark, bound):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id",
        "lpad(id, 10, '0') AS text",
        "10 AS size",
        "int(id < 20) AS label",
    )
    sample = draw_balanced_sample(docs_df, docs_df, bound)
    assert len(sample.texts) == 100 and sample.labels.sum() == 20
    assert sample.weights.sum() == pytest.approx(5000)
    assert (
        draw_balanced_sample(
            docs_df.repartition(3), docs_df.repartition(5), bound
        ).texts
        == sample.texts
    )
