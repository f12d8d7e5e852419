"""Tests that each pipeline stage removes the injected content it targets and preserves the rest."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from feedloom.llm.tables import SCHEMAS, read_corpus_table
from feedloom.sources.scratch import materialize
from feedloom.sources.tables import create_small_df
from tests.building import collect_sorted_rows
from tests.llm.texts import generate_text

PASSAGE = generate_text(50)

# All of these documents are synthetic, including the toxic one.
SAMPLE_DOCUMENTS = {
    "clean": generate_text(51, 240),
    "toxic": f"{generate_text(52)} idiot {generate_text(53, 11)} worthless moron.",
    "null": None,
    "junk": " ".join(f"{word}###" for word in generate_text(54).split()),
    "original": generate_text(55, 240),
    "copy": generate_text(55, 240),
    "near copy": f"{generate_text(55, 240)} One more.",
    "quoting": f"{generate_text(56)}({PASSAGE})",
    "quoting too": f"[{PASSAGE}]{generate_text(57)}",
}


def test_each_stage_produces_expected_output(spark, tables, byte_tokenizer):
    rows = [
        (10**6 + n, text, "en", name, 0)
        for n, (name, text) in enumerate(SAMPLE_DOCUMENTS.items())
    ]
    injected_df = create_small_df(spark, [*rows, rows[0]], SCHEMAS["documents"])
    docs_df, remaining, removed_by_stage = (
        read_corpus_table(spark, tables, "documents").union(injected_df),
        SAMPLE_DOCUMENTS,
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, tables))
        assert docs_df.dtypes == injected_df.dtypes
        previous, remaining = remaining, dict(
            collect_sorted_rows(docs_df.where("doc_id >= 1e6"), "source", "text")
        )
        removed_by_stage.append(previous.keys() - remaining.keys())
    assert removed_by_stage == [
        {"toxic"},
        {"null", "junk"},
        {"copy", "near copy"},
        set(),
    ]
    assert remaining == {
        name: SAMPLE_DOCUMENTS[name].replace(PASSAGE, "") for name in remaining
    }
    assert docs_df.where("n_chars != length(text)").isEmpty()

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables)
    token_ids_by_doc = {}
    for doc_id, _, token_bytes in collect_sorted_rows(
        packed_df, "doc_id", "piece", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    decode = Tokenizer.from_str(byte_tokenizer).decode
    assert [
        (doc_id, decode(ids[:-1])) for doc_id, ids in token_ids_by_doc.items()
    ] == collect_sorted_rows(docs_df, "doc_id", "text")


def test_sequences_are_independent_of_partitioning_and_row_order(
    spark, tables, tmp_path
):
    for name in ("documents", "labels"):
        repartitioned_df = read_corpus_table(spark, tables, name).repartition(
            3, "doc_id"
        )
        descending_df = repartitioned_df.sortWithinPartitions("doc_id", ascending=False)
        descending_df.write.parquet(f"{tmp_path}/{name}.parquet")
    expected, actual = (
        collect_sorted_rows(corpus_pipeline.run(spark, str(path)))
        for path in (tables, tmp_path)
    )
    assert expected and actual == expected


def test_handles_empty_input(spark, tmp_path):
    for name in ("documents", "labels"):
        create_small_df(spark, [], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
