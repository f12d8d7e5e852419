"""Size-limited samples of labelled texts for training the small classifiers."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    octet_length,
    xxhash64,
)

from feedloom.llm.words import sanitize_utf8


@dataclass(frozen=True)
class SampleLimit:
    """Maximum row count and total text bytes of a sample."""

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """A labelled sample of untruncated texts in random order.

    Attributes:
        texts: The sampled texts, all non-null.
        labels: The label of each text.
        weights: The sampling weight of each text, i.e. the number of source rows it represents.
    """

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def labelled_sizes(
    docs: DataFrame, labels: DataFrame, label_col: str, how: str
) -> DataFrame:
    """Return each document's ``doc_id``, ``size`` and ``label`` without shuffling its text."""
    sizes = docs.select("doc_id", octet_length("text").alias("size"))
    return sizes.join(binary_labels(labels, label_col), "doc_id", how)


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Only 0 and 1 are valid, and conflicts resolve to 1."""
    valid_labels = labels.where(col(label_col).cast("int").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )


def draw_balanced_sample(
    docs: DataFrame, candidates: DataFrame, limit: SampleLimit
) -> Sample:
    """Sample the same number of rows for each label, or all rows of a label that has too few.

    ``candidates`` has the ``doc_id``, ``size`` and ``label`` of the eligible documents. Rows are
    selected by the hash of their id, so the sample is independent of partitioning and row order.
    Rows missing an id, text or label are skipped, as are texts that exceed the remaining byte budget.
    """
    candidates = candidates.select("doc_id", "size", "label").dropna(
        subset=["doc_id", "label"]
    )
    label_totals = dict(candidates.groupBy("label").count().collect())
    if not label_totals:
        return Sample(pa.array([], pa.large_string()), np.zeros(0, int), np.zeros(0))

    label_total = create_map(*map(lit, chain(*label_totals.items())))[col("label")]
    expected_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * label_total
    top_candidates = (
        candidates.where("size > 0").orderBy(expected_rank, "doc_id").limit(limit.rows)
    )
    selected, remaining_bytes = {}, limit.text_bytes
    for row in top_candidates.toArrow().to_pylist():
        if row["size"] <= remaining_bytes and row["doc_id"] not in selected:
            selected[row["doc_id"]] = row | {"turn": len(selected)}
            remaining_bytes -= row["size"]
    if not selected:
        return draw_balanced_sample(docs, candidates.limit(0), limit)

    # Safe to broadcast: at most ``limit.rows`` rows are selected.
    selected_table = pa.Table.from_pylist(list(selected.values()))
    selected_df = broadcast(docs.sparkSession.createDataFrame(selected_table))
    docs_with_size = docs.select("doc_id", "text", octet_length("text").alias("size"))
    sampled_docs = (
        docs_with_size.join(selected_df, ["doc_id", "size"])
        .groupBy("turn", "label")
        .agg(F.min("text"))
    )
    _, labels, texts = sampled_docs.toArrow().sort_by("turn").columns
    labels = labels.to_numpy()
    unique_labels, label_indices, sample_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    weights = (
        np.array([label_totals[label] for label in unique_labels.tolist()])
        / sample_counts
    )
    return Sample(sanitize_utf8(texts.combine_chunks()), labels, weights[label_indices])
