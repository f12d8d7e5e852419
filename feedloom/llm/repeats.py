"""Exact substring deduplication: remove passages that occur more than once in a corpus."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from feedloom.llm.batches import (
    Columns,
    with_computed_columns,
    map_chunks,
    map_groups,
    named,
    unique_column_name,
)
from feedloom.llm.burrows_wheeler import find_repeated_spans
from feedloom.llm.ragged import Ragged
from feedloom.llm.segments import split_into_segments
from feedloom.operators.joins import lookup_join
from feedloom.sources.scratch import materialize, materialize_step

# Join keys that identify a text and a segment's content, respectively.
_TEXT_KEY = ("text_id", "text_check")
_SEGMENT_KEY = ("anchor", "digest")

# Anchor width as a fraction of ``min_length``, for each successive round of segmentation.
_ANCHOR_SHARES = (0.2, 0.65, 0.9, 1.0)

# Target size of a shard of anchors. Each shard gets its own Burrows-Wheeler transform.
_SHARD_BYTES = 2**18


def with_repeated_spans(
    docs: DataFrame,
    min_length: int = 200,
    anchor_bytes: int = 2**20,
    name: str = "spans",
) -> DataFrame:
    """Add a sorted array with the ``start`` and ``end`` of each maximal span of repeated bytes.

    A UTF-8 byte is repeated if it is part of a substring of ``min_length`` bytes that also occurs
    at another position, in the same text or any other. All occurrences count, including the first.

    The corpus is too large for a single suffix array, so texts are split into segments whose
    anchors co-locate all occurrences of a substring, and each shard of anchors gets its own
    Burrows-Wheeler transform. Only hashes are shuffled to find the repeated anchors, and identical
    segments are fetched once, with a count. Skewed anchors with more than ``anchor_bytes`` of
    segments, as at the boundary of a very common passage, have their segments split again with
    wider anchors. This affects performance but not the result.

    Texts that are null, empty or shorter than ``min_length`` have no spans. A duplicate row counts
    as another occurrence of its text. ``doc_id`` is only used to distribute work and may be null.
    """
    if min_length < 2:
        raise ValueError(f"a repeat has at least two bytes, not {min_length}")
    widths = sorted(
        {max(1, round(fraction * min_length)) for fraction in _ANCHOR_SHARES}
    )
    texts = (
        docs.where(octet_length("text") >= min_length)
        .select(*_text_key_columns(), "text", lit(1))
        .toDF(*_TEXT_KEY, "content", "copies")
    )
    spans = materialize_step(
        lambda: _merge_overlapping_spans(
            _compute_repeated_spans(texts, min_length, widths, anchor_bytes)
        )
    )

    docs = docs.drop(name)
    join_keys = [unique_column_name(docs, key) for key in _TEXT_KEY]
    keyed_docs = docs.withColumns(dict(zip(join_keys, _text_key_columns())))
    joined = keyed_docs.join(spans.toDF(*join_keys, name), join_keys, "left")
    return joined.select(*map(named, docs.columns), coalesce(name, array()).alias(name))


def remove_repeats(
    docs: DataFrame, min_length: int = 200, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``n_bytes``, the ``spans`` of ``with_repeated_spans`` and the remaining ``kept_bytes``."""
    docs_with_spans = with_repeated_spans(docs, min_length)
    keep = None if keep is None else list(dict.fromkeys([*keep, "spans"]))

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
        return Ragged.of_bytes(texts).lengths, list(
            map(b"".join, _slice_outside_spans(texts, spans))
        )

    return with_computed_columns(
        docs_with_spans,
        ["text", "spans"],
        remove_spans,
        "n_bytes bigint, kept_bytes binary",
        keep,
    )


def strip_repeated_spans(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from each document's ``text``.

    Partially covered characters are removed too, so texts remain valid UTF-8. Nulls are preserved.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
        parts_per_text = _slice_outside_spans(texts, spans)
        stripped_texts = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in parts_per_text
        ]
        return [
            pa.array(
                stripped_texts, mask=texts.is_null().to_numpy(zero_copy_only=False)
            )
        ]

    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = with_repeated_spans(docs, min_length, name=spans_col)
    stripped_docs = with_computed_columns(
        docs_with_spans, ["text", spans_col], remove_spans, "text string", docs.columns
    )
    return stripped_docs.select(*map(named, docs.columns))


def _text_key_columns() -> tuple[Column, Column]:
    return zeroifnull("doc_id").cast("bigint"), xxhash64("text")


def _slice_outside_spans(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
    parts_per_text = []
    for content, text_spans in zip(
        Ragged.of_bytes(texts).to_binary().to_pylist(), spans.to_pylist()
    ):
        starts, ends = [0, *(span["end"] for span in text_spans)], [
            *(span["start"] for span in text_spans),
            None,
        ]
        parts_per_text.append([content[start:end] for start, end in zip(starts, ends)])
    return parts_per_text


def _compute_repeated_spans(
    texts: DataFrame, min_length: int, widths: Sequence[int], anchor_bytes: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of possibly overlapping spans that cover all repeats."""
    locations = materialize_step(
        _locate_shared_anchor_segments, texts, min_length, widths[0]
    )
    segments = materialize(_deduplicate_segments(locations, texts))
    bytes_per_anchor = segments.groupBy("anchor").agg(F.sum("length").alias("load"))
    skewed_anchors = materialize(bytes_per_anchor.where(col("load") > anchor_bytes))

    if len(widths) == 1 or skewed_anchors.isEmpty():
        spans = _search_shards(segments, min_length)
    else:
        skewed_segments = lookup_join(segments, skewed_anchors, ["anchor"], "left_semi")
        skewed_segments = skewed_segments.select(
            *_SEGMENT_KEY, "content", "copies"
        ).toDF(*texts.columns)
        spans = _search_shards(
            lookup_join(segments, skewed_anchors, ["anchor"], "left_anti"), min_length
        )
        spans = spans.union(
            _compute_repeated_spans(
                skewed_segments, min_length, widths[1:], anchor_bytes
            )
        )
    return lookup_join(locations, materialize(spans), _SEGMENT_KEY).selectExpr(
        *_TEXT_KEY, "place + start AS start", "place + end AS end"
    )


def _locate_shared_anchor_segments(
    texts: DataFrame, min_length: int, width: int
) -> DataFrame:
    """Locate the segments whose anchor occurs more than once. Only these can contain a repeat."""

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        row_indices, *columns = split_into_segments(
            Ragged.of_bytes(batch["content"]), min_length, width
        )
        return [
            *(batch[name].take(row_indices) for name in (*_TEXT_KEY, "copies")),
            *columns,
        ]

    schema = (
        "text_id bigint, text_check bigint, copies bigint, place int, length int, anchor bigint,"
        " digest bigint, periodic boolean"
    )
    locations = materialize(map_chunks(texts, segment_batch, schema))
    anchor_counts = locations.groupBy("anchor").agg(
        expr("sum(copies + int(periodic)) AS sightings")
    )
    shared_anchors = anchor_counts.where("sightings > 1").select("anchor")
    return lookup_join(
        locations.drop("periodic"), shared_anchors, ["anchor"], "left_semi"
    )


def _deduplicate_segments(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment with its total ``copies`` and first occurrence's ``content``."""
    request = struct(*_SEGMENT_KEY, "copies", "length", "first.place")
    requests = (
        locations.groupBy(*_SEGMENT_KEY, "length")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct(*_TEXT_KEY, "place")).alias("first"),
        )
        .groupBy(*(f"first.{name}" for name in _TEXT_KEY))
        .agg(collect_list(request).alias("requests"))
    )

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        text_bytes = Ragged.of_bytes(batch["content"])
        *columns, lengths, starts = batch["requests"].flatten().flatten()
        text_offsets = np.repeat(
            text_bytes.offsets[:-1], batch["requests"].value_lengths()
        )
        segment_bytes = text_bytes.slices(
            text_offsets + starts.to_numpy(), lengths.to_numpy()
        )
        return [*columns, lengths, segment_bytes.to_binary()]

    texts_with_requests = texts.join(requests, list(_TEXT_KEY)).select(
        "content", "requests"
    )
    schema = "anchor bigint, digest bigint, copies bigint, length int, content binary"
    return map_chunks(texts_with_requests, extract_segments, schema)


def _search_shards(segments: DataFrame, min_length: int) -> DataFrame:
    def search_shard(shard: pa.RecordBatch) -> Columns:
        segment_bytes = Ragged.of_bytes(shard["content"])
        copies = shard["copies"].to_numpy()
        row_indices, starts, ends = find_repeated_spans(
            segment_bytes, copies, min_length
        )
        return [*(shard[name].take(row_indices) for name in _SEGMENT_KEY), starts, ends]

    schema = "anchor bigint, digest bigint, start int, end int"
    return map_groups(
        segments.drop("length"),
        "anchor",
        search_shard,
        schema,
        chunk_bytes=_SHARD_BYTES,
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge the overlapping or adjacent spans of each text.

    Starts and ends are sorted independently; there is a gap wherever a start exceeds the previous end.
    """
    endpoints = spans.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    return endpoints.selectExpr(
        *_TEXT_KEY,
        """zip_with(
            filter(starts, (start, n) -> n = 0 OR start > get(ends, n - 1)),
            filter(ends, (stop, n) -> n = size(ends) - 1 OR get(starts, n + 1) > stop),
            (start, stop) -> named_struct('start', start, 'end', stop)
        ) AS spans""",
    )
