"""Pack documents into training sequences, splitting only those that exceed the sequence length."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from feedloom.llm.batches import (
    Columns,
    map_chunks,
    map_groups,
    named,
    unique_column_name,
)
from feedloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from feedloom.llm.token_ids import TRIE_BYTES, encode_texts, require_reversible
from feedloom.sources.scratch import materialize


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for a single training sequence.

    Attributes:
        tokens: Maximum number of tokens.
        documents: Maximum number of document pieces, which bounds the size of the attention mask.
        attention: Maximum sum of squared piece lengths, as a fraction of ``tokens`` squared.
            A piece that exceeds this limit by itself gets its own sequence.
        weights: Weights applied to the unused fraction of each limit when choosing a sequence.
    """

    tokens: int = 2048
    documents: int = 128
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if self.limits.min() < 1:
            raise ValueError("a sequence must have room for at least one token")

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention limits as integers."""
        return np.array(
            [self.tokens, self.documents, int(self.attention * self.tokens**2)]
        )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str,
    piece_tokens: int = SequenceCapacity.tokens,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``piece_tokens``.

    Output rows have ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32
    token IDs). Only a document's first piece can be short. A null or empty text yields one piece
    containing only ``end_id``. Each row is split independently, and other columns are ignored.
    """
    require_reversible(tokenizer)

    def split_documents(chunk: pa.RecordBatch) -> Columns:
        encoded = encode_texts(tokenizer, chunk["text"])
        ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype("<u4")
        piece_counts = encoded.lengths // piece_tokens + 1
        row_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        first_lengths = encoded.lengths[row_indices] % piece_tokens + 1
        lengths = np.where(piece_indices == 0, first_lengths, piece_tokens)
        starts = first_lengths + piece_indices * piece_tokens - lengths
        pieces = Ragged(ids, lengths_to_offsets(lengths))
        return (
            chunk["doc_id"].take(row_indices),
            piece_indices,
            starts,
            lengths,
            pieces.to_binary(),
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_chunks(
        docs.select("doc_id", "text"), split_documents, schema, TRIE_BYTES
    )


def pack(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 2**14,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` has ``doc_id``, ``piece`` and ``length``. It is hash-partitioned into shards of about
    ``shard_pieces`` rows, so each shard follows the corpus's length distribution despite any skew
    in source or length. Each shard is packed by ``best_fit``. The result is deterministic.

    Duplicate rows are packed once per occurrence. A length that is null, below 1 or above the
    token capacity raises an error.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "row")
    # Materialize the row IDs so they stay stable if a downstream task is retried.
    indexed = materialize(pieces.withColumn(row_id_col, monotonically_increasing_id()))
    num_shards = max(1, math.ceil(indexed.count() / shard_pieces))
    sharded = indexed.select(
        pmod(xxhash64("doc_id", "piece"), lit(num_shards)).alias("shard"),
        (-zeroifnull("length")).alias("shortness"),
        "doc_id",
        "piece",
        row_id_col,
    )

    def pack_shards(chunk: pa.RecordBatch) -> Columns:
        shard_ids = chunk["shard"].to_numpy()
        lengths = -chunk["shortness"].to_numpy()
        bounds = pairwise(run_offsets(shard_ids))
        packed = (best_fit(lengths[start:end], capacity) for start, end in bounds)
        sequence_ids, offsets = map(np.concatenate, zip(*packed))
        return chunk[row_id_col], sequence_ids * num_shards + shard_ids, offsets

    schema = f"{row_id_col} bigint, sequence_id bigint, offset bigint"
    assignments = map_groups(
        sharded, "shard", pack_shards, schema, order=sharded.columns[1:]
    )
    return indexed.join(assignments, row_id_col).select(
        *map(named, pieces.columns), "sequence_id", "offset"
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into ``doc_ids``, ``lengths`` and ``ids``."""
    piece = struct("offset", "doc_id", "length", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    return grouped.selectExpr(
        "sequence_id",
        "all.doc_id AS doc_ids",
        "all.length AS lengths",
        "aggregate(all.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence ID and offset using best-fit bin packing.

    Pieces are processed in input order; descending length works best. Each piece is assigned to the
    sequence that satisfies all three limits and minimizes the weighted norm of the unused capacity
    fractions. Ties go to the older sequence, and a new one is opened if none fits. The chosen
    sequence stays the best fit for as long as more pieces of that length fit, so runs of
    equal-length pieces are assigned in one step.
    """
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity.tokens:
        raise ValueError(f"a piece must have 1 to {capacity.tokens} tokens")
    limits = capacity.limits[:, None]
    weights = np.array(capacity.weights)[:, None] / limits.astype(float) ** 2
    remaining = np.repeat(limits, len(lengths), axis=1)
    num_sequences = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)

    for start, end in pairwise(run_offsets(lengths).tolist()):
        length, count = int(lengths[start]), end - start
        required = np.minimum([[length], [1], [length**2]], limits)
        candidates = np.flatnonzero(
            (remaining[:, :num_sequences] >= required).all(axis=0)
        )
        norms = (
            weights * (remaining[:, candidates] - required).astype(float) ** 2
        ).sum(axis=0)
        ranked_candidates = candidates[np.argsort(norms, kind="stable")]
        selected = np.append(
            ranked_candidates, np.arange(num_sequences, num_sequences + count)
        )[:count]

        free_slots = (remaining[:, selected] // required).min(axis=0)
        assigned_counts = np.diff(np.minimum(lengths_to_offsets(free_slots), count))
        sequence_ids[start:end] = np.repeat(selected, assigned_counts)
        used_tokens = capacity.tokens - remaining[0, selected]
        offsets[start:end] = np.repeat(
            used_tokens, assigned_counts
        ) + length * concat_ranges(0, assigned_counts)
        remaining[:, selected] -= required * assigned_counts
        num_sequences = max(num_sequences, int(sequence_ids[start:end].max()) + 1)
    return sequence_ids, offsets
