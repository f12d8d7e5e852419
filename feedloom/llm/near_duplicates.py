"""Exact and near-duplicate document detection."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from feedloom.llm.batches import Columns, with_computed_columns, map_chunks, named
from feedloom.llm.linking import LinkTest, components_within_groups
from feedloom.llm.minhash import MinHash
from feedloom.llm.ragged import Ragged
from feedloom.llm.rare_shingles import groups_by_rare_shingles
from feedloom.llm.words import splitmix64
from feedloom.operators.joins import lookup_join
from feedloom.sources.scratch import materialize, materialize_step

# Two checksums over a shingle set's elements that together identify the set.
_SET_KEY = ("set_sum", "set_check")


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = 4096,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Each text is represented as a set of word shingles after ASCII lowercasing; a text shorter than
    a shingle counts as one shingle. Two texts are linked if their Jaccard similarity meets the
    threshold. The smallest ``doc_id`` in a component is its ID, and that document is kept.

    1. Identical sets are deduplicated, so exact duplicates need no comparisons.
    2. Distinct sets that share a band are compared by their b-bit signatures. Those whose
       estimated similarity is near or above the threshold form candidate clusters.
    3. Texts are fetched only for candidates, and links are verified on their full shingle sets.

    Buckets and clusters are never truncated: one with more than ``block_documents`` signatures or
    ``block_bytes`` of text is split across tasks, which does not affect the result. If its texts
    share only a template, they are regrouped by their rarest shingles, which avoids an all-pairs
    comparison without losing any links.

    A text that is null or has no words has no shingles and forms a singleton component. Rows with a
    null ``doc_id`` are dropped, and duplicate input rows produce duplicate output rows. Other
    columns are ignored.
    """
    texts = docs.where("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    schema = (
        "n_bytes bigint, n_shingles bigint, set_sum bigint, set_check bigint,"
        " bands array<bigint>, signature binary"
    )
    sketches = materialize(
        with_computed_columns(
            texts, ["text"], partial(_compute_sketches, minhash), schema, ["doc_id"]
        )
    )
    roots = materialize_step(
        _find_set_roots, sketches, texts, minhash, block_documents, block_bytes
    )
    component_id = coalesce("root", "doc_id")
    return lookup_join(
        sketches.select("doc_id", "n_shingles", *_SET_KEY), roots, _SET_KEY, "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def remove_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per ``near_duplicates`` component, preserving the input columns."""
    kept_ids = near_duplicates(docs, minhash).where("kept").select("doc_id")
    deduplicated = docs.join(kept_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return deduplicated.select(*map(named, docs.columns))


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> Columns:
    text_bytes = Ragged.of_bytes(texts)
    sets = minhash.shingle_sets(text_bytes)
    minima = minhash.minima(sets)
    return (
        text_bytes.lengths,
        sets.lengths,
        sets.sums(sets.values.view(np.int64)),
        sets.sums(splitmix64(sets.values).view(np.int64)),
        Ragged.of_matrix(minhash.band_keys(minima)).to_lists(),
        Ragged.of_matrix(minhash.signatures(minima)).to_binary(),
    )


def _find_set_roots(
    sketches: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_documents: int,
    block_bytes: int,
) -> DataFrame:
    """Map each distinct, non-empty shingle set to the smallest ``doc_id`` in its component."""
    representative = F.min(struct("doc_id", "n_bytes", "bands", "signature")).alias(
        "first"
    )
    sets = (
        sketches.where("n_shingles > 0")
        .groupBy(*_SET_KEY)
        .agg(representative)
        .select(*_SET_KEY, "first.*")
    )
    sets = materialize(sets)

    buckets = sets.selectExpr("explode(bands) AS group", "doc_id", "1 AS weight")
    signatures = sets.select("doc_id", "signature")
    make_estimated_test = partial(_make_estimated_link_test, minhash)
    candidate_clusters = components_within_groups(
        buckets, signatures, make_estimated_test, block_documents, _link_whole_buckets
    )

    candidates = (
        candidate_clusters.selectExpr(
            "root AS group", "explode(array(node, root)) AS doc_id"
        )
        .distinct()
        .join(sets.selectExpr("doc_id", "n_bytes AS weight"), "doc_id")
    )
    make_exact_test = partial(_make_exact_link_test, minhash)
    fallback_linker = partial(_verify_candidate_links, minhash, block_bytes)
    links = components_within_groups(
        candidates, texts, make_exact_test, block_bytes, fallback_linker
    )
    sets_with_roots = sets.join(links.toDF("doc_id", "root"), "doc_id", "left")
    return sets_with_roots.select(*_SET_KEY, coalesce("root", "doc_id").alias("root"))


def _link_whole_buckets(members: DataFrame) -> DataFrame:
    """Treat each bucket as one candidate cluster, deferring verification to the exact test."""
    roots = members.groupBy("group").agg(F.min("doc_id").alias("root"))
    return lookup_join(members, roots, ["group"]).select("doc_id", "root")


def _verify_candidate_links(
    minhash: MinHash, block_bytes: int, members: DataFrame
) -> DataFrame:
    def compute_shingles(chunk: pa.RecordBatch) -> Columns:
        sets = minhash.shingle_sets(Ragged.of_bytes(chunk["text"]))
        signed_hashes = Ragged(sets.values.view(np.int64), sets.offsets)
        return chunk["doc_id"], sets.lengths, signed_hashes.to_lists()

    texts = members.select("doc_id", "text")
    sets = map_chunks(
        texts, compute_shingles, "doc_id bigint, size bigint, shingles array<bigint>"
    )
    shingles = sets.selectExpr("doc_id", "size", "explode(shingles) AS shingle")
    groups = materialize_step(groups_by_rare_shingles, shingles, minhash.threshold)
    weighted_members = groups.join(members.select("doc_id", "weight"), "doc_id")
    return components_within_groups(
        weighted_members, texts, partial(_make_exact_link_test, minhash), block_bytes
    )


def _make_estimated_link_test(minhash: MinHash, chunk: pa.RecordBatch) -> LinkTest:
    packed = Ragged.of_bytes(chunk["signature"]).values.view(np.uint64)
    signatures = packed.reshape(len(chunk), minhash.bits, -1)
    min_estimate = minhash.least_estimate
    return (
        lambda left, right: minhash.estimates(signatures[left], signatures[right])
        >= min_estimate
    )


def _make_exact_link_test(minhash: MinHash, chunk: pa.RecordBatch) -> LinkTest:
    sets = minhash.shingle_sets(Ragged.of_bytes(chunk["text"]))
    # Assign shingle IDs per tile. A shingle found in only one row cannot be in any intersection.
    tile_shingles = sets.values ^ chunk["tile"].to_numpy().view(np.uint64)[sets.owners]
    _, shingle_ids, counts = np.unique(
        tile_shingles, return_inverse=True, return_counts=True
    )
    shared_shingles = Ragged(shingle_ids, sets.offsets).where(counts[shingle_ids] > 1)
    in_left = np.zeros(len(counts), bool)
    numerator, denominator = minhash.threshold.as_integer_ratio()

    def meets_threshold(
        overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return overlap * denominator >= numerator * (
            sets.lengths[left] + sets.lengths[right] - overlap
        )

    def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = meets_threshold(
            np.minimum(shared_shingles.lengths[left], shared_shingles.lengths[right]),
            left,
            right,
        )
        left, right = left[is_match], right[is_match]
        left_shingles = shared_shingles.take(np.unique(left)).values
        right_shingles = shared_shingles.take(right)
        in_left[left_shingles] = True
        is_match[is_match] = meets_threshold(
            right_shingles.sums(in_left[right_shingles.values]), left, right
        )
        in_left[left_shingles] = False
        return is_match

    return are_linked
