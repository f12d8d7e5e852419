"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes.

The codes, the estimator and its error bound follow Gao and Long, "RaBitQ: Quantizing
High-Dimensional Vectors with a Theoretical Error Bound for Approximate Nearest Neighbor Search"
(2024).
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr, lit, pmod, xxhash64

from feedloom.llm.batches import Columns, iter_chunks, map_batches, map_groups
from feedloom.llm.ragged import Ragged, run_offsets
from feedloom.operators.ranking import top_k
from feedloom.sources.scratch import materialize

# Queries are quantized to this many bits per dimension, so estimates need only popcounts.
_QUERY_BITS = 4

# The top (factor * k) candidates by estimate are scored first to set the pruning threshold.
_INITIAL_CANDIDATE_FACTOR = 2


@dataclass(frozen=True)
class Quantizer:
    """Quantizes vectors to one bit per rotated dimension.

    Attributes:
        centres: The centroid subtracted from each vector, keyed by number of dimensions.
        min_bits: Shorter vectors are rotated into this many dimensions, which reduces the error.
        seed: Random seed for the rotation.
    """

    centres: Mapping[int, np.ndarray]
    min_bits: int = 256
    seed: int = 0

    def centre(self, dimensions: int) -> np.ndarray:
        """Return the centroid for this number of dimensions, or the origin if none was fitted."""
        return self.centres.get(dimensions, np.zeros(dimensions))

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Centre the vectors and apply the random rotation."""
        dimensions = vectors.shape[1]
        bits = 64 * math.ceil(max(dimensions, self.min_bits) / 64)
        return (vectors - self.centre(dimensions)) @ _random_rotation(
            dimensions, bits, self.seed
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each vector's packed sign bits and correction factors: scale, shift and spread.

        For a query whose centred and rotated form is q, the inner product is approximately
        ``scale * dot(signs, q) + shift + dot(centre, query)``. The standard deviation of the
        error is at most ``spread * norm(q)``.
        """
        rotated = self.rotated(vectors)
        centre = self.centre(vectors.shape[1])
        bits = rotated.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        spread = np.sqrt(np.maximum(bits * scale**2 - squared_norms, 0) / (bits - 1))
        return _pack_bits(rotated > 0), scale, (vectors - centre) @ centre, spread


@dataclass(frozen=True)
class CodeIndex:
    """An index of quantized codes for a table of vectors.

    Attributes:
        quantizer: The quantizer that produced the codes.
        rows: Materialized ``vec_id``, ``embedding``, ``code`` and the three correction factors.
    """

    quantizer: Quantizer
    rows: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        min_bits: int = Quantizer.min_bits,
        sample_rows: int = 2048,
    ) -> "CodeIndex":
        """Index all valid rows, fitting the centroids on at most ``sample_rows`` of them.

        A row is skipped if its ``vec_id`` is null, or if its ``embedding`` is null, empty, all
        zeros or contains a null or non-finite value. Other columns are ignored.
        """
        valid_embeddings = _filter_valid_embeddings(embeddings)
        sample = (
            valid_embeddings.orderBy(xxhash64("vec_id"))
            .limit(sample_rows)
            .toArrow()["embedding"]
        )
        means = (
            vectors.mean(axis=0)
            for _, vectors in _group_by_dimension(sample.combine_chunks())
        )
        quantizer = Quantizer({len(mean): mean for mean in means}, min_bits)
        schema = f"{valid_embeddings.schema.toDDL()}, code binary, scale double, shift double, spread double"
        return cls(
            quantizer,
            materialize(
                map_batches(valid_embeddings, partial(_encode, quantizer), schema)
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        deviations: float = 3.0,
        block_rows: int = 2**14,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours by inner product, ranked 1 to k.

        ``queries`` has ``vec_id`` and ``embedding``; the result has ``query_id``, ``rank``,
        ``vec_id`` and the exact ``score`` in double precision. Ties go to the smaller ``vec_id``.

        Each (query block, code block) pair is processed in one task, so no task holds more than
        about twice ``block_rows`` vectors. A vector is scored exactly only if its estimate, plus
        ``deviations`` times its error bound, reaches the k-th best score so far.

        A query is compared only with vectors of the same dimension, excluding any with its own ID.
        Invalid queries return no rows. Duplicate rows on either side count once.
        """
        queries = materialize(_filter_valid_embeddings(queries))
        num_query_blocks, num_code_blocks = (
            max(1, math.ceil(df.count() / block_rows)) for df in (queries, self.rows)
        )

        def assign_tiles(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            other_block_col: str,
            num_other_blocks: int,
        ) -> DataFrame:
            df = df.withColumn(block_col, pmod(xxhash64("vec_id"), lit(num_blocks)))
            return df.withColumn(
                other_block_col, explode(expr(f"sequence(0L, {num_other_blocks - 1}L)"))
            )

        tiled_queries = assign_tiles(
            queries, "row", num_query_blocks, "column", num_code_blocks
        )
        tiled_codes = assign_tiles(
            self.rows, "column", num_code_blocks, "row", num_query_blocks
        )
        tile = expr(
            f"(bigint(size(embedding)) * {num_query_blocks} + row) * {num_code_blocks} + column"
        )
        tiles = tiled_codes.unionByName(
            tiled_queries, allowMissingColumns=True
        ).withColumn("tile", tile)
        search = partial(_search_tiles, self.quantizer, k, deviations)
        schema = "query_id bigint, vec_id bigint, score double"
        candidates = map_groups(
            tiles, "tile", search, schema, order=["vec_id", "embedding"]
        )
        nearest = top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return nearest.select("query_id", "rank", "vec_id", "score")


def sign_products(
    codes: np.ndarray, popcounts: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Return the quantized query's inner product with the packed signs in each ``codes`` column.

    ``popcounts`` holds the number of set bits in each code.
    """
    min_value = query.min()
    step = np.ptp(query) / (2**_QUERY_BITS - 1)
    levels = np.rint((query - min_value) / (step or 1)).astype(np.uint8)
    level_sums = np.zeros(len(popcounts), np.uint32)
    for bit in range(_QUERY_BITS):
        plane = _pack_bits(levels >> bit & 1)[:, None]
        level_sums += (
            np.bitwise_count(codes & plane).sum(axis=0, dtype=np.uint32) << bit
        )
    return 2 * (min_value * popcounts + step * level_sums) - (
        min_value * len(query) + step * levels.sum()
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_embeddings = embeddings.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding")


@lru_cache(4)
def _random_rotation(dimensions: int, bits: int, seed: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, dimensions))
    )[0].T


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=-1)).view(np.uint64)


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and vector matrix for each distinct embedding dimension."""
    vectors = Ragged.of_lists(embeddings)
    for length in np.unique(vectors.lengths):
        indices = np.flatnonzero(vectors.lengths == length)
        yield indices, vectors.take(indices).values.reshape(
            len(indices), length
        ).astype(float)


def _encode(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in (chunk for batch in batches for chunk in iter_chunks(batch)):
        for indices, vectors in _group_by_dimension(chunk["embedding"]):
            codes, *corrections = quantizer.encode(vectors)
            yield [
                *chunk.take(indices).columns,
                Ragged.of_matrix(codes).to_binary(),
                *corrections,
            ]


def _search_tiles(
    quantizer: Quantizer, k: int, deviations: float, chunk: pa.RecordBatch
) -> Columns:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start, end in pairwise(run_offsets(chunk["tile"].to_numpy()).tolist()):
        tile = chunk[start:end]
        sides = (
            tile.filter(mask)
            for mask in (tile["code"].is_null(), tile["code"].is_valid())
        )
        queries, index_rows = (
            side.take(run_offsets(side["vec_id"].to_numpy())[:-1]) for side in sides
        )
        if len(queries) and len(index_rows):
            results += _search_tile(quantizer, k, deviations, queries, index_rows)
    return [np.concatenate(column) for column in zip(*results)]


def _search_tile(
    quantizer: Quantizer,
    k: int,
    deviations: float,
    queries: pa.RecordBatch,
    index_rows: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    query_vectors = Ragged.of_lists(queries["embedding"]).to_matrix().astype(float)
    vectors = Ragged.of_lists(index_rows["embedding"]).to_matrix()
    codes = np.ascontiguousarray(
        Ragged.of_bytes(index_rows["code"]).to_matrix().view(np.uint64).T
    )
    popcounts = np.bitwise_count(codes).sum(axis=0)
    centre = quantizer.centre(query_vectors.shape[1])
    ids, scale, shift, spread = (
        index_rows[name].to_numpy() for name in ("vec_id", "scale", "shift", "spread")
    )

    def compute_exact_scores(indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Sum sequentially so that identical vectors get exactly the same score.
        return np.cumsum(vectors[indices] * query, axis=1)[:, -1]

    for query_id, query, rotated in zip(
        queries["vec_id"].to_numpy(), query_vectors, quantizer.rotated(query_vectors)
    ):
        estimates = (
            scale * sign_products(codes, popcounts, rotated) + shift + centre @ query
        )
        candidates = np.flatnonzero(ids != query_id)
        if len(candidates) > _INITIAL_CANDIDATE_FACTOR * k:
            initial_candidates = candidates[
                np.argpartition(estimates[candidates], -_INITIAL_CANDIDATE_FACTOR * k)[
                    -_INITIAL_CANDIDATE_FACTOR * k :
                ]
            ]
            threshold = np.sort(compute_exact_scores(initial_candidates, query))[-k]
            upper_bounds = estimates + deviations * np.linalg.norm(rotated) * spread
            is_candidate = upper_bounds >= threshold - 1e-9 * abs(threshold)
            is_candidate[initial_candidates] = True
            candidates = candidates[is_candidate[candidates]]
        scores = compute_exact_scores(candidates, query)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        yield np.full(len(top_indices), query_id), ids[candidates[top_indices]], scores[
            top_indices
        ]
