"""Item-based collaborative filtering: exact post similarity and recommendations based on it."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_contains,
    array_position,
    bit_xor,
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    xxhash64,
)

from feedloom.models.recommending import rank_unseen_posts
from feedloom.operators.joins import lookup_join
from feedloom.operators.ranking import top_k
from feedloom.operators.sizes import shuffle_tasks
from feedloom.sources.scratch import materialize

# Maximum number of users encoded in a post's bitmask, which is a struct of 64-bit words.
_MASK_BITS = 512

# Approximate cost of one joined post pair, measured in mask comparisons.
_COMPARISONS_PER_PAIR = 64

# Number of masks per block. A task compares one block with another.
_MASKS_PER_BLOCK = 2048

_POST_COLUMNS = ("post_id", "audience", "mask")
_SIMILAR_POST_COLUMNS = ("similar_post_id", "similar_audience", "similar_mask")


def find_similar_posts(
    histories: DataFrame, places: int = 10, min_shared: int = 2, tile: int = 256
) -> DataFrame:
    """Return each post's ``places`` nearest neighbours by cosine similarity of their audiences.

    ``histories`` is a materialized table of distinct ``user_id`` and ``post_id`` pairs. No history
    is sampled or truncated, but the longest ones, such as crawlers', are never expanded into pairs.
    Each of those users is one bit in a per-post bitmask, and overlap is counted by bitwise AND.

    Co-occurrences for the remaining users are counted in tiles of about ``tile`` by ``tile`` posts,
    which bounds the work one user adds to a task. Identical long histories are deduplicated and
    expanded once, weighted by the number of users who have them.
    """
    digest = array(*(bit_xor(xxhash64(lit(seed), "post_id")) for seed in (0, 1)))
    lengths = histories.groupBy("user_id").agg(
        count("*").alias("length"), digest.alias("digest")
    )
    lengths = materialize(lengths.where(f"length > {tile}"))
    heavy_users = lengths.orderBy(desc("length"), "user_id").take(_MASK_BITS)
    heavy_user_ids = lit([user.user_id for user in heavy_users]).cast("array<bigint>")
    user_id = col("user_id")
    indexed = histories.withColumn("place", array_position(heavy_user_ids, user_id))
    word_exprs = (
        f"bit_or(IF(ceil(place / 64) = {word + 1}, shiftleft(1L, int(place) - 1), 0L)) AS w{word}"
        for word in _mask_word_indices(len(heavy_users))
    )
    posts = materialize(
        indexed.groupBy("post_id")
        .agg(
            count("*").alias("audience"),
            expr(f"struct({', '.join(word_exprs)}) AS mask"),
        )
        .where(col("audience") >= min_shared)
    )
    mask_size = _choose_mask_size(posts, [user.length for user in heavy_users], places)
    posts = posts.withColumn("mask", _truncate_mask(mask_size))

    unmasked = indexed.where(~col("place").between(1, mask_size)).drop("place")
    weights = _weight_distinct_histories(
        lengths.where(~array_contains(F.slice(heavy_user_ids, 1, mask_size), user_id))
    )
    pairs = _count_cooccurrences(unmasked, posts, weights, mask_size, tile, min_shared)
    if mask_size >= min_shared:
        # A mask-only count is exact if the pair shares no unmasked user, and otherwise too low.
        pairs = (
            top_k(pairs, ["post_id"], _similarity_order(), places)
            .drop("rank")
            .unionByName(_find_top_pairs_by_mask(posts, mask_size, places, min_shared))
            .groupBy("post_id", "audience", "similar_post_id", "similar_audience")
            .agg(F.max("shared_users").alias("shared_users"))
        )
    return top_k(pairs, ["post_id"], _similarity_order(), places).selectExpr(
        "post_id",
        "rank",
        "similar_post_id",
        "shared_users",
        "shared_users / sqrt(double(audience) * similar_audience) AS similarity",
    )


def _choose_mask_size(posts: DataFrame, lengths: list[int], places: int) -> int:
    """Choose how many of the longest histories to encode in the bitmask. Only affects performance.

    Each encoded history avoids a pair expansion but produces more distinct masks to compare.
    """
    if len(lengths) <= 1:
        return len(lengths)
    sizes = sorted(
        {min(2**power, len(lengths)) for power in range(_MASK_BITS.bit_length())}
    )
    count_exprs = (
        approx_count_distinct(xxhash64(_truncate_mask(size))) for size in sizes
    )
    distinct_counts = dict(zip(sizes, posts.agg(*count_exprs).first()))

    def estimate_cost(size: int) -> float:
        comparisons = (places + 1) * distinct_counts[size] ** 2
        return comparisons / _COMPARISONS_PER_PAIR + sum(
            length**2 for length in lengths[size:]
        )

    return min(sizes, key=estimate_cost)


def _weight_distinct_histories(lengths: DataFrame) -> DataFrame:
    """Set ``weight`` to each distinct history's user count for its lowest user ID, else to 0."""
    groups = lengths.groupBy("digest").agg(
        F.min("user_id").alias("first"), count("*").alias("n")
    )
    weight = "IF(user_id = first, n, 0) AS weight"
    return lookup_join(lengths, groups, ["digest"]).selectExpr(
        "user_id", "length", weight
    )


def _mask_word_indices(bits: int) -> range:
    return range(max(1, math.ceil(bits / 64)))


def _truncate_mask(size: int) -> Column:
    word_masks = (
        2 ** (size - 64 * w) - 1 if size < 64 * (w + 1) else -1
        for w in _mask_word_indices(size)
    )
    return struct(
        *(expr(f"mask.w{w} & {bits}L AS w{w}") for w, bits in enumerate(word_masks))
    )


def _shared_bit_count_sql(mask_size: int, other_mask: str) -> str:
    return " + ".join(
        f"bit_count(mask.w{word} & {other_mask}.w{word})"
        for word in _mask_word_indices(mask_size)
    )


def _similarity_order() -> list[Column]:
    """Order by shared^2 / audience, as quotient and remainder so rounding cannot break a tie."""
    return [
        expr("shared_users * shared_users DIV similar_audience").desc(),
        expr(
            "shared_users * shared_users % similar_audience / similar_audience"
        ).desc(),
        col("similar_post_id"),
    ]


def _count_cooccurrences(
    histories: DataFrame,
    posts: DataFrame,
    weights: DataFrame,
    mask_size: int,
    tile: int,
    min_shared: int,
) -> DataFrame:
    """Return post pairs co-occurring in ``histories``, in both orders, with total shared users."""
    tiled = (
        lookup_join(
            lookup_join(histories, posts, ["post_id"]), weights, ["user_id"], "left"
        )
        .fillna({"weight": 1})
        .where("weight > 0")
        .withColumn("tiles", expr(f"coalesce(ceil(length / {tile}), 1)"))
        .withColumn("own", expr("pmod(xxhash64(post_id), tiles)"))
        .withColumn("any", expr("explode(sequence(0, tiles - 1))"))
        # Use a symmetric join key so each pair of tiles in a history is joined only once.
        .selectExpr(
            "user_id",
            "least(own, any) * tiles + greatest(own, any) AS meeting",
            "int(sign(own - any)) AS side",
            *_POST_COLUMNS,
            "weight",
        )
    )
    join_keys = ["user_id", "meeting", "side"]
    right = (
        tiled.drop("weight")
        .withColumn("side", -col("side"))
        .toDF(*join_keys, *_SIMILAR_POST_COLUMNS)
    )
    return (
        tiled.join(right, join_keys)
        .where("side > 0 OR side = 0 AND post_id < similar_post_id")
        .select(*_canonical_pair_columns(), "weight")
        .groupBy(*_POST_COLUMNS, *_SIMILAR_POST_COLUMNS)
        .agg(
            expr(
                f"sum(weight) + {_shared_bit_count_sql(mask_size, 'similar_mask')} AS shared_users"
            )
        )
        .where(col("shared_users") >= min_shared)
        .selectExpr(
            """stack(
                2,
                post_id, audience, similar_post_id, similar_audience,
                similar_post_id, similar_audience, post_id, audience
            ) AS (post_id, audience, similar_post_id, similar_audience)""",
            "shared_users",
        )
    )


def _canonical_pair_columns() -> list[Column]:
    swaps = zip(
        _POST_COLUMNS + _SIMILAR_POST_COLUMNS, _SIMILAR_POST_COLUMNS + _POST_COLUMNS
    )
    return [expr(f"IF(post_id < similar_post_id, {a}, {b}) AS {a}") for a, b in swaps]


def _find_top_pairs_by_mask(
    posts: DataFrame, mask_size: int, places: int, min_shared: int
) -> DataFrame:
    """Return each post's nearest neighbours, counting only shared users encoded in the bitmask.

    Among posts with the same mask, those with the smallest audiences are the most similar to any
    other post, so each distinct mask only needs comparing with a few representative posts per mask.
    ``places + 1`` neighbours are kept because a post may match itself.
    """
    eligible = posts.where(
        f"{_shared_bit_count_sql(mask_size, 'mask')} >= {min_shared}"
    )
    representatives = materialize(
        top_k(eligible, ["mask"], ["audience", "post_id"], places + 1)
    )
    num_blocks = max(1, math.ceil(representatives.count() / _MASKS_PER_BLOCK))

    def group_by_block(
        df: DataFrame, block_column: str, other_block_column: str
    ) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references, as both cogroup sides share a source.
        replicated = df.selectExpr(
            *(f"{name} AS {name}" for name in _POST_COLUMNS),
            f"pmod(xxhash64(post_id), {num_blocks}) AS {block_column}",
            f"explode(sequence(0L, {num_blocks - 1}L)) AS {other_block_column}",
        )
        # Masks are small but CPU-heavy, so repartition to stop Spark coalescing them into one task.
        repartitioned = replicated.repartition(
            shuffle_tasks(posts.sparkSession), "row", "column"
        )
        return repartitioned.groupBy("row", "column")

    def find_top_in_block(masks: pa.Table, candidates: pa.Table) -> pa.Table:
        def unpack_masks(table: pa.Table) -> np.ndarray:
            words = np.column_stack(
                [word.to_numpy() for word in table["mask"].flatten()]
            )
            return np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32)

        candidates = candidates.sort_by("post_id")
        overlaps = (unpack_masks(masks) @ unpack_masks(candidates).T).astype(np.int64)
        overlaps[overlaps < min_shared] = 0
        # The counts are small enough that distinct quotients remain distinct as doubles.
        order = np.argsort(
            -(overlaps**2) / candidates["audience"].to_numpy(), axis=1, kind="stable"
        )
        rows, ranks = np.nonzero(
            np.take_along_axis(overlaps, order[:, : places + 1], axis=1)
        )
        neighbour_indices = order[rows, ranks]
        columns = {
            "mask": masks["mask"].take(rows),
            "similar_post_id": candidates["post_id"].take(neighbour_indices),
            "similar_audience": candidates["audience"].take(neighbour_indices),
            "shared_users": overlaps[rows, neighbour_indices],
        }
        return pa.table(columns)

    schema = (
        f"mask {dict(representatives.dtypes)['mask']}, similar_post_id bigint, similar_audience bigint,"
        " shared_users bigint"
    )
    masks = group_by_block(representatives.where("rank = 1"), "row", "column")
    matches = masks.cogroup(
        group_by_block(representatives, "column", "row")
    ).applyInArrow(find_top_in_block, schema)
    top_matches = top_k(matches, ["mask"], _similarity_order(), places + 1).drop("rank")
    return (
        lookup_join(eligible, top_matches, ["mask"])
        .where("post_id != similar_post_id")
        .drop("mask")
    )


def recommend_similar(
    histories: DataFrame,
    similar: DataFrame,
    eligible_posts: DataFrame,
    places: int = 10,
) -> DataFrame:
    """Recommend the unseen ``eligible_posts`` most similar to each user's history.

    A post's ``score`` is the sum of its shared user counts with each post in the history that
    lists it as a neighbour in ``similar``. ``sources`` is the number of those posts.
    """
    eligible_ids = eligible_posts.selectExpr("post_id AS similar_post_id")
    neighbours = lookup_join(
        similar.drop("rank", "similarity"), eligible_ids, ["similar_post_id"]
    )
    candidates = lookup_join(histories, neighbours, ["post_id"]).selectExpr(
        "user_id", "similar_post_id AS post_id", "shared_users"
    )
    agg_exprs = F.sum("shared_users").alias("score"), count("shared_users").alias(
        "sources"
    )
    return rank_unseen_posts(candidates, histories, places, *agg_exprs)
