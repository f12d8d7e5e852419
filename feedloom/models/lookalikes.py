"""Set similarity join that finds pairs of users with largely overlapping post histories."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode, expr, lit, struct

from feedloom.operators.joins import lookup_join, tiled_join
from feedloom.operators.sequences import Sequences, running_sum
from feedloom.sources.scratch import materialize, materialize_step

# A history's signature is a 256-bit bitmap in which each post is hashed to one bit.
_SIGNATURE_WORDS = range(4)

# Histories with at most this many posts have few enough post pairs to use them as blocking keys.
_SHORT_HISTORY_THRESHOLD = 16


def find_lookalike_users(
    histories: DataFrame, threshold: Fraction = Fraction(2, 5), min_posts: int = 5
) -> DataFrame:
    """Return all user pairs whose histories have a Jaccard similarity of at least ``threshold``.

    ``histories`` is a materialized table of distinct ``user_id`` and ``post_id`` pairs. Users with
    fewer than ``min_posts`` posts are excluded. The result is exact. It uses the prefix and
    positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
    (2008): with posts ordered by ascending frequency, similar users must share one of their rarer
    posts. A short history may contain only popular posts, so its candidates must share two posts.
    """
    users = materialize(_build_signatures(histories).where(col("posts") >= min_posts))
    candidates = materialize_step(
        _generate_candidate_pairs, histories, users, threshold, min_posts
    )
    overlaps = (
        tiled_join(histories, candidates, "user_id")
        .join(
            histories.selectExpr("user_id AS other_id", "post_id"),
            ["other_id", "post_id"],
        )
        .groupBy("user_id", "other_id", "both_sizes")
        .agg(count("*").alias("shared_posts"))
        .withColumn("either", expr("both_sizes - shared_posts"))
    )
    return overlaps.where(
        _min_ratio_condition("shared_posts", threshold, "either")
    ).selectExpr(
        "least(user_id, other_id) AS user_a",
        "greatest(user_id, other_id) AS user_b",
        "shared_posts",
        "shared_posts / either AS similarity",
    )


def _build_signatures(histories: DataFrame) -> DataFrame:
    num_bits = 64 * len(_SIGNATURE_WORDS)
    word_exprs = (
        f"bit_or(IF(slot DIV 64 = {word}, shiftleft(1L, slot % 64), 0L)) AS word{word}"
        for word in _SIGNATURE_WORDS
    )
    return (
        histories.withColumn("slot", expr(f"int(pmod(xxhash64(post_id), {num_bits}))"))
        .groupBy("user_id")
        .agg(
            count("*").alias("posts"),
            expr(f"struct({', '.join(word_exprs)}) AS signature"),
        )
    )


def _generate_candidate_pairs(
    histories: DataFrame, users: DataFrame, threshold: Fraction, min_posts: int
) -> DataFrame:
    """Return the user pairs that pass all pruning filters. ``user_id`` has the shorter history."""
    # Minimum overlap between similar users, as a fraction of their combined history lengths.
    min_overlap = threshold / (1 + threshold)
    audiences = histories.groupBy("post_id").agg(count("*").alias("audience"))
    enriched = materialize(
        lookup_join(lookup_join(histories, users, ["user_id"]), audiences, ["post_id"])
    )
    # ``room`` is an upper bound on two users' overlap if this is their rarest common post.
    ranked = Sequences.of(enriched, ["user_id"], ["audience", "post_id"]).backwards()
    ranked = ranked.add(room=running_sum(lit(1))).rows
    max_short_length = (
        _SHORT_HISTORY_THRESHOLD if 2 * min_posts * min_overlap > 1 else 0
    )
    prefixes = materialize(
        _build_blocking_keys(ranked, max_short_length, threshold)
        .where(_min_ratio_condition("room", threshold, "posts"))
        .where(_min_ratio_condition("room", min_overlap, f"posts + {min_posts}"))
    )
    longer = prefixes.drop("is_home").toDF(
        "point", "other_id", "other_posts", "other_signature", "other_room"
    )
    shorter = prefixes.where("is_home").where(
        _min_ratio_condition("room", 2 * min_overlap, "posts")
    )
    # Each differing signature bit implies at least one post that is in only one of the histories.
    hamming_distance = " + ".join(
        f"bit_count(signature.word{word} ^ other_signature.word{word})"
        for word in _SIGNATURE_WORDS
    )
    return (
        tiled_join(longer, shorter, "point")
        .withColumn("both_sizes", expr("posts + other_posts"))
        .where("posts < other_posts OR posts = other_posts AND user_id < other_id")
        .where(
            _min_ratio_condition("least(room, other_room)", min_overlap, "both_sizes")
        )
        .where(
            _min_ratio_condition(
                f"both_sizes - ({hamming_distance})", 2 * min_overlap, "both_sizes"
            )
        )
        .select("user_id", "other_id", "both_sizes")
        .distinct()
    )


def _build_blocking_keys(
    ranked: DataFrame, max_short_length: int, threshold: Fraction
) -> DataFrame:
    """Build blocking keys for the candidate join from single posts and post pairs.

    The shorter history of a user pair determines which key type applies. ``is_home`` marks the
    keys a history uses when it is the shorter one.
    """
    user_columns = ("user_id", "posts", "signature")
    single_keys = ranked.where(f"posts > {max_short_length}").selectExpr(
        "xxhash64(post_id) AS point", *user_columns, "room", "true AS is_home"
    )
    pair_keys = (
        ranked.where(_min_ratio_condition(str(max_short_length), threshold, "posts"))
        .groupBy(*user_columns)
        .agg(collect_list(struct("post_id", "room")).alias("entries"))
        .withColumn("first", explode("entries"))
        .withColumn("second", explode("entries"))
        .where("first.room > second.room")
        .selectExpr(
            "xxhash64(first.post_id, second.post_id)",
            *user_columns,
            "second.room + 1",
            f"posts <= {max_short_length}",
        )
    )
    return single_keys.union(pair_keys)


def _min_ratio_condition(part: str, min_ratio: Fraction, whole: str) -> str:
    """Build the SQL predicate ``part >= min_ratio * whole`` using integer arithmetic."""
    return f"({part}) * {min_ratio.denominator} >= ({whole}) * {min_ratio.numerator}"
