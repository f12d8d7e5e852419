"""Shared recommender utilities for candidate ranking and offline evaluation."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
)

from feedloom.operators.joins import lookup_join
from feedloom.operators.ranking import top_k
from feedloom.operators.sequences import Sequences, running_sum

_USER_POST_KEYS = ("user_id", "post_id")

_RANKS_PER_ROW = 4096


def rank_unseen_posts(
    candidates: DataFrame, histories: DataFrame, k: int, *agg_exprs: Column
) -> DataFrame:
    """Return each user's top ``k`` posts that are not in their history, with a ``rank`` column.

    ``agg_exprs`` aggregate the candidate rows per user and post. One must be aliased ``score``.
    """
    # Union in the history as flagged rows, so the same aggregation also finds the posts to exclude.
    seen = histories.select(*_USER_POST_KEYS, lit(True).alias("in_history"))
    unseen = (
        candidates.unionByName(seen, allowMissingColumns=True)
        .groupBy(*_USER_POST_KEYS)
        .agg(*agg_exprs, count("in_history").alias("in_history"))
        .where("in_history = 0")
        .drop("in_history")
    )
    ranked = top_k(unseen, ["user_id"], [desc("score"), "post_id"], k)
    return ranked.select("user_id", "rank", *unseen.drop("user_id").columns)


def explode_ranks(df: DataFrame, max_rank: str) -> DataFrame:
    """Explode each row into one row per ``place`` from 1 to the SQL expression ``max_rank``."""
    # Explode in two steps to avoid building one huge array for a heavy user such as a crawler.
    blocks = df.selectExpr(
        "*", f"explode(sequence(1, {max_rank}, {_RANKS_PER_ROW})) AS first"
    )
    rank_expr = f"explode(sequence(first, least(first + {_RANKS_PER_ROW - 1}, {max_rank}))) AS place"
    return blocks.selectExpr(*df.columns, rank_expr)


def recommend_popular(
    histories: DataFrame, eligible_posts: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend to each user the ``k`` unseen ``eligible_posts`` with the most users.

    For a user who has seen n posts, these are among the n + ``k`` most popular.
    """
    popularity = histories.groupBy("post_id").agg(expr("-count(*) AS obscurity"))
    eligible = popularity.join(eligible_posts, "post_id", "left_semi").withColumn(
        "whole", lit(0)
    )
    ranked = Sequences.of(eligible, ["whole"], ["obscurity", "post_id"])
    candidate_ranks = explode_ranks(
        histories.groupBy("user_id").count(), f"count + {k}"
    )
    candidates = lookup_join(
        candidate_ranks, ranked.add(place=running_sum(lit(1))).rows, ["place"]
    )
    return rank_unseen_posts(candidates, histories, k, expr("-min(obscurity) AS score"))


def backtest(
    histories: DataFrame, holdout: DataFrame, k: int = 10, **recommendations: DataFrame
) -> DataFrame:
    """Evaluate each named ``method`` separately on the ``holdout`` clicks and applications.

    ``holdout`` is a materialized table of distinct ``user_id``, ``post_id`` and ``click_or_apply``
    from a later period. A known user's targets are their holdout posts that are not in their
    history. For the ``users`` with targets, the result reports the number of distinct ``posts``
    recommended and the mean hit rate, recall and nDCG.
    """
    targets = holdout.join(histories, list(_USER_POST_KEYS), "left_anti")
    ideal_dcg = f"aggregate(sequence(1, least(targets, {k})), 0D, (s, n) -> s + 1 / log2(n + 1))"
    test_users = (
        targets.groupBy("user_id", "click_or_apply")
        .agg(count("*").alias("targets"))
        .join(histories.select("user_id").distinct(), "user_id")
        .withColumn("ideal", expr(ideal_dcg))
        .withColumn("method", explode(lit(list(recommendations))))
    )
    rankings = (
        df.select(*_USER_POST_KEYS, "rank", lit(name).alias("method"))
        for name, df in recommendations.items()
    )
    user_count = count_distinct("user_id")
    return (
        test_users.join(
            reduce(DataFrame.union, rankings), ["user_id", "method"], "left"
        )
        .join(
            targets.withColumn("hit", lit(1)),
            [*_USER_POST_KEYS, "click_or_apply"],
            "left",
        )
        .groupBy("method", "click_or_apply")
        .agg(
            user_count.alias("users"),
            count_distinct("post_id").alias("posts"),
            (expr("count(DISTINCT user_id, hit)") / user_count).alias("hit_rate"),
            (expr("zeroifnull(sum(hit / targets))") / user_count).alias("recall"),
            (expr("zeroifnull(sum(hit / log2(rank + 1) / ideal))") / user_count).alias(
                "ndcg"
            ),
        )
    )


def compute_hit_rates(
    histories: DataFrame, holdout: DataFrame, **recommendations: DataFrame
) -> dict:
    """Compute the hit rate of each named recommendation set on the ``holdout`` user-post pairs.

    Test users are known users with a holdout interaction on a known post that is not in their
    history. A hit is a test user with such an interaction on a recommended post.
    """
    known_pairs = holdout
    for column in _USER_POST_KEYS:
        known_pairs = lookup_join(
            known_pairs, histories.select(column).distinct(), [column], "left_semi"
        )
    tagged_pairs = known_pairs.selectExpr(*_USER_POST_KEYS, "'later' AS source")
    for name, df in {"history": histories, **recommendations}.items():
        tagged_pairs = tagged_pairs.unionByName(
            df.select(*_USER_POST_KEYS, lit(name).alias("source"))
        )
    source_names = ("later", "history", *recommendations)
    user_hits = (
        tagged_pairs.groupBy(*_USER_POST_KEYS)
        .agg(*(bool_or(col("source") == name).alias(name) for name in source_names))
        .where("later AND NOT history")
        .groupBy("user_id")
        .agg(*(bool_or(name).alias(name) for name in recommendations))
    )
    rates = (
        avg(col(name).cast("int")).alias(f"{name}_hit_rate") for name in recommendations
    )
    return user_hits.agg(count("*").alias("test_users"), *rates).first().asDict()
