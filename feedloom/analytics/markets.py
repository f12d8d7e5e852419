"""Demand by city and job category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    try_divide,
)

from feedloom.feed.interactions import drop_nulls, is_apply, is_click, label_counts
from feedloom.functions import times
from feedloom.operators.joins import lookup_join
from feedloom.operators.ranking import top_k

# Aggregation levels, indexed by Spark's grouping_id().
_LEVELS = ["city_category", "city", "category", "total"]


def market_rollup(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Count clicks, applications, users and posts over a cube of city and category."""
    pair_counts = (
        drop_nulls(interactions, "post_id")
        .groupBy("post_id", "user_id")
        .agg(*label_counts())
    )
    return (
        lookup_join(
            pair_counts,
            posts.select("post_id", "city", "category"),
            ["post_id"],
            "left",
        )
        .cube("city", "category")
        .agg(
            lit(_LEVELS)[grouping_id().cast("int")].alias("level"),
            F.sum("clicks").alias("clicks"),
            F.sum("applies").alias("applies"),
            count_distinct("user_id").alias("users"),
            count_distinct("post_id").alias("posts"),
        )
        .select("level", "city", "category", "clicks", "applies", "users", "posts")
        .withColumn("apply_rate", try_divide("applies", "clicks"))
    )


def top_posts_by_city(
    interactions: DataFrame, posts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` posts per city and week, ranked by applicants, then clicking users."""
    week = times.week_start(col("event_date")).alias("week_start")
    # Pre-aggregate to one row per post and week so that popular posts cannot skew the join.
    demand = (
        drop_nulls(interactions, "user_id", "post_id", "event_time")
        .select("post_id", week, "user_id", "click_or_apply")
        .distinct()
        .groupBy("post_id", "week_start")
        .agg(
            count_if(is_apply()).alias("applicants"),
            count_if(is_click()).alias("clickers"),
        )
    )
    enriched = demand.join(
        drop_nulls(posts, "city").select("post_id", "city", "title"), "post_id"
    )
    order = [desc("applicants"), desc("clickers"), "post_id"]
    return top_k(enriched, ["city", "week_start"], order, k).select(
        "city", "week_start", "rank", "post_id", "title", "applicants", "clickers"
    )
