"""Audience size estimation using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
)

from feedloom.feed.interactions import drop_nulls, is_click, distinct_user_post_pairs
from feedloom.functions import times
from feedloom.operators.joins import lookup_join
from feedloom.sources.scratch import materialize
from feedloom.sources.stored import DatePartitionedTable

# 2**14 registers give a 0.8% standard error in at most 16 KB. Small sets use far less space.
_PRECISION = 14


class PostReach:
    """Table of HLL sketches of distinct clicking devices, one per post and day."""

    _SCHEMA = "post_id bigint, event_date date, devices binary"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = DatePartitionedTable(spark, path, self._SCHEMA, "event_date")

    def add(self, interactions: DataFrame) -> None:
        """Merge clicks into the daily sketches. Idempotent, so no deduplication is needed."""
        sketches = (
            drop_nulls(interactions.where(is_click()), "uuid", "post_id", "event_time")
            .groupBy("post_id", "event_date")
            .agg(hll_sketch_agg("uuid", _PRECISION).alias("devices"))
        )
        if self._table.exists():
            incoming = materialize(sketches)
            combined = self._table.read(self._table.dates_in(incoming)).unionByName(
                incoming
            )
            by_post_date = combined.groupBy("post_id", "event_date")
            sketches = by_post_date.agg(hll_union_agg("devices").alias("devices"))
        self._table.replace(sketches)

    def weekly(self) -> DataFrame:
        """Return active days and reach per post and week; a null ``week_start`` means all time."""
        return (
            self._table.read()
            .withColumn("week_start", times.week_start(col("event_date")))
            .groupingSets(
                [["post_id", "week_start"], ["post_id"]], "post_id", "week_start"
            )
            .agg(
                count("*").alias("days"),
                hll_sketch_estimate(hll_union_agg("devices")).alias("devices"),
            )
        )


def audience_overlap(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Estimate the individual, union and intersection user counts for each pair of categories.

    Users are first aggregated into one sketch per category, so the self-join only pairs sketches.
    """
    categories = drop_nulls(posts, "category").select("post_id", "category")
    audiences = materialize(
        lookup_join(distinct_user_post_pairs(interactions), categories, ["post_id"])
        .groupBy("category")
        .agg(hll_sketch_agg("user_id", _PRECISION).alias("users"))
    )
    category_names = audiences.agg(collect_list("category")).scalar()
    pairs = (
        audiences.toDF("category_a", "sketch_a")
        .withColumn("names", category_names)
        .withColumn(
            "category_b", explode(expr("filter(names, name -> name > category_a)"))
        )
        .join(audiences.toDF("category_b", "sketch_b"), "category_b")
    )
    sizes = pairs.select(
        "category_a",
        "category_b",
        hll_sketch_estimate("sketch_a").alias("users_a"),
        hll_sketch_estimate("sketch_b").alias("users_b"),
        hll_sketch_estimate(hll_union("sketch_a", "sketch_b")).alias("users_either"),
    )
    intersection_sql = (
        "greatest(0, least(users_a + users_b - users_either, users_a, users_b))"
    )
    return sizes.withColumn("users_both", expr(intersection_sql))
