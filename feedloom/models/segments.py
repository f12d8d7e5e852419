"""Segments of users who look at the same kinds of work."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from feedloom.feed.interactions import drop_nulls
from feedloom.operators.joins import lookup_join
from feedloom.operators.sequences import Sequences, running_sum
from feedloom.sources.scratch import materialize


def segment_users(
    histories: DataFrame,
    posts: DataFrame,
    segments: int = 8,
    min_posts: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Each user's k-means ``segment``, by their profile: the share of their posts in each category.

    ``histories`` has distinct ``user_id`` and ``post_id``. Users with fewer than ``min_posts``
    posts of a known category are left out. ``distance`` is that from the user's profile to the mean
    profile of their segment. Every category is an axis of its own, and profiles are sparse.
    """
    categorized = drop_nulls(posts, "category").select("post_id", "category")
    counts = materialize(
        lookup_join(histories, categorized, ["post_id"])
        .groupBy("user_id", "category")
        .count()
    )
    users = materialize(_build_profiles(counts).where(col("posts") >= min_posts))
    if users.isEmpty():
        return _with_distances(users.withColumn("segment", lit(0)), counts)

    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(users)
    return _with_distances(model.transform(users), counts)


def _build_profiles(counts: DataFrame) -> DataFrame:
    categories = counts.selectExpr("category", "0 AS whole").distinct()
    numbered = Sequences.of(categories, ["whole"], ["category"]).add(
        place=running_sum(lit(1))
    )
    axes = materialize(numbered.rows.selectExpr("category", "int(place - 1) AS axis"))
    # SQL has no constructor for sparse vectors, but it reads them from their fields as JSON.
    fields = f"""named_struct(
        'type', 0, 'size', {axes.count()}, 'indices', entries.axis,
        'values', transform(entries.count, count -> count / posts)
    )"""
    written = expr(f"to_json(map('it', {fields}))")
    vector = from_json(written, StructType().add("it", VectorUDT()))
    return (
        lookup_join(counts, axes, ["category"])
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("posts"),
            sort_array(collect_list(struct("axis", "count"))).alias("entries"),
        )
        .select("user_id", "posts", vector["it"].alias("features"))
    )


def _with_distances(users: DataFrame, counts: DataFrame) -> DataFrame:
    """Expands |profile - centre|², so that a user needs rows only for their own categories."""
    users = materialize(users.select("user_id", "posts", "segment"))
    shares = lookup_join(counts, users, ["user_id"]).withColumn(
        "share", expr("count / posts")
    )
    sums = materialize(
        shares.groupBy("segment", "category").agg(F.sum("share").alias("sum"))
    )
    # Both broadcasts have one row per segment.
    sizes = users.groupBy("segment").agg(count("*").alias("size"))
    lengths = sums.groupBy("segment").agg(expr("sum(sum * sum) AS squares"))
    return (
        lookup_join(shares, sums, ["segment", "category"])
        .groupBy(*users.columns)
        .agg(expr("sum(share * share) AS own"), expr("sum(share * sum) AS shared"))
        .join(broadcast(sizes), "segment")
        .join(broadcast(lengths), "segment")
        .selectExpr(
            *users.columns,
            "sqrt(greatest(own - 2 * shared / size + squares / size / size, 0)) AS distance",
        )
    )
