"""Cold-start audience selection for notifications about new posts that have no clicks yet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, desc, explode, expr, get, lit

from feedloom.feed.interactions import drop_nulls
from feedloom.functions.times import WEEK
from feedloom.operators.joins import lookup_join
from feedloom.operators.ranking import top_k
from feedloom.sources.scratch import materialize

# Weight of an earlier post that matches the new post on these attributes. Weights are additive.
_SEGMENT_WEIGHTS = {(): 1, ("city",): 200, ("city", "category"): 1000}

# An interaction's weight decays exponentially with age, up to a maximum number of half-lives.
_HALF_LIFE = 2 * WEEK
_MAX_HALF_LIVES = 3


def select_new_post_audiences(
    interactions: DataFrame,
    posts: DataFrame,
    new_posts: DataFrame,
    as_of: int,
    size: int = 50,
) -> DataFrame:
    """Rank the top ``size`` users for each new post by recent interactions with similar posts.

    The result is exact without scoring every user-post pair. A top user for a city and category
    has either interacted with that segment, or is also a top user for the city or overall. The
    top users of these three segments therefore include every candidate.
    """
    age = f"({as_of} - max(IF(event_time <= {as_of}, event_time, NULL))) / {_HALF_LIFE}"
    pairs = drop_nulls(interactions, "user_id", "post_id").groupBy("user_id", "post_id")
    # Use integers so that sums do not depend on aggregation order.
    decayed = pairs.agg(
        expr(f"bigint(100 * pow(0.5, least({age}, {_MAX_HALF_LIVES}))) AS interest")
    )
    interests = materialize(
        lookup_join(
            decayed, posts.select("post_id", "city", "category"), ["post_id"], "left"
        )
        .select("user_id", "interest", explode(_segment_keys()).alias("segment"))
        .groupBy("user_id", "segment")
        .agg(F.sum("interest").alias("interest"))
    )

    weighted = col("interest") * get(
        lit(list(_SEGMENT_WEIGHTS.values())), F.size("wider")
    )
    rollup_expr = "explode(transform(sequence(0, size(segment)), n -> slice(segment, 1, n))) AS wider"
    scores = (
        interests.selectExpr("user_id", "segment", rollup_expr)
        .join(interests.withColumnRenamed("segment", "wider"), ["user_id", "wider"])
        .groupBy("user_id", "segment")
        .agg(F.sum(weighted).alias("points"))
    )
    top_users = top_k(scores, ["segment"], [desc("points"), "user_id"], size).drop(
        "rank"
    )
    post_segments = new_posts.select(
        "post_id", explode(_segment_keys()).alias("segment")
    )
    # Normalize so that one undecayed interaction in the same city and category scores 1.
    score = (F.max("points") / (100 * sum(_SEGMENT_WEIGHTS.values()))).alias("score")
    candidates = (
        lookup_join(post_segments, top_users, ["segment"])
        .groupBy("post_id", "user_id")
        .agg(score)
    )
    audiences = top_k(candidates, ["post_id"], [desc("score"), "user_id"], size)
    return audiences.select("post_id", "rank", "user_id", "score")


def count_audience_hits(
    audiences: DataFrame, histories: DataFrame, holdout: DataFrame, size: int = 50
) -> dict[str, int]:
    """Count the ``holdout`` user-post pairs that appear in ``audiences``.

    The baseline notifies the ``size`` users with the longest histories about every post.
    """
    lengths = histories.groupBy("user_id").count()
    most_active = broadcast(lengths.orderBy(desc("count"), "user_id").limit(size))
    baseline_pairs = holdout.join(most_active, "user_id", "left_semi")
    return {
        "hits": holdout.join(audiences, ["user_id", "post_id"], "left_semi").count(),
        "most_active_hits": baseline_pairs.join(
            audiences, "post_id", "left_semi"
        ).count(),
    }


def _segment_keys() -> Column:
    return array(
        *(array(*columns).cast("array<string>") for columns in _SEGMENT_WEIGHTS)
    )
