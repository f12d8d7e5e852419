"""Local job markets detected from user-post interactions, and a recommender built on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feedloom.models.recommending import rank_unseen_posts, explode_ranks
from feedloom.operators.communities import detect_bipartite_communities
from feedloom.operators.joins import lookup_join, with_group_total
from feedloom.operators.sequences import Sequences, running_sum, total
from feedloom.sources.scratch import materialize

# Sentinel ID for the market containing all posts. Real market IDs are post IDs, so never negative.
_GLOBAL_MARKET = -1


def assign_post_markets(histories: DataFrame) -> DataFrame:
    """Return each ``post_id`` with its ``audience`` and ``market`` (the market's lowest post ID).

    ``histories`` is a materialized table of distinct ``user_id`` and ``post_id`` pairs.
    """
    edges = histories.selectExpr("user_id AS member", "post_id AS item")
    return detect_bipartite_communities(edges).toDF("post_id", "audience", "market")


def detect_post_communities(histories: DataFrame) -> DataFrame:
    """Return each post with its user count, its ``community_id`` and the community's post count."""
    markets = assign_post_markets(histories).withColumn("one", lit(1))
    return with_group_total(markets, ["market"], "one", "community_posts").selectExpr(
        "post_id", "market AS community_id", "audience AS users", "community_posts"
    )


class MarketRecommender:
    """Recommender that learns markets and post popularity from user histories.

    A user's affinity for a market is the fraction of their history in it. The model is a mixture:
    a user either picks a market by affinity and then one of its posts by popularity, or
    occasionally explores by picking any post by global popularity.

    Args:
        histories: A materialized table of distinct ``user_id`` and ``post_id`` pairs.
    """

    def __init__(self, histories: DataFrame) -> None:
        self._histories = histories
        self._markets = materialize(assign_post_markets(histories))
        self._rankings = materialize(_rankings(self._markets, histories.count()))

    def recommend(self, k: int = 10, exploration_rate: float = 0.25) -> DataFrame:
        """Return the ``k`` unseen posts each user is most likely to interact with next.

        ``score`` is that probability. ``exploration_rate`` is the probability that a user picks a
        post regardless of market affinity.
        """
        with_markets = lookup_join(self._histories, self._markets, ["post_id"])
        counts = with_markets.groupBy("user_id", "market").agg(
            count("*").alias("touched")
        )
        affinities = with_group_total(
            counts, ["user_id"], "touched", "length"
        ).selectExpr(
            *counts.columns, f"(1 - {exploration_rate}D) * touched / length AS taste"
        )
        return self._best_new_posts(
            affinities.unionByName(self._no_tastes()), exploration_rate, k
        )

    def most_popular(self, k: int = 10) -> DataFrame:
        """Return the ``k`` most popular unseen posts for each user, as an evaluation baseline."""
        return self._best_new_posts(self._no_tastes(), 1.0, k)

    def _no_tastes(self) -> DataFrame:
        lengths = self._histories.groupBy("user_id").agg(count("*").alias("touched"))
        return lengths.selectExpr(
            "user_id", f"{_GLOBAL_MARKET}L AS market", "touched", "0D AS taste"
        )

    def _best_new_posts(
        self, affinities: DataFrame, exploration_rate: float, k: int
    ) -> DataFrame:
        """Return the exact top ``k`` unseen posts for each user without scoring every post.

        Within a market, score increases with popularity. If a user has seen n of a market's
        posts, their top unseen posts are therefore among its n + ``k`` most popular.
        """
        candidate_ranks = explode_ranks(affinities, f"touched + {k}")
        scored = lookup_join(
            candidate_ranks, self._rankings, ["market", "place"]
        ).selectExpr(
            "user_id",
            "post_id",
            f"taste * local_share + {exploration_rate}D * overall_share AS score",
        )
        return rank_unseen_posts(
            scored, self._histories, k, F.max("score").alias("score")
        )


def _rankings(markets: DataFrame, total_interactions: int) -> DataFrame:
    """Rank posts by popularity per market and globally, with each post's share of interactions."""
    market_posts = markets.unionByName(
        markets.withColumn("market", lit(_GLOBAL_MARKET))
    )
    market_posts = market_posts.withColumn("obscurity", -col("audience"))
    return (
        Sequences.of(market_posts, ["market"], ["obscurity", "post_id"])
        .add(place=running_sum(lit(1)), volume=total("audience"))
        .rows.selectExpr(
            "market",
            "place",
            "post_id",
            "audience / volume AS local_share",
            f"audience / {max(total_interactions, 1)} AS overall_share",
        )
    )
