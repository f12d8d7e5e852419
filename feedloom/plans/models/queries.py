"""Recommendations, clusters and predictions.

When ``history`` is given, a query reads the export at that path instead of the feed archive.
"""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from feedloom.feed.interactions import drop_nulls, typed_feed, distinct_user_post_pairs
from feedloom.functions.times import epoch_second, timestamp_literal
from feedloom.models import (
    browsing,
    click_model,
    identity,
    job_markets,
    lookalikes,
    neighbours,
    notifications,
    propensity,
    segments,
)
from feedloom.models.recommending import backtest, compute_hit_rates, recommend_popular
from feedloom.plans.inputs import interactions, job_posts, raw_messages
from feedloom.sources.scratch import materialize


def similar_posts(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return each post's ten nearest neighbours by audience similarity."""
    return neighbours.find_similar_posts(_histories(spark, data_dir, history))


def post_recommendations(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 3, 4),
    history: str | None = None,
) -> DataFrame:
    """Recommend ten posts per user that are similar to their history and not closed by ``as_of``."""
    histories = _histories(spark, data_dir, history)
    candidate_posts = _read_open_posts(spark, data_dir, as_of)
    return neighbours.recommend_similar(
        histories, neighbours.find_similar_posts(histories), candidate_posts
    )


def recommendation_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 3, 4),
    history: str | None = None,
) -> DataFrame:
    """Backtest the similarity and popularity recommenders, using the raw messages as a holdout."""
    histories = _histories(spark, data_dir, history)
    candidate_posts = _read_open_posts(spark, data_dir, as_of)
    similar_recs = neighbours.recommend_similar(
        histories, neighbours.find_similar_posts(histories), candidate_posts
    )
    records = drop_nulls(
        typed_feed(raw_messages(spark, data_dir)), "user_id", "post_id"
    )
    holdout = materialize(
        records.select("user_id", "post_id", "click_or_apply").distinct()
    )
    popular_recs = recommend_popular(histories, candidate_posts)
    return backtest(histories, holdout, similar=similar_recs, popular=popular_recs)


def new_post_audiences(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 3, 4),
    history: str | None = None,
) -> DataFrame:
    """Select 50 users to notify about each post published at or after ``since``.

    Prints how many of them interact with the post in the raw messages, with the most active users
    as a baseline.
    """
    interactions_df = materialize(
        interactions(spark, data_dir, history, repeats_matter=False)
    )
    posts = job_posts(spark, data_dir)
    new_posts = posts.where(col("published_at") >= timestamp_literal(since))
    audiences = materialize(
        notifications.select_new_post_audiences(
            interactions_df, posts, new_posts, epoch_second(since)
        )
    )
    holdout = materialize(
        distinct_user_post_pairs(typed_feed(raw_messages(spark, data_dir)))
    )
    _report(
        "audiences",
        notifications.count_audience_hits(
            audiences, distinct_user_post_pairs(interactions_df), holdout
        ),
    )
    return audiences


def lookalike_users(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Find pairs of users who have at least 40% of their posts in common."""
    return lookalikes.find_lookalike_users(_histories(spark, data_dir, history))


def identity_clusters(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Cluster devices and accounts that were ever used together."""
    return identity.build_identity_clusters(
        interactions(spark, data_dir, history, repeats_matter=False)
    )


def post_rank(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Compute each post's PageRank on the graph of users' post-to-post transitions."""
    return browsing.compute_post_rank(
        interactions(spark, data_dir, history, repeats_matter=False)
    )


def post_embeddings(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Compute 16-dimensional embeddings that place co-viewed posts close together."""
    return browsing.compute_post_embeddings(
        interactions(spark, data_dir, history, repeats_matter=False)
    )


def post_communities(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Assign each post to a local job market by detecting communities of posts that share users."""
    return job_markets.detect_post_communities(_histories(spark, data_dir, history))


def position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each post's attractiveness and each listing page's position bias."""
    exposures = click_model.count_listing_exposures(raw_messages(spark, data_dir))
    return click_model.estimate_position_bias(exposures)


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = datetime(2024, 2, 26),
    history: str | None = None,
) -> DataFrame:
    """Recommend ten unseen posts per user, training on interactions before ``train_until``.

    Prints the hit rate on the held-out later interactions, alongside a popularity baseline.
    """
    is_train = col("event_time") < epoch_second(train_until)
    interactions_df = interactions(spark, data_dir, history, repeats_matter=False)
    pairs = materialize(
        drop_nulls(interactions_df, "user_id", "post_id", "event_time")
        .groupBy("user_id", "post_id")
        .agg(F.max(is_train).alias("is_earlier"))
    )
    histories = pairs.where("is_earlier").drop("is_earlier")
    recommender = job_markets.MarketRecommender(histories)
    model_recs = materialize(recommender.recommend())
    popular_recs = recommender.most_popular()
    hit_rates = compute_hit_rates(
        histories,
        pairs.where("NOT is_earlier"),
        learned=model_recs,
        popular=popular_recs,
    )
    _report("recommendations", hit_rates)
    return model_recs


def apply_propensity(
    spark: SparkSession,
    data_dir: str,
    predict_from: datetime = datetime(2024, 2, 26),
    history: str | None = None,
) -> DataFrame:
    """Predict the probability that each first click leads to an application within a day.

    Scores first clicks at or after ``predict_from`` and prints evaluation metrics.
    """
    interactions_df = interactions(spark, data_dir, history)
    posts = job_posts(spark, data_dir)
    predictions = materialize(
        propensity.predict_apply_propensity(
            interactions_df, posts, epoch_second(predict_from)
        )
    )
    _report("apply propensity", propensity.evaluate_predictions(predictions))
    return predictions


def user_segments(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by the job categories they view."""
    histories = distinct_user_post_pairs(
        interactions(spark, data_dir, history, repeats_matter=False)
    )
    return segments.segment_users(histories, job_posts(spark, data_dir))


def _histories(spark: SparkSession, data_dir: str, history: str | None) -> DataFrame:
    return materialize(
        distinct_user_post_pairs(
            interactions(spark, data_dir, history, repeats_matter=False)
        )
    )


def _read_open_posts(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    is_open = isnull("closed_at") | (col("closed_at") > timestamp_literal(as_of))
    return job_posts(spark, data_dir).where(is_open)


def _report(model_name: str, metrics: dict) -> None:
    print(f"quality of {model_name}: {json.dumps(metrics)}", flush=True)
