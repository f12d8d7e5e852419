"""Replay all raw messages through each streaming job in micro-batches and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.feed.records import RECORD_SCHEMA
from feedloom.plans.inputs import job_posts, raw_messages
from feedloom.plans.replaying import replay
from feedloom.sources.folders import read_file_sink_output, read_output
from feedloom.sources.scratch import create_scratch_folder
from feedloom.sources.tables import read_table
from feedloom.sources.topics import FolderTopics, partitions_in
from feedloom.streaming import conversions, copies
from feedloom.streaming.applications import ApplicationCounts
from feedloom.streaming.posts import PostCounts, TrendingPosts
from feedloom.streaming.visitors import DeviceSessions, RecentPosts


def raw_message_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all messages unchanged, partitioned by topic and day, and read them back."""
    path = create_scratch_folder(spark, "landing")
    replay(spark, data_dir, partial(copies.start_landing, path=path))
    return read_file_sink_output(spark, path, copies.LANDED_SCHEMA)


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published feed with redelivered messages deduplicated."""
    topics = FolderTopics(create_scratch_folder(spark, "topics"))
    target_topic = "interactions"
    replay(
        spark,
        data_dir,
        partial(copies.start_deduplicated_feed, topics=topics, target=target_topic),
    )
    return read_output(spark, topics.path(target_topic), RECORD_SCHEMA, "json")


def stream_enriched_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich feed records with post attributes and a flag for whether the post was open."""
    read_posts = partial(job_posts, spark, data_dir)
    path = create_scratch_folder(spark, "enriched")
    replay(
        spark,
        data_dir,
        partial(copies.start_enriched_feed, read_posts=read_posts, path=path),
    )
    return read_output(spark, path, copies.ENRICHED_SCHEMA, "parquet")


def stream_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time clicks and applications per post in hourly event-time windows."""
    counts = PostCounts(spark, create_scratch_folder(spark, "post-counts"))
    start = partial(
        counts.start, untimely_path=create_scratch_folder(spark, "untimely")
    )
    replay(spark, data_dir, start, ordered=True)
    return counts.read()


def stream_trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts by distinct clicking devices per six-hour window, sliding hourly."""
    trending = TrendingPosts(spark, create_scratch_folder(spark, "trending"))
    replay(spark, data_dir, trending.start, ordered=True)
    return trending.read()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's activity, merging in late-arriving events."""
    sessions = DeviceSessions(spark, create_scratch_folder(spark, "sessions"))
    replay(spark, data_dir, sessions.start, ordered=True)
    return sessions.read()


def stream_user_recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 posts each user interacted with most recently."""
    recent_posts = RecentPosts(spark, create_scratch_folder(spark, "recent-posts"))
    replay(spark, data_dir, recent_posts.start)
    return recent_posts.read()


def stream_application_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current applications per post and status."""
    counts = ApplicationCounts(
        spark, create_scratch_folder(spark, "application-counts")
    )
    snapshot = read_table(spark, data_dir, "applications")
    replay(spark, data_dir, partial(counts.start, snapshot=snapshot))
    return counts.read()


def stream_click_apply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to the user's clicks on the same post in the preceding hour."""
    path = create_scratch_folder(spark, "pairs")
    partitions = partitions_in(raw_messages(spark, data_dir))
    start = partial(
        conversions.start_click_apply_pairs, path=path, partitions=partitions
    )
    replay(spark, data_dir, start, ordered=True)
    return read_output(spark, path, conversions.PAIR_SCHEMA, "parquet")


def stream_abandoned_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks that did not convert to an application within an hour."""
    path = create_scratch_folder(spark, "abandoned")
    partitions = partitions_in(raw_messages(spark, data_dir))
    start = partial(
        conversions.start_abandoned_clicks, path=path, partitions=partitions
    )
    replay(spark, data_dir, start, ordered=True, finish=conversions.end_input)
    return read_output(spark, path, conversions.ABANDONED_SCHEMA, "parquet")
