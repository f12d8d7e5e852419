"""CLI commands for starting and stopping streaming jobs."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.feed.records import FeedRules
from feedloom.sources.offsets import Partition
from feedloom.sources.tables import read_table
from feedloom.sources.topics import FolderTopics
from feedloom.streaming import conversions, copies
from feedloom.streaming.applications import ApplicationCounts
from feedloom.streaming.landing import LandingStore
from feedloom.streaming.posts import PostCounts, TrendingPosts
from feedloom.streaming.running import Schedule
from feedloom.streaming.settings import FeedSettings, start_configured_feed
from feedloom.streaming.stopping import request_stop, run_until_stopped
from feedloom.streaming.timeliness import EventTimeTolerance
from feedloom.streaming.visitors import DeviceSessions, RecentPosts


def run_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the streaming feed configured by a properties file."""
    settings = _build_settings(spark, options)
    run_until_stopped(
        spark, settings.schedule, partial(start_configured_feed, spark, settings)
    )


def run_live_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Continuously update a table from the feed's source topics."""
    settings = _build_settings(spark, options)
    job = StreamingJob(
        spark,
        messages=settings.topics.subscribe(spark, settings.sources),
        schedule=replace(settings.schedule, checkpoint=f"{options.output}/checkpoint"),
        rules=settings.rules,
        output=f"{options.output}/output",
        tables=options.tables,
        timeliness=EventTimeTolerance(disorder=options.disorder),
        partitions=partial(settings.topics.partitions, spark, settings.sources),
    )
    run_until_stopped(spark, job.schedule, partial(JOBS[options.job], job))


def run_stop(spark: SparkSession, options: argparse.Namespace) -> None:
    """Signal a running feed or streaming job to stop after its current micro-batch."""
    request_stop(spark, options.checkpoint)


@dataclass(frozen=True)
class StreamingJob:
    """Source and sink configuration for streaming jobs. Each public method starts one job type."""

    spark: SparkSession
    messages: DataFrame
    schedule: Schedule
    rules: FeedRules
    output: str
    tables: str | None = None
    timeliness: EventTimeTolerance = EventTimeTolerance()
    partitions: Callable[[], set[Partition]] = set

    def landing(self) -> StreamingQuery:
        """Write raw messages, partitioned by topic and date."""
        return copies.start_landing(self.messages, self.schedule, self.output)

    def landing_store(self) -> StreamingQuery:
        """Write raw messages to a table whose size is managed by the tend command."""
        return LandingStore(self.spark, self.output).start(self.messages, self.schedule)

    def deduplicated_feed(self) -> StreamingQuery:
        """Write feed messages, deduplicating redelivered payloads."""
        return copies.start_deduplicated_feed(
            self.messages, self.schedule, FolderTopics(""), self.output, self.rules
        )

    def enriched_feed(self) -> StreamingQuery:
        """Write the feed enriched with post details; requires --tables."""
        load_posts = partial(self._table, "job_posts")
        return copies.start_enriched_feed(
            self.messages, self.schedule, load_posts, self.output, self.rules
        )

    def post_counts(self) -> StreamingQuery:
        """Count clicks and applications per post and hour."""
        counts = PostCounts(self.spark, self.output)
        return counts.start(
            self.messages, self.schedule, f"{self.output}-untimely", self.rules
        )

    def trending_posts(self) -> StreamingQuery:
        """Rank posts by distinct clicking devices over a six-hour window."""
        trending = TrendingPosts(self.spark, self.output)
        return trending.start(self.messages, self.schedule, self.rules)

    def device_sessions(self) -> StreamingQuery:
        """Track sessions per device."""
        sessions = DeviceSessions(self.spark, self.output)
        return sessions.start(self.messages, self.schedule, self.rules)

    def recent_posts(self) -> StreamingQuery:
        """Track the posts each user most recently interacted with."""
        return RecentPosts(self.spark, self.output).start(
            self.messages, self.schedule, self.rules
        )

    def application_counts(self) -> StreamingQuery:
        """Count applications per post and status; requires --tables."""
        counts = ApplicationCounts(self.spark, self.output)
        return counts.start(self.messages, self.schedule, self._table("applications"))

    def click_apply_pairs(self) -> StreamingQuery:
        """Join each application to its clicks from the preceding hour."""
        return self._with_watermark(conversions.start_click_apply_pairs)

    def abandoned_clicks(self) -> StreamingQuery:
        """Write clicks that are not followed by an application within an hour."""
        return self._with_watermark(conversions.start_abandoned_clicks)

    def _with_watermark(
        self, start_query: Callable[..., StreamingQuery]
    ) -> StreamingQuery:
        watermark_args = {
            "timeliness": self.timeliness,
            "partitions": self.partitions(),
        }
        return start_query(
            self.messages, self.schedule, self.output, self.rules, **watermark_args
        )

    def _table(self, name: str) -> DataFrame:
        if not self.tables:
            raise SystemExit(f"this job reads {name}: pass --tables")
        return read_table(self.spark, self.tables, name)


JOBS: dict[str, Callable[[StreamingJob], StreamingQuery]] = {
    "landing": StreamingJob.landing,
    "landing-store": StreamingJob.landing_store,
    "deduplicated-feed": StreamingJob.deduplicated_feed,
    "enriched-feed": StreamingJob.enriched_feed,
    "post-counts": StreamingJob.post_counts,
    "trending-posts": StreamingJob.trending_posts,
    "device-sessions": StreamingJob.device_sessions,
    "recent-posts": StreamingJob.recent_posts,
    "application-counts": StreamingJob.application_counts,
    "click-apply-pairs": StreamingJob.click_apply_pairs,
    "abandoned-clicks": StreamingJob.abandoned_clicks,
}


def _build_settings(spark: SparkSession, options: argparse.Namespace) -> FeedSettings:
    settings = FeedSettings.read(spark, options.properties)
    if options.drain:
        return replace(settings, schedule=replace(settings.schedule, interval=None))
    return settings
