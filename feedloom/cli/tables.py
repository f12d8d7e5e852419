"""CLI commands for updating and inspecting stored tables."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedloom.analytics.audiences import PostReach
from feedloom.cli.rules import rules_from_options
from feedloom.feed.interactions import archived_interactions
from feedloom.feed.records import FeedRules
from feedloom.jobs.applications import ApplicationTable
from feedloom.jobs.event_files import Backfill
from feedloom.jobs.event_table import EventTable
from feedloom.jobs.gate import QualityGate
from feedloom.jobs.history import InteractionHistory
from feedloom.jobs.post_stats import DailyPostStats
from feedloom.sources.folders import write_table
from feedloom.sources.offsets import get_committed_offsets
from feedloom.sources.stored import find_unused_paths
from feedloom.sources.tables import read_table
from feedloom.streaming.applications import ApplicationCounts
from feedloom.streaming.landing import LandingStore
from feedloom.streaming.posts import PostCounts, TrendingPosts
from feedloom.streaming.visitors import DeviceSessions, RecentPosts


def run_update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a stored table or merge new input into it. This command is idempotent."""
    UPDATES[options.job](
        Update(spark, options.table, options.tables, rules_from_options(options))
    )


def run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the current contents of a stored table as plain Parquet for other tools to read."""
    table_cls, read = EXPORTS[options.kind]
    write_table(read(table_cls(spark, options.table)), options.output)


def run_erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete the users in erasure_requests from a stored table and prevent their reingestion."""
    table = ERASABLE_TABLES[options.kind](spark, options.table)
    if unused_paths := table.erase(
        read_table(spark, options.tables, "erasure_requests")
    ):
        raise SystemExit(
            "\n".join(
                ["to finish the erasure, remove these unused folders:", *unused_paths]
            )
        )


def run_tend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a landing store, expire old days a consumer group has read, and list unused paths."""
    offsets = get_committed_offsets(
        read_table(spark, options.tables, "offset_commits"), options.group
    )
    LandingStore(spark, options.table).tend(options.first_recent, offsets)
    run_unused(spark, options)


def run_unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the directories that a stored table no longer uses, without deleting them."""
    for path in find_unused_paths(spark, options.table):
        print(path)


@dataclass(frozen=True)
class Update:
    """Update a stored table from an input directory, with one method per update job."""

    spark: SparkSession
    table: str
    input_tables: str
    rules: FeedRules

    def load_history(self) -> None:
        """Initialize the interaction history from feed_archive."""
        InteractionHistory(self.spark, self.table).load(self._input("feed_archive"))

    def merge_history(self) -> None:
        """Merge raw_messages into the interaction history."""
        InteractionHistory(self.spark, self.table).merge(
            self._input("raw_messages"), self.rules
        )

    def load_applications(self) -> None:
        """Initialize the applications replica from the applications snapshot."""
        ApplicationTable(self.spark, self.table).load(self._input("applications"))

    def merge_applications(self) -> None:
        """Apply the change records in raw_messages to the applications replica."""
        ApplicationTable(self.spark, self.table).merge(self._input("raw_messages"))

    def store_events(self) -> None:
        """Store app events from complete days of raw_messages and repair URL-encoded times."""
        event_table = EventTable(self.spark, self.table, self.rules.zone)
        event_table.store(self._input("raw_messages"))
        event_table.repair_encoded_times()

    def quality_gate(self) -> None:
        """Publish the hours of raw_messages that pass quality checks and quarantine the rest."""
        QualityGate(self.spark, self.table).run(self._input("raw_messages"), self.rules)

    def backfill(self) -> None:
        """Publish click messages from the event_lines files that have not been loaded yet."""
        Backfill(self.spark, self.table).load(self._input("event_lines"))

    def post_stats(self) -> None:
        """Update the daily per-post statistics from feed_archive."""
        DailyPostStats(self.spark, self.table).update(self._input("feed_archive"))

    def post_reach(self) -> None:
        """Update each post's daily distinct-device sketches from feed_archive."""
        PostReach(self.spark, self.table).add(
            archived_interactions(self._input("feed_archive"))
        )

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.input_tables, name)


UPDATES: dict[str, Callable[[Update], None]] = {
    "load-history": Update.load_history,
    "merge-history": Update.merge_history,
    "load-applications": Update.load_applications,
    "merge-applications": Update.merge_applications,
    "store-events": Update.store_events,
    "quality-gate": Update.quality_gate,
    "backfill": Update.backfill,
    "post-stats": Update.post_stats,
    "post-reach": Update.post_reach,
}

ERASABLE_TABLES = {
    "history": InteractionHistory,
    "applications": ApplicationTable,
    "recent-posts": RecentPosts,
}

# Maps each export kind to its table class and read method.
EXPORTS: dict[str, tuple[type, Callable[..., DataFrame]]] = {
    "history": (InteractionHistory, InteractionHistory.read),
    "applications": (ApplicationTable, ApplicationTable.read),
    "landing-store": (LandingStore, LandingStore.read),
    "events": (EventTable, EventTable.read),
    "gate-published": (QualityGate, QualityGate.published),
    "gate-held": (QualityGate, QualityGate.held),
    "post-stats": (DailyPostStats, DailyPostStats.read),
    "post-reach": (PostReach, PostReach.weekly),
    "post-counts": (PostCounts, PostCounts.read),
    "trending-posts": (TrendingPosts, TrendingPosts.read),
    "device-sessions": (DeviceSessions, DeviceSessions.read),
    "recent-posts": (RecentPosts, RecentPosts.read),
    "application-counts": (ApplicationCounts, ApplicationCounts.read),
}
