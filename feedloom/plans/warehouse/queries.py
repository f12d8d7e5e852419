"""Initial loads and incremental updates of warehouse tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.functions.times import timestamp_literal
from feedloom.jobs.applications import ApplicationTable, status_history
from feedloom.jobs.erasure import UserStores
from feedloom.jobs.event_table import EventTable
from feedloom.jobs.history import InteractionHistory
from feedloom.jobs.post_stats import DailyPostStats
from feedloom.plans.inputs import raw_messages
from feedloom.plans.replaying import replay
from feedloom.sources.folders import write_table
from feedloom.sources.offsets import get_committed_offsets
from feedloom.sources.scratch import create_scratch_folder
from feedloom.sources.tables import read_table
from feedloom.streaming.landing import LandingStore
from feedloom.streaming.visitors import RecentPosts


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed archive into a typed, deduplicated interaction table."""
    return _build_interaction_history(spark, data_dir).read()


def interaction_history_merge(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Merge raw messages into the archived interactions in two increments, split at ``cutoff``."""
    history = _build_interaction_history(spark, data_dir)
    for increment in _split_at_cutoff(
        raw_messages(spark, data_dir), "received_at", cutoff
    ):
        history.merge(increment)
    return history.read()


def post_daily_stats(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 2, 26)
) -> DataFrame:
    """Build daily post metrics from the archive before ``cutoff``, then update with the rest."""
    stats = DailyPostStats(spark, create_scratch_folder(spark, "post-stats"))
    for increment in _split_at_cutoff(
        read_table(spark, data_dir, "feed_archive"), "published_at", cutoff
    ):
        stats.update(increment)
    return stats.read()


def decoded_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store app events, repair their URL-encoded timestamps and return the table."""
    table = EventTable(spark, create_scratch_folder(spark, "events"))
    table.store(raw_messages(spark, data_dir))
    table.repair_encoded_times()
    return table.read()


def applications_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applications snapshot after merging all CDC inserts, updates and deletes."""
    return _build_application_table(spark, data_dir).read()


def application_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each application's status history with validity intervals (SCD Type 2)."""
    history = status_history(
        read_table(spark, data_dir, "applications"), raw_messages(spark, data_dir)
    )
    return write_table(
        history, f"{create_scratch_folder(spark, 'applications')}/status_history"
    )


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains in history, applications and recent posts after all erasure requests."""
    history = _build_interaction_history(spark, data_dir)
    history.merge(raw_messages(spark, data_dir))
    recent_posts = RecentPosts(spark, create_scratch_folder(spark, "recent-posts"))
    replay(spark, data_dir, recent_posts.start)
    stores = UserStores(
        history, _build_application_table(spark, data_dir), recent_posts
    )
    stores.erase(read_table(spark, data_dir, "erasure_requests"))
    return stores.read()


def landing_compaction(
    spark: SparkSession,
    data_dir: str,
    retention_cutoff: date = date(2024, 3, 16),
    group: str = "feed_main",
) -> DataFrame:
    """Expire old landing partitions consumed by ``group``, compact the rest and report per day."""
    store = LandingStore(spark, create_scratch_folder(spark, "landing"))
    replay(spark, data_dir, store.start)
    commits = read_table(spark, data_dir, "offset_commits")
    return store.tend(retention_cutoff, get_committed_offsets(commits, group))


def _build_application_table(spark: SparkSession, data_dir: str) -> ApplicationTable:
    table = ApplicationTable(spark, create_scratch_folder(spark, "applications"))
    table.load(read_table(spark, data_dir, "applications"))
    table.merge(raw_messages(spark, data_dir))
    return table


def _build_interaction_history(
    spark: SparkSession, data_dir: str
) -> InteractionHistory:
    history = InteractionHistory(spark, create_scratch_folder(spark, "history"))
    history.load(read_table(spark, data_dir, "feed_archive"))
    return history


def _split_at_cutoff(
    df: DataFrame, time_col: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col(time_col) < timestamp_literal(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)
