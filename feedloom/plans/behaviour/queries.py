"""Reports on users, devices and markets.

When ``history`` is given, a query reads the export at that path instead of the feed archive.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedloom.analytics import (
    audiences,
    conversion,
    devices,
    markets,
    releases,
    responses,
    searches,
    users,
)
from feedloom.feed.changes import parse_change_records, to_typed_changes
from feedloom.feed.events import app_events
from feedloom.feed.interactions import typed_feed
from feedloom.functions.times import epoch_second
from feedloom.plans.inputs import interactions, job_posts, raw_messages
from feedloom.sources.folders import write_table
from feedloom.sources.scratch import create_scratch_folder


def user_profiles(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return each user's activity metrics and top job category."""
    return users.user_profiles(
        interactions(spark, data_dir, history), job_posts(spark, data_dir)
    )


def active_users(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Count daily, weekly and 28-day active users, new users and applicants per day."""
    return users.active_users(
        interactions(spark, data_dir, history, repeats_matter=False)
    )


def retention_cohorts(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Compute retention by week for each weekly cohort of new users."""
    return users.retention_cohorts(
        interactions(spark, data_dir, history, repeats_matter=False)
    )


def user_post_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 3, 4),
    history: str | None = None,
) -> DataFrame:
    """Write and return recency-weighted interest scores per user and post."""
    scores = users.user_post_scores(
        interactions(spark, data_dir, history), epoch_second(as_of)
    )
    return write_table(
        scores, f"{create_scratch_folder(spark, 'scores')}/user_post_scores"
    )


def device_sessions(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Sessionize each device's activity using a 30-minute inactivity gap."""
    return devices.device_sessions(interactions(spark, data_dir, history))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize page-to-page transitions and exits across devices."""
    return devices.page_transitions(app_events(raw_messages(spark, data_dir)))


def anonymous_click_owners(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Attribute each anonymous click to its most likely user."""
    return devices.anonymous_click_owners(interactions(spark, data_dir, history))


def crawler_devices(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Detect devices whose click rate is too high for a human user."""
    return devices.crawler_devices(interactions(spark, data_dir, history))


def apply_attribution(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Attribute each application to the click, and hence the device, that led to it."""
    return conversion.apply_attribution(interactions(spark, data_dir, history))


def listing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impression, click and application funnel for each listing page."""
    records = typed_feed(raw_messages(spark, data_dir), keep=["page", "atype"])
    return conversion.listing_funnel(records)


def market_rollup(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Count clicks, applications and audience by city and category, with subtotals and a total."""
    return markets.market_rollup(
        interactions(spark, data_dir, history), job_posts(spark, data_dir)
    )


def top_posts_by_city(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Return the ten most popular posts per city and week."""
    interactions_df = interactions(spark, data_dir, history, repeats_matter=False)
    return markets.top_posts_by_city(interactions_df, job_posts(spark, data_dir))


def approx_post_reach(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Estimate weekly and overall distinct devices per post from stored daily sketches."""
    reach = audiences.PostReach(spark, create_scratch_folder(spark, "reach"))
    reach.add(interactions(spark, data_dir, history, repeats_matter=False))
    return reach.weekly()


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, history: str | None = None
) -> DataFrame:
    """Estimate the number of users shared by each pair of job categories."""
    interactions_df = interactions(spark, data_dir, history, repeats_matter=False)
    return audiences.audience_overlap(interactions_df, job_posts(spark, data_dir))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search terms and how often their results are clicked."""
    return searches.search_terms(raw_messages(spark, data_dir))


def release_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of devices on each app version."""
    return releases.release_adoption(raw_messages(spark, data_dir))


def trial_results(
    spark: SparkSession,
    data_dir: str,
    control_names: Sequence[str] = releases.CONTROL_NAMES,
) -> DataFrame:
    """Compare device click activity in each A/B test variant against the control."""
    return releases.trial_results(raw_messages(spark, data_dir), control_names)


def response_curves(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 3, 18)
) -> DataFrame:
    """Compute the share of applications still unanswered after each hour, by job category."""
    changes = to_typed_changes(parse_change_records(raw_messages(spark, data_dir)))
    return responses.response_curves(
        changes, job_posts(spark, data_dir), epoch_second(as_of)
    )
