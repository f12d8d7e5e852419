"""Health reports on the raw messages, the offset commit log and the feed archive."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.feed import changes
from feedloom.feed.records import feed_records
from feedloom.monitoring import (
    change_log,
    consumers,
    delivery,
    device_clocks,
    feed_quality,
    logging_quality,
)
from feedloom.plans.inputs import raw_messages
from feedloom.sources.tables import POSITION_COLUMNS, read_table


def message_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages matching each route, both or neither, per topic and day."""
    return delivery.message_routes(raw_messages(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges."""
    return delivery.offset_gaps(raw_messages(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered payloads and the duplicate feed records they produce."""
    return delivery.redelivered_messages(raw_messages(spark, data_dir))


def hourly_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly message volume per topic, flagging drops and spikes."""
    return delivery.hourly_volume_alerts(raw_messages(spark, data_dir))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and the message key that causes it."""
    return delivery.partition_load(raw_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag per consumer group and partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return consumers.consumer_lag(raw_messages(spark, data_dir), commits)


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer group and count the messages it would reprocess."""
    commits = read_table(spark, data_dir, "offset_commits")
    return consumers.offset_rewinds(raw_messages(spark, data_dir), commits)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each event field is missing, per day, platform and app version."""
    return logging_quality.field_completeness(raw_messages(spark, data_dir))


def param_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameters and group fields the apps send, flagging new and discontinued ones."""
    return logging_quality.param_catalog(raw_messages(spark, data_dir))


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose typical clock skew exceeds two minutes."""
    return device_clocks.find_skewed_clocks(
        device_clocks.compute_clock_skews(raw_messages(spark, data_dir))
    )


def corrected_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate corrected timestamps for events from devices with clock skew."""
    return device_clocks.correct_event_times(
        device_clocks.compute_clock_skews(raw_messages(spark, data_dir))
    )


def false_applies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages published as applications even though their action is not an insert."""
    false_positives = changes.false_applies(raw_messages(spark, data_dir))
    return false_positives.selectExpr(
        *POSITION_COLUMNS, "action", "user_id", "post_id", "create_at AS time"
    )


def apply_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published and stored applications as matched, lost, repeated or unknown."""
    return feed_quality.apply_reconciliation(
        read_table(spark, data_dir, "feed_archive"),
        read_table(spark, data_dir, "applications"),
    )


def change_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CDC records with no matching insert and stale row images that arrived out of order."""
    typed_changes = changes.to_typed_changes(
        changes.parse_change_records(raw_messages(spark, data_dir))
    )
    return change_log.audit_change_log(
        typed_changes, read_table(spark, data_dir, "applications")
    )


def republished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges in the feed archive that contain only duplicates of earlier messages."""
    return feed_quality.republished_runs(read_table(spark, data_dir, "feed_archive"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival delay quantiles for clicks and applications."""
    return feed_quality.estimate_delay_quantiles(raw_messages(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent devices, users and posts in the feed, with approximate counts."""
    return feed_quality.find_heavy_hitters(feed_records(raw_messages(spark, data_dir)))
