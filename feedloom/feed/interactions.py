"""Interactions: typed, validated feed records that are the input to all analytics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from feedloom.feed.envelopes import with_json_fields
from feedloom.feed.records import APPLY, CLICK, RECORD_FIELDS, FeedRules, feed_records
from feedloom.functions import times
from feedloom.functions.clocks import parse_event_time
from feedloom.functions.values import parse_device_token, parse_id
from feedloom.operators.columns import with_pushdown_barrier

INTERACTION_FIELDS = ("uuid", "user_id", "post_id", "click_or_apply", "event_time")
INTERACTION_SCHEMA = "uuid string, user_id bigint, post_id bigint, click_or_apply string, event_time bigint"


def is_click() -> Column:
    """Check whether a record is a click."""
    return col("click_or_apply") == CLICK


def is_apply() -> Column:
    """Check whether a record is an application."""
    return col("click_or_apply") == APPLY


def label_counts() -> list[Column]:
    """Return aggregate expressions for the ``clicks`` and ``applies`` counts."""
    return [count_if(is_click()).alias("clicks"), count_if(is_apply()).alias("applies")]


def typed(records: DataFrame) -> DataFrame:
    """Parse the string fields of feed records into typed columns, with null for invalid values.

    Ids become numeric and ``time`` becomes ``event_time`` in epoch seconds. Other columns are kept.
    """
    typed_records = records.withColumns(
        {
            "uuid": parse_device_token(col("uuid")),
            "user_id": parse_id(col("user_id")),
            "post_id": parse_id(col("post_id")),
            "event_time": parse_event_time("time"),
        }
    )
    return with_pushdown_barrier(typed_records.drop("time"), *INTERACTION_FIELDS)


def typed_feed(
    messages: DataFrame, rules: FeedRules = FeedRules(), keep: Sequence[str] = ()
) -> DataFrame:
    """Convert raw messages to typed feed records without deduplicating."""
    return typed(feed_records(messages, rules, keep))


def parse_archive(archive: DataFrame) -> DataFrame:
    """Add the typed fields to published feed messages.

    ``click_or_apply`` is null for messages that are not feed records.
    """
    label = col("click_or_apply")
    records = with_json_fields(archive, {name: name for name in RECORD_FIELDS}).drop(
        "is_object"
    )
    return typed(
        records.withColumn("click_or_apply", when(label.isin(CLICK, APPLY), label))
    )


def archived_interactions(archive: DataFrame) -> DataFrame:
    """Extract interactions with ``event_date`` from published feed messages, keeping duplicates."""
    return with_event_date(_extract_interactions(archive))


def distinct_interactions(archive: DataFrame) -> DataFrame:
    """Return deduplicated ``archived_interactions`` rows. This requires a shuffle."""
    return with_event_date(_extract_interactions(archive).distinct())


def _extract_interactions(archive: DataFrame) -> DataFrame:
    return drop_nulls(parse_archive(archive), "click_or_apply").select(
        *INTERACTION_FIELDS
    )


def with_event_date(interactions: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_time``."""
    return interactions.withColumn("event_date", times.to_date(col("event_time")))


def drop_nulls(interactions: DataFrame, *fields: str) -> DataFrame:
    """Drop rows where any of the given fields is null."""
    return interactions.where(" AND ".join(f"{field} IS NOT NULL" for field in fields))


def distinct_user_post_pairs(interactions: DataFrame) -> DataFrame:
    """Return the distinct non-null (user, post) pairs, regardless of label or event time."""
    return (
        drop_nulls(interactions, "user_id", "post_id")
        .select("user_id", "post_id")
        .distinct()
    )
