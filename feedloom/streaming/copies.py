"""Streaming jobs that land raw topics and write deduplicated or enriched copies of the feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from feedloom.feed.records import (
    RECORD_FIELDS,
    RECORD_SCHEMA,
    FeedRules,
    to_messages,
    feed_records,
)
from feedloom.functions.values import parse_id, digest
from feedloom.operators.joins import lookup_join
from feedloom.sources.tables import MESSAGE_SCHEMA, POSITION_COLUMNS
from feedloom.sources.topics import Topics
from feedloom.streaming.running import (
    Batch,
    Schedule,
    append_idempotently,
    start_file_sink,
    start_foreach_batch,
)

LANDED_SCHEMA = f"{MESSAGE_SCHEMA}, received_date date"

# A payload produces at most one record per label.
_RECORD_KEY = ["payload", "click_or_apply"]
_SALT_BUCKETS = 1024

_POST_FIELDS = ("employer_id", "city", "category", "hourly_wage")
ENRICHED_SCHEMA = (
    f"topic string, partition_id bigint, msg_offset bigint, {RECORD_SCHEMA}, employer_id bigint,"
    " city string, category string, hourly_wage decimal(8,2), post_state string"
)


def with_received_date(messages: DataFrame) -> DataFrame:
    """Add each message's arrival date as ``received_date``."""
    return messages.withColumn("received_date", col("received_at").cast("date"))


def start_landing(messages: DataFrame, schedule: Schedule, path: str) -> StreamingQuery:
    """Write raw messages partitioned by topic and date, for replay beyond broker retention."""
    return start_file_sink(
        with_received_date(messages), schedule, path, "topic", "received_date"
    )


def start_deduplicated_feed(
    messages: DataFrame,
    schedule: Schedule,
    topics: Topics,
    target: str,
    rules: FeedRules = FeedRules(),
) -> StreamingQuery:
    """Publish feed records deduplicated by payload, however far apart the duplicates arrive.

    State never expires, since a duplicate can arrive at any time. It holds only payload digests
    and record labels, with no user or device identifiers. The first deduplication pass is salted
    by offset to spread a heavily duplicated payload across many tasks.
    """
    hashed = messages.withColumn("payload", digest(col("value")))
    deduplicated = (
        feed_records(hashed, rules, ["payload", "msg_offset"])
        .select(
            "payload",
            *RECORD_FIELDS,
            pmod("msg_offset", lit(_SALT_BUCKETS)).alias("lane"),
        )
        .dropDuplicates([*_RECORD_KEY, "lane"])
        .dropDuplicates(_RECORD_KEY)
    )

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        topics.publish(batch_df, target, batch.name)
        # State is committed only if the whole batch is computed, and the publish may be skipped.
        batch_df.count()

    return start_foreach_batch(to_messages(deduplicated), schedule, publish_batch)


def with_post_details(records: DataFrame, posts: DataFrame) -> DataFrame:
    """Enrich each record with its post's employer, city, category, wage and state on arrival."""
    details = posts.selectExpr(
        "post_id AS post_number",
        *_POST_FIELDS,
        "published_at",
        "closed_at",
        "true AS known",
    )
    post_state = (
        when(col("post_number").isNull(), "no_post")
        .when(col("known").isNull(), "unknown")
        .when(col("received_at") < col("published_at"), "unpublished")
        .when(col("received_at") >= col("closed_at"), "closed")
        .otherwise("open")
    )
    keyed_records = records.withColumn("post_number", parse_id(col("post_id")))
    return lookup_join(keyed_records, details, ["post_number"], "left").select(
        *POSITION_COLUMNS, *RECORD_FIELDS, *_POST_FIELDS, post_state.alias("post_state")
    )


def start_enriched_feed(
    messages: DataFrame,
    schedule: Schedule,
    read_posts: Callable[[], DataFrame],
    path: str,
    rules: FeedRules = FeedRules(),
) -> StreamingQuery:
    """Enrich feed records with post details and append them to a Parquet directory.

    ``read_posts`` is called for each micro-batch to pick up new and closed posts without a restart.
    """

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_idempotently(with_post_details(batch_df, read_posts()), path, batch)

    records = feed_records(messages, rules, [*POSITION_COLUMNS, "received_at"])
    return start_foreach_batch(records, schedule, append_batch, cache=False)
