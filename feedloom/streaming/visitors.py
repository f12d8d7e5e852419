"""Streaming tables for device sessions and each user's most recent post interactions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    inline,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedloom.analytics.devices import SESSION_GAP
from feedloom.feed.interactions import drop_nulls, is_apply, is_click, typed_feed
from feedloom.feed.records import APPLY, CLICK, FeedRules
from feedloom.functions.values import floor_to
from feedloom.operators.ranking import top_k
from feedloom.sources.erased import ErasedUsers
from feedloom.sources.scratch import short_lived_tables
from feedloom.sources.stored import KeyedTable
from feedloom.streaming.running import Batch, Schedule, start_foreach_batch
from feedloom.streaming.timeliness import EventTimeTolerance


class DeviceSessions:
    """Sessions per device, including open sessions, stored in a keyed table.

    Spark's ``session_window`` would emit a session only after the watermark passes it, a day
    later. Instead, each batch is merged with its devices' stored sessions that end recently enough
    to be affected. No other sessions are rewritten.

    Args:
        gap_seconds: Inactivity gap that ends a session.
    """

    _SCHEMA = "uuid string, start_time bigint, end_time bigint, clicks bigint, post_clicks bigint"

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP
    ) -> None:
        self._table = KeyedTable(
            spark, path, self._SCHEMA, ["uuid", "start_time"], "clicks = 0"
        )
        self._gap = gap_seconds

    def read(self) -> DataFrame:
        """Return the current sessions."""
        return self._table.read()

    def start(
        self,
        messages: DataFrame,
        schedule: Schedule,
        rules: FeedRules = FeedRules(),
        timeliness: EventTimeTolerance = EventTimeTolerance(),
    ) -> StreamingQuery:
        """Start a query that sessionizes on-time clicks, extending and merging stored sessions."""
        records_df = drop_nulls(typed_feed(messages, rules, ["received_at"]), "uuid")
        clicks_df = records_df.where(is_click() & timeliness.holds())
        return start_foreach_batch(
            clicks_df.select("uuid", "event_time", "post_id"), schedule, self._merge
        )

    def _merge(self, clicks_df: DataFrame, batch: Batch) -> None:
        if self._table.note == batch.name:
            return
        (min_event_time,) = clicks_df.agg(F.min("event_time")).first()
        if min_event_time is None:
            return

        # Clicks in the same gap-sized time bucket always belong to one session. Pre-aggregating by
        # bucket reduces even the busiest device to a few dozen partial sessions per day.
        time_bucket = floor_to(col("event_time"), self._gap).alias("period")
        partial_sessions_df = clicks_df.groupBy("uuid", time_bucket).agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("clicks"),
            count("post_id").alias("post_clicks"),
        )
        stored_df = self._table.read(
            keys_of=clicks_df, where=col("end_time") > min_event_time - self._gap
        )
        stored_with_key_df = stored_df.withColumn("stored_start", col("start_time"))
        sessions_df = self._joined(
            stored_with_key_df.unionByName(
                partial_sessions_df.drop("period"), allowMissingColumns=True
            )
        )
        self._table.upsert(sessions_df, batch.name)

    def _joined(self, partial_sessions_df: DataFrame) -> DataFrame:
        """Return merged sessions plus a zero-click tombstone for each superseded stored session."""
        device_window = Window.partitionBy("uuid").orderBy("start_time")
        previous_max_end = F.max("end_time").over(
            device_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions_df.withColumn(
                "opens", col("start_time") - previous_max_end >= self._gap
            )
            .withColumn("visit", count_if("opens").over(device_window))
            .groupBy("uuid", "visit")
            .agg(
                F.min("start_time").alias("start_time"),
                F.max("end_time").alias("end_time"),
                F.sum("clicks").alias("clicks"),
                F.sum("post_clicks").alias("post_clicks"),
                collect_list("stored_start").alias("stored_starts"),
            )
            .withColumn(
                "key", expr("explode(array_union(array(start_time), stored_starts))")
            )
            .withColumn("clicks", expr("IF(key = start_time, clicks, 0)"))
            .withColumn("start_time", col("key"))
        )


class RecentPosts:
    """The posts each user interacted with most recently, stored as one bounded list per user.

    Args:
        max_posts: Maximum number of posts kept per user.
    """

    _SCHEMA = (
        "user_id bigint,"
        " posts array<struct<rank: int, post_id: bigint, last_time: bigint, applied: boolean>>"
    )

    def __init__(self, spark: SparkSession, path: str, max_posts: int = 20) -> None:
        self._table = KeyedTable(spark, path, self._SCHEMA, ["user_id"])
        self._erased = ErasedUsers(spark, path)
        self._length = max_posts

    def read(self) -> DataFrame:
        """Return the recent posts, with one row per user and rank."""
        entries_df = self._table.read().select("user_id", inline("posts"))
        last_action = when(col("applied"), APPLY).otherwise(CLICK)
        return entries_df.withColumn("last_action", last_action).drop("applied")

    def start(
        self,
        messages: DataFrame,
        schedule: Schedule,
        rules: FeedRules = FeedRules(),
        timeliness: EventTimeTolerance = EventTimeTolerance(),
    ) -> StreamingQuery:
        """Start a query that upserts lists only for the users present in each batch."""
        records_df = drop_nulls(
            typed_feed(messages, rules, ["received_at"]), "user_id", "post_id"
        )
        interactions_df = records_df.where(timeliness.is_not_early()).select(
            "user_id",
            "post_id",
            col("event_time").alias("last_time"),
            is_apply().alias("applied"),
        )
        return start_foreach_batch(interactions_df, schedule, self._merge)

    @short_lived_tables()
    def erase(self, requests_df: DataFrame) -> list[str]:
        """Permanently delete the list for each ``user_id``. See ``erasure.UserStores.erase``."""
        self._erased.add(requests_df)
        if not self._erased.among(self._table.stored_rows()).isEmpty():
            self._table.rewrite(self._erased.without(self._table.read()))
        return self._table.remove_superseded()

    def _merge(self, interactions_df: DataFrame, batch: Batch) -> None:
        """Merge a batch of interactions into the per-user lists.

        An evicted post can only re-enter a list with a newer timestamp, so the lists are the only
        state needed and the merge is idempotent.
        """
        last_time = col("last_time")
        latest_df = (
            self._table.read(keys_of=interactions_df)
            .select("user_id", inline("posts"))
            .drop("rank")
            .unionByName(interactions_df)
            .groupBy("user_id", "post_id")
            .agg(
                F.max(last_time).alias("last_time"),
                F.max(when(col("applied"), last_time))
                .eqNullSafe(F.max(last_time))
                .alias("applied"),
            )
        )
        ranked_df = top_k(
            latest_df, ["user_id"], [desc("last_time"), "post_id"], self._length
        )
        post_struct = struct("rank", "post_id", "last_time", "applied")
        user_posts_df = ranked_df.groupBy("user_id").agg(
            sort_array(collect_list(post_struct)).alias("posts")
        )
        self._table.upsert(self._erased.without(user_posts_df), batch.name)
