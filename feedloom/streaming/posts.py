"""Streaming post aggregates: hourly counts and trending rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit
from pyspark.sql.streaming import StreamingQuery

from feedloom.feed.interactions import drop_nulls, is_click, label_counts, typed_feed
from feedloom.feed.records import FeedRules
from feedloom.functions import times
from feedloom.functions.times import HOUR
from feedloom.functions.values import floor_to
from feedloom.operators.ranking import top_k
from feedloom.sources.scratch import materialize
from feedloom.sources.stored import KeyedTable
from feedloom.sources.tables import POSITION_COLUMNS
from feedloom.streaming.running import (
    Batch,
    Schedule,
    append_idempotently,
    start_foreach_batch,
)
from feedloom.streaming.timeliness import EventTimeTolerance


class PostCounts:
    """Persisted click and application counts per post and hourly event-time window."""

    _SCHEMA = "post_id bigint, window_start bigint, clicks bigint, applies bigint"
    _KEYS = ("window_start", "post_id")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, self._SCHEMA, self._KEYS)

    def read(self) -> DataFrame:
        """Return the current counts; ``window_start`` is the start of the hour in epoch seconds."""
        return self._table.read()

    def start(
        self,
        messages: DataFrame,
        schedule: Schedule,
        untimely_path: str,
        rules: FeedRules = FeedRules(),
        timeliness: EventTimeTolerance = EventTimeTolerance(),
    ) -> StreamingQuery:
        """Start a query that counts records within the event-time tolerance.

        Records outside the tolerance are appended to ``untimely_path``. The table is the only
        state, so both outputs share a single read of the topics and no watermark can drop a
        record. Each micro-batch reads and upserts only the counts it changes.
        """

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            append_idempotently(
                batch_df.where(~timeliness.holds()).hint("rebalance"),
                untimely_path,
                batch,
            )
            if self._table.note != batch.name:
                self._add(batch_df.where(timeliness.holds()), batch)

        passthrough_columns = (*POSITION_COLUMNS, "received_at")
        return start_foreach_batch(
            drop_nulls(typed_feed(messages, rules, passthrough_columns), "post_id"),
            schedule,
            process_batch,
        )

    def _add(self, records: DataFrame, batch: Batch) -> None:
        windowed_records = records.withColumn(
            "window_start", floor_to(col("event_time"), HOUR)
        )
        updated_counts = (
            self._table.read(keys_of=windowed_records)
            .unionByName(windowed_records.groupBy(*self._KEYS).agg(*label_counts()))
            .groupBy(*self._KEYS)
            .agg(F.sum("clicks").alias("clicks"), F.sum("applies").alias("applies"))
        )
        self._table.upsert(updated_counts, batch.name)


class TrendingPosts:
    """Top posts by number of distinct devices that clicked them, per sliding arrival-time window.

    State is persisted in three tables: sightings (clicks deduplicated by device, post and hour),
    distinct device counts per post and window, and rankings. Each micro-batch accesses only its
    own keys in each table. Counts never decrease, so the new top posts can be computed from the
    previous top posts and those whose counts increased in the batch.

    Args:
        hours: Window duration in hours. A new window starts every hour, on the hour.
        places: Number of top posts to keep per window.
    """

    _COUNT = ("hour", "post_id")

    def __init__(
        self, spark: SparkSession, path: str, hours: int = 6, places: int = 10
    ) -> None:
        def make_table(name: str, columns_ddl: str, *keys: str) -> KeyedTable:
            schema = f"hour bigint, post_id bigint, {columns_ddl}"
            return KeyedTable(spark, f"{path}/{name}", schema, keys)

        self._sightings = make_table("sightings", "uuid string", *self._COUNT, "uuid")
        self._counts = make_table("counts", "devices bigint", *self._COUNT)
        self._rankings = make_table(
            "rankings", "devices bigint, rank int", "hour", "rank"
        )
        self._reach = (hours - 1) * HOUR
        self._places = places

    def read(self) -> DataFrame:
        """Return the current rankings, including windows that are still open."""
        window_start = times.to_timestamp(col("hour")).alias("window_start")
        return self._rankings.read().select(window_start, "rank", "post_id", "devices")

    def start(
        self, messages: DataFrame, schedule: Schedule, rules: FeedRules = FeedRules()
    ) -> StreamingQuery:
        """Start a query that updates exact distinct device counts and rankings per micro-batch."""
        interactions = drop_nulls(
            typed_feed(messages, rules, ["received_at"]), "uuid", "post_id"
        )
        arrival_hour = floor_to(times.to_epoch(col("received_at")), HOUR).alias("hour")
        clicks = interactions.where(is_click()).select("post_id", "uuid", arrival_hour)
        return start_foreach_batch(clicks, schedule, self._update)

    def _update(self, clicks: DataFrame, batch: Batch) -> None:
        """Apply a micro-batch, writing derived tables before their sources so retries are safe."""
        min_hour, max_hour = clicks.agg(F.min("hour"), F.max("hour")).first()
        if min_hour is None or self._sightings.note == batch.name:
            return
        if self._counts.note != batch.name:
            in_affected_windows = col("hour").between(
                min_hour - self._reach, max_hour + self._reach
            )
            existing_clicks = self._sightings.read(
                keys_of=clicks.drop("hour"), where=in_affected_windows
            )
            increments = materialize(self._gains(clicks, existing_clicks))
            grouped_counts = (
                self._counts.read(keys_of=increments)
                .unionByName(increments)
                .groupBy(*self._COUNT)
            )
            updated_counts = materialize(
                grouped_counts.agg(F.sum("devices").alias("devices"))
            )
            self._rank(updated_counts)
            self._counts.upsert(updated_counts, batch.name)
        self._sightings.upsert(clicks.distinct(), batch.name)

    def _gains(self, clicks: DataFrame, existing_clicks: DataFrame) -> DataFrame:
        """Count the distinct devices not previously seen for each window and post."""
        return (
            clicks.withColumn("known", lit(False))
            .unionByName(existing_clicks.withColumn("known", lit(True)))
            .withColumn(
                "hour", expr(f"explode(sequence(hour - {self._reach}, hour, {HOUR}))")
            )
            .groupBy(*self._COUNT, "uuid")
            .agg(F.max("known").alias("known"))
            .where("NOT known")
            .groupBy(*self._COUNT)
            .agg(count("*").alias("devices"))
        )

    def _rank(self, updated_counts: DataFrame) -> None:
        combined_counts = (
            self._rankings.read(keys_of=updated_counts)
            .drop("rank")
            .unionByName(updated_counts)
        )
        candidates = combined_counts.groupBy(*self._COUNT).agg(
            F.max("devices").alias("devices")
        )
        self._rankings.upsert(
            top_k(candidates, ["hour"], [desc("devices"), "post_id"], self._places)
        )
