"""Streaming detection of click-to-application conversions and abandoned clicks.

Uses a sliding window aggregation instead of a stream-stream join. Each window spans two periods of
``within`` seconds and collects, per user and post, the clicks in the first period and the
applications in both. Records are pre-aggregated by second before the shuffle, so neither highly
active users nor duplicate messages cause task skew.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    current_timestamp,
    explode,
    expr,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedloom.feed.interactions import drop_nulls, is_apply, is_click, typed_feed
from feedloom.feed.records import FeedRules
from feedloom.functions.times import HOUR
from feedloom.sources.offsets import Partition
from feedloom.streaming.clock import ArrivalClock
from feedloom.streaming.running import Batch, Schedule, append_idempotently
from feedloom.streaming.timeliness import EventTimeTolerance

PAIR_SCHEMA = "user_id bigint, post_id bigint, click_time bigint, apply_time bigint, seconds_to_apply bigint"
ABANDONED_SCHEMA = "user_id bigint, post_id bigint, click_time bigint"


def start_click_apply_pairs(
    messages: DataFrame,
    schedule: Schedule,
    path: str,
    rules: FeedRules = FeedRules(),
    within: int = HOUR,
    timeliness: EventTimeTolerance = EventTimeTolerance(),
    partitions: Collection[Partition] = (),
) -> StreamingQuery:
    """Append each pair of a click and an application up to ``within`` seconds later, exactly once.

    A pair is emitted as soon as both events have arrived, in either order. Records stay in state
    until the slowest of the ``partitions`` can no longer deliver a match.
    """
    clock = ArrivalClock(messages.sparkSession, schedule, timeliness, partitions)
    records = _get_on_time_records(clock.watching(messages), rules, timeliness)
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    records = records.withColumn("batch", current_timestamp())
    event = struct("event_time", "batch")
    windows = _group_by_window(clock.watermarked(records), within).agg(
        F.max("batch").alias("latest"),
        collect_set(when(is_click(), event)).alias("clicks"),
        collect_set(when(is_apply(), event)).alias("applies"),
    )

    def new_times_sql(col: str) -> str:
        return f"array_except({col}.event_time, filter({col}, x -> x.batch < latest).event_time)"

    candidates = "IF(array_contains(new_clicks, click_time), all_applies, new_applies)"
    pairs = (
        windows.where("size(applies) > 0")
        .selectExpr(
            "*",
            f"{new_times_sql('clicks')} AS new_clicks",
            f"{new_times_sql('applies')} AS new_applies",
        )
        .withColumn("all_applies", array_distinct("applies.event_time"))
        .withColumn("click_time", explode(array_distinct("clicks.event_time")))
        .selectExpr(
            "user_id", "post_id", "click_time", f"explode({candidates}) AS apply_time"
        )
        .withColumn("seconds_to_apply", expr("apply_time - click_time"))
        .where(F.col("seconds_to_apply").between(0, within))
    )
    return _start_query(clock, pairs, "update", path)


def start_abandoned_clicks(
    messages: DataFrame,
    schedule: Schedule,
    path: str,
    rules: FeedRules = FeedRules(),
    within: int = HOUR,
    timeliness: EventTimeTolerance = EventTimeTolerance(),
    partitions: Collection[Partition] = (),
) -> StreamingQuery:
    """Append each real click with no application in the next ``within`` seconds, exactly once.

    A click stays in state until the slowest of the ``partitions`` can no longer deliver an on-time
    application for it, or until ``end_input`` is called. The last application in a window's first
    period and the first in its second are enough to classify all of the window's clicks.
    """
    clock = ArrivalClock(messages.sparkSession, schedule, timeliness, partitions)
    records = _get_on_time_records(clock.watching(messages), rules, timeliness)
    clicks_and_applies = records.where(is_apply() | (F.col("atype") == "click"))
    event_time = F.col("event_time")
    is_first_period = _in_first_period(within)
    windows = _group_by_window(clock.watermarked(clicks_and_applies), within).agg(
        collect_set(when(is_click(), event_time)).alias("click_times"),
        F.max(when(is_apply() & is_first_period, event_time)).alias("last_apply"),
        F.min(when(is_apply() & ~is_first_period, event_time)).alias("next_apply"),
    )
    abandoned = (
        windows.withColumn("click_time", explode("click_times"))
        .where(
            f"(last_apply >= click_time OR next_apply <= click_time + {within}) IS NOT TRUE"
        )
        .select("user_id", "post_id", "click_time")
    )
    return _start_query(clock, abandoned, "append", path)


def end_input(spark: SparkSession, query: StreamingQuery, schedule: Schedule) -> None:
    """Signal end of input to a running ``start_abandoned_clicks`` query and wait for it to flush.

    This finalizes all pending clicks. The checkpoint cannot be reused afterwards.
    """
    ArrivalClock(spark, schedule).run_out(query)


def _get_on_time_records(
    messages: DataFrame, rules: FeedRules, timeliness: EventTimeTolerance
) -> DataFrame:
    feed = drop_nulls(
        typed_feed(messages, rules, ["received_at", "atype"]), "user_id", "post_id"
    )
    return feed.where(timeliness.holds())


def _in_first_period(within: int) -> Column:
    return F.col("event_time") < unix_seconds("window.start") + within


def _group_by_window(records: DataFrame, within: int) -> GroupedData:
    window = F.window("moment", f"{2 * within} seconds", f"{within} seconds").alias(
        "window"
    )
    windowed = records.select(window, *records.drop("moment").columns)
    return windowed.where(_in_first_period(within) | is_apply()).groupBy(
        "window", "user_id", "post_id"
    )


def _start_query(
    clock: ArrivalClock, results: DataFrame, output_mode: str, path: str
) -> StreamingQuery:
    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_idempotently(batch_df, path, batch)

    return clock.start(results, output_mode, append_batch)
