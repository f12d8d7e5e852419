"""Device analytics: sessions, page transitions, anonymous clicks and crawler detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    min_by,
    struct,
    when,
)

from feedloom.feed.events import drop_missing
from feedloom.feed.interactions import drop_nulls, is_click
from feedloom.functions.times import HOUR, MINUTE
from feedloom.functions.values import floor_to
from feedloom.operators.joins import lookup_join, with_group_total
from feedloom.operators.sequences import (
    Sequences,
    lead_row,
    lag_row,
    running_max,
    running_min,
    running_sum,
)
from feedloom.sources.scratch import materialize

# Session inactivity timeout, in seconds.
SESSION_GAP = 30 * MINUTE


def device_sessions(interactions: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Group each device's clicks into numbered sessions that end after ``gap`` idle seconds."""
    new_session_flag = expr(f"IF(event_time - before.event_time < {gap}, 0, 1)")
    return (
        Sequences.of(_device_clicks(interactions), ["uuid"], ["event_time"])
        .add(before=lag_row("event_time"))
        .add(session_no=running_sum(new_session_flag))
        .rows.groupBy("uuid", "session_no")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("clicks"),
            count_distinct("post_id").alias("posts"),
            count_distinct("user_id").alias("users"),
        )
    )


def page_transitions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count page-to-page transitions; a null ``to_page`` marks an exit.

    A page view is an exit if the device has no next event or it is at least ``gap`` seconds later.
    """
    fields = ("uuid", "time", "page")
    page_views = (
        drop_missing(events.select(*fields), *fields)
        .withColumn("time", col("time").try_cast("bigint"))
        .distinct()
    )
    to_page = expr(f"IF(after.time - time < {gap}, after.page, NULL)")
    transitions = (
        Sequences.of(page_views, ["uuid"], ["time", "page"])
        .add(after=lead_row("time", "page"))
        .rows.groupBy(col("page").alias("from_page"), to_page.alias("to_page"))
        .agg(count("*").alias("moves"), count_distinct("uuid").alias("devices"))
    )
    return with_group_total(
        transitions, ["from_page"], "moves", "all_moves"
    ).selectExpr(
        "from_page", "to_page", "moves", "devices", "moves / all_moves AS share"
    )


def anonymous_click_owners(
    interactions: DataFrame, max_gap: int = SESSION_GAP
) -> DataFrame:
    """Attribute each anonymous click to the user of the nearest signed-in click on its device.

    The clicks must be at most ``max_gap`` seconds apart. Ties are broken by earliest click, then
    lowest user ID. A running max and min find the previous and next clicks without a self-join.
    """
    is_signed_in = col("user_id").isNotNull()
    time = col("event_time")
    neighbours = (
        Sequences.of(_device_clicks(interactions), ["uuid"], ["event_time", "user_id"])
        .add(
            before=running_max(
                when(is_signed_in, struct(time, expr("-user_id AS negated")))
            )
        )
        .backwards()
        .add(after=running_min(when(is_signed_in, struct(time, "user_id"))))
    )
    candidates = neighbours.rows.where(~is_signed_in).selectExpr(
        "uuid",
        "event_time",
        "post_id",
        """IF(
            after IS NULL OR event_time - before.event_time <= after.event_time - event_time,
            struct(-before.negated AS owner_id, before.event_time - event_time AS gap_seconds),
            struct(after.user_id AS owner_id, after.event_time - event_time AS gap_seconds)
        ) AS nearest""",
    )
    nearest_within_gap = when(F.abs("nearest.gap_seconds") <= max_gap, col("nearest"))
    attributed = candidates.withColumn("nearest", nearest_within_gap)
    return attributed.select("uuid", "event_time", "post_id", "nearest.*")


def crawler_devices(
    interactions: DataFrame, window_seconds: int = MINUTE, min_peak: int = 30
) -> DataFrame:
    """Find devices with at least ``min_peak`` clicks in a sliding window of ``window_seconds``."""
    clicks = materialize(_device_clicks(interactions))
    peaks = materialize(_peak_click_counts(clicks, window_seconds, min_peak))
    return (
        lookup_join(clicks, peaks, ["uuid"])
        .groupBy("uuid", "peak_clicks", "peak_start")
        .agg(
            count("*").alias("clicks"),
            count_distinct("post_id").alias("posts"),
            count_distinct("user_id").alias("users"),
        )
        .withColumn("click_share", col("clicks") / clicks.agg(count("*")).scalar())
    )


def _peak_click_counts(
    clicks: DataFrame, window_seconds: int, min_peak: int
) -> DataFrame:
    """Return each device's peak sliding-window click count, if it is at least ``min_peak``.

    A time bucket's first seconds are copied to the previous bucket to complete its last windows.
    """
    time = col("event_time")
    bucket_size = max(HOUR, window_seconds)
    buckets = array_distinct(
        array(
            floor_to(time, bucket_size),
            floor_to(time - window_seconds + 1, bucket_size),
        )
    )
    window = (
        Window.partitionBy("uuid", "period")
        .orderBy(time)
        .rangeBetween(0, window_seconds - 1)
    )
    return (
        clicks.groupBy("uuid", "event_time")
        .agg(count("*").alias("clicks"))
        .withColumn("period", explode(buckets))
        .withColumn("burst", F.sum("clicks").over(window))
        .where(
            (col("period") == floor_to(time, bucket_size)) & (col("burst") >= min_peak)
        )
        .groupBy("uuid")
        .agg(
            F.max("burst").alias("peak_clicks"),
            min_by(time, struct(-col("burst"), time)).alias("peak_start"),
        )
    )


def _device_clicks(interactions: DataFrame) -> DataFrame:
    clicks = drop_nulls(interactions.where(is_click()), "uuid", "event_time")
    return clicks.select("uuid", "event_time", "user_id", "post_id")
