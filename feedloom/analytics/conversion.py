"""Last-click attribution and the impression-to-application conversion funnel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, try_divide, when

from feedloom.feed.interactions import drop_nulls, is_apply, is_click
from feedloom.functions.times import DAY, WEEK
from feedloom.operators.joins import lookup_join, with_follow_up_flag
from feedloom.operators.sequences import Sequences, running_max, running_sum
from feedloom.sources.scratch import materialize

_USER_POST_KEY = ("user_id", "post_id")
_PAGE_USER_POST_KEY = ("page", *_USER_POST_KEY)


def apply_attribution(interactions: DataFrame, lookback: int = WEEK) -> DataFrame:
    """Attribute applications to the user's last click on the post within ``lookback`` seconds.

    To avoid a range join, each application emits two probe rows: one at its event time and one just
    before its lookback window. Their running click counts differ by the clicks in the window.
    """
    activity_per_second = (
        drop_nulls(interactions, *_USER_POST_KEY, "event_time")
        .groupBy(*_USER_POST_KEY, "event_time")
        .agg(
            count_if(is_click()).alias("clicks"),
            F.min(when(is_click(), col("uuid"))).alias("uuid"),
            F.max(is_apply()).alias("applied"),
        )
    )
    is_lookback_probe = col("is_early")
    with_probes = activity_per_second.selectExpr(
        "*", "explode(IF(applied, array(false, true), array(false))) AS is_early"
    ).withColumns(
        {
            "at": col("event_time")
            - when(is_lookback_probe, lookback + 1).otherwise(0),
            "clicks": when(is_lookback_probe, 0).otherwise(col("clicks")),
        }
    )
    click = when(col("clicks") > 0, struct("event_time", "uuid"))
    attributed = (
        Sequences.of(with_probes, _USER_POST_KEY, ["at", "is_early"])
        .add(seen=running_sum("clicks"), latest=running_max(click))
        .rows.where("applied")
        .groupBy(*_USER_POST_KEY, col("event_time").alias("apply_time"))
        .agg(
            expr("sum(IF(is_early, -seen, seen)) AS clicks_before"),
            F.max("latest").alias("latest"),
        )
    )
    return attributed.withColumn(
        "latest", expr("IF(clicks_before > 0, latest, NULL)")
    ).selectExpr(
        *_USER_POST_KEY,
        "apply_time",
        "clicks_before",
        "latest.event_time AS click_time",
        "latest.uuid",
        "apply_time - latest.event_time AS seconds_to_apply",
    )


def listing_funnel(records: DataFrame, max_delay: int = DAY) -> DataFrame:
    """Count user-post pairs at each funnel step (impression, click, application) per page.

    ``records`` are typed feed records with the event's ``page`` and ``atype``. An application
    counts if it occurs within ``max_delay`` seconds of the first click after the first impression.
    """
    is_impression = col("atype") == "show"
    is_click_event = col("atype") == "click"
    steps = materialize(
        drop_nulls(records, *_USER_POST_KEY, "event_time")
        .where(is_apply() | is_impression | is_click_event)
        .select(*_PAGE_USER_POST_KEY, "click_or_apply", "atype", "event_time")
        .distinct()
    )
    first_impressions = (
        steps.where(is_impression)
        .groupBy(*_PAGE_USER_POST_KEY)
        .agg(F.min("event_time").alias("shown_at"))
    )
    first_clicks = (
        lookup_join(steps.where(is_click_event), first_impressions, _PAGE_USER_POST_KEY)
        .where("event_time >= shown_at")
        .groupBy(*_PAGE_USER_POST_KEY)
        .agg(F.min("event_time").alias("event_time"))
    )
    outcomes = with_follow_up_flag(
        first_clicks, steps.where(is_apply()), _USER_POST_KEY, max_delay, "has_applied"
    )
    return (
        first_impressions.unionByName(outcomes, allowMissingColumns=True)
        .groupBy("page")
        .agg(
            count("shown_at").alias("shown"),
            count("has_applied").alias("clicked"),
            count_if("has_applied").alias("applied"),
        )
        .withColumn("click_rate", col("clicked") / col("shown"))
        .withColumn("apply_rate", try_divide("applied", "clicked"))
    )
