"""Detect device clock skew and correct the affected event times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, when

from feedloom.feed.events import app_events, drop_missing
from feedloom.functions import times
from feedloom.operators.joins import lookup_join
from feedloom.operators.sequences import Sequences, running_sum
from feedloom.sources.scratch import materialize
from feedloom.sources.tables import POSITION_COLUMNS


def compute_clock_skews(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return each app event's position, ``uuid``, ``time`` and ``skew`` (time minus arrival time).

    A positive skew means the device clock is ahead. Events without a device or time are dropped.
    """
    event_time = col("time").try_cast("bigint")
    skew = event_time - times.to_epoch(col("received_at"))
    events = drop_missing(app_events(messages, zone), "uuid", "time")
    return events.select(
        *POSITION_COLUMNS, "uuid", event_time.alias("time"), skew.alias("skew")
    )


def find_skewed_clocks(
    skews: DataFrame, tolerance: int = 120, min_events: int = 5
) -> DataFrame:
    """Find devices whose exact median clock skew exceeds ``tolerance`` seconds in either direction.

    A device can only qualify if at least half of its events exceed the tolerance in the same
    direction, so only those candidates' skews are sorted.
    """
    skew, frequency = col("skew"), col("hits")
    histogram = materialize(skews.groupBy("uuid", "skew").agg(count("*").alias("hits")))
    ahead, behind = (
        F.sum(when(cond, frequency)) for cond in (skew > tolerance, skew < -tolerance)
    )
    candidates = (
        histogram.groupBy("uuid")
        .agg(F.sum(frequency).alias("events"), greatest(ahead, behind).alias("beyond"))
        .where(f"events >= {min_events} AND 2 * beyond >= events")
        .drop("beyond")
    )
    ordered = Sequences.of(
        materialize(lookup_join(histogram, candidates, ["uuid"])), ["uuid"], ["skew"]
    )
    lower_median = F.min(when(expr("2 * reached >= events"), skew))
    upper_median = F.min(when(expr("2 * reached > events"), skew))
    return (
        ordered.add(reached=running_sum(frequency))
        .rows.groupBy("uuid", "events")
        .agg(
            ((lower_median + upper_median) / 2).alias("median_skew"),
            F.min(skew).alias("min_skew"),
            F.max(skew).alias("max_skew"),
        )
        .where(F.abs("median_skew") > tolerance)
    )


def correct_event_times(skews: DataFrame) -> DataFrame:
    """Return the events from devices with skewed clocks, each with a ``corrected_time``.

    Events are shifted by their device's median skew, which preserves the intervals between them.
    The corrected time is capped at the event's arrival time.
    """
    skews = materialize(skews)
    clock_errors = find_skewed_clocks(skews).selectExpr(
        "uuid", "floor(median_skew) AS error"
    )
    return lookup_join(skews, clock_errors, ["uuid"]).selectExpr(
        *POSITION_COLUMNS,
        "uuid",
        "time",
        "time - greatest(error, skew) AS corrected_time",
    )
