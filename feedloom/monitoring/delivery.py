"""Topic delivery metrics: routes, offset gaps, duplicates, volume and partition skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    octet_length,
    percentile,
    pmod,
    sequence,
    struct,
    when,
)

from feedloom.feed import records, routes
from feedloom.functions import times
from feedloom.functions.values import digest, floor_to
from feedloom.operators.sequences import Sequences, lead_row
from feedloom.sources.scratch import materialize
from feedloom.sources.tables import PARTITION_COLUMNS, POSITION_COLUMNS


def message_routes(messages: DataFrame) -> DataFrame:
    """Count all messages and those that mention an insert, per topic, day and route."""
    value = col("value")
    return messages.groupBy(
        "topic",
        col("received_at").cast("date").alias("received_date"),
        routes.route(value).alias("route"),
    ).agg(
        F.count("*").alias("messages"),
        count_if(routes.mentions_insert(value)).alias("inserts"),
    )


def offset_gaps(messages: DataFrame, block_length: int = 65_536) -> DataFrame:
    """Find missing offset ranges, with the arrival times of the adjacent messages.

    To avoid sorting a whole partition, offsets are bucketed into blocks. Gaps within a block are
    found with a window, and gaps between blocks from each block's first and last message.
    """
    offsets = messages.select(
        *POSITION_COLUMNS,
        "received_at",
        floor_to(col("msg_offset"), block_length).alias("block"),
    )
    message = struct("msg_offset", "received_at")
    block_window = Window.partitionBy(*PARTITION_COLUMNS, "block").orderBy("msg_offset")
    next_message = lead(message).over(block_window)
    within_blocks = offsets.select(
        *PARTITION_COLUMNS, message.alias("low"), next_message.alias("high")
    )

    blocks = offsets.groupBy(*PARTITION_COLUMNS, "block").agg(
        F.min("msg_offset").alias("msg_offset"),
        min_by("received_at", "msg_offset").alias("received_at"),
        struct(
            F.max("msg_offset").alias("msg_offset"),
            max_by("received_at", "msg_offset").alias("received_at"),
        ).alias("low"),
    )
    ordered_blocks = Sequences.of(blocks, PARTITION_COLUMNS, ["block"])
    between_blocks = ordered_blocks.add(high=lead_row("msg_offset", "received_at"))
    return (
        within_blocks.unionByName(between_blocks.rows.select(*within_blocks.columns))
        .where("high.msg_offset - 1 > low.msg_offset")
        .selectExpr(
            *PARTITION_COLUMNS,
            "low.msg_offset + 1 AS first_missing",
            "high.msg_offset - 1 AS last_missing",
            "high.msg_offset - 1 - low.msg_offset AS missing",
            "low.received_at AS before_at",
            "high.received_at AS after_at",
        )
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Find duplicate payloads that produce feed records, identified by their first delivery.

    Payloads are compared by digest to avoid shuffling their contents.
    """
    classified = records.classify_messages(
        messages.withColumn("payload", digest(col("value")))
    )
    click_count = count_if(col("outcome") == records.CLICK)
    apply_count = count_if(col("outcome") == records.APPLY)
    return (
        classified.where(records.is_record())
        .groupBy("payload")
        .agg(
            F.min(struct("received_at", *POSITION_COLUMNS)).alias("first"),
            F.max("received_at").alias("last_received_at"),
            greatest(click_count, apply_count).alias("copies"),
            F.count("*").alias("records"),
        )
        .where("copies > 1")
        .selectExpr(
            *(f"first.{name}" for name in POSITION_COLUMNS),
            "copies",
            "first.received_at AS first_received_at",
            "last_received_at",
            "records - records DIV copies AS surplus_records",
        )
    )


def hourly_volume_alerts(
    messages: DataFrame,
    days: int = 7,
    min_days: int = 3,
    low: float = 0.25,
    high: float = 2.0,
) -> DataFrame:
    """Flag anomalies in each topic's hourly message count, including hours with no messages.

    The baseline is the median for the same hour over the preceding ``days``, and requires at least
    ``min_days`` of history. Counts below ``low`` or above ``high`` times the baseline are flagged.
    """
    hour = floor_to(times.to_epoch(col("received_at")), times.HOUR).alias("hour")
    counts = materialize(
        messages.groupBy("topic", hour).agg(F.count("*").alias("messages"))
    )
    all_hours = counts.agg(
        sequence(F.min("hour"), F.max("hour"), lit(times.HOUR))
    ).scalar()
    zero_counts = (
        counts.select("topic")
        .distinct()
        .withColumn("span", all_hours)
        .select("topic", explode("span").alias("hour"), lit(0).alias("messages"))
    )
    hourly_counts = (
        counts.unionByName(zero_counts)
        .groupBy("topic", "hour")
        .agg(F.sum("messages").alias("messages"))
    )

    same_hour_window = Window.partitionBy("topic", pmod("hour", lit(times.DAY)))
    lookback_window = same_hour_window.orderBy("hour").rowsBetween(-days, -1)
    has_history = F.count("*").over(lookback_window) >= min_days
    with_baseline = hourly_counts.select(
        "topic",
        times.to_timestamp(col("hour")).alias("hour_start"),
        "messages",
        when(has_history, percentile("messages", 0.5).over(lookback_window)).alias(
            "baseline"
        ),
    )
    count = col("messages")
    baseline = col("baseline")
    alert = when(count < low * baseline, "low").when(count > high * baseline, "high")
    return with_baseline.withColumn("alert", alert.otherwise("none"))


def partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's message count, bytes, share of the topic and most frequent key."""
    key_stats = messages.groupBy(*PARTITION_COLUMNS, "msg_key").agg(
        F.count("*").alias("messages"),
        F.sum(octet_length("value")).alias("payload_bytes"),
    )
    sort_key = when(
        col("msg_key").isNotNull(),
        struct((-col("messages")).alias("negated"), "msg_key"),
    )
    partition_stats = key_stats.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("messages").alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.count("msg_key").alias("distinct_keys"),
        F.min(sort_key).alias("top"),
    )
    return partition_stats.selectExpr(
        *PARTITION_COLUMNS,
        "messages",
        "coalesce(payload_bytes, 0) AS payload_bytes",
        "messages / sum(messages) OVER (PARTITION BY topic) AS topic_share",
        "distinct_keys",
        "top.msg_key AS top_key",
        "coalesce(-top.negated, 0) AS top_key_messages",
    )
