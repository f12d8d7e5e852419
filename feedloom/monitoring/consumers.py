"""Consumer group lag and offset rewind reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
)

from feedloom.functions.values import floor_to
from feedloom.operators.joins import lookup_join
from feedloom.operators.sequences import Sequences, lag_row, running_min, running_sum
from feedloom.sources.offsets import GROUP_PARTITION_COLUMNS, get_latest_commits
from feedloom.sources.scratch import materialize
from feedloom.sources.tables import PARTITION_COLUMNS, POSITION_COLUMNS

_BLOCK_LENGTH = 4096


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the pending message count and offset state for each consumer group and partition.

    ``state`` is ``no_offset``, ``expired`` (the committed offset precedes the oldest retained
    message), ``behind`` or ``caught_up``. Offsets have gaps, so lag is computed by counting
    messages rather than subtracting offsets.
    """
    latest_commits = materialize(get_latest_commits(commits))
    # Attach all group IDs to each partition, as the report needs a row for every combination.
    group_ids = latest_commits.agg(collect_set("group_id")).scalar()
    partitions = (
        messages.groupBy(*PARTITION_COLUMNS)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("end_offset"),
            count("*").alias("all_messages"),
            F.min("received_at").alias("oldest_at"),
        )
        .withColumn("groups", group_ids)
        .withColumn("group_id", explode("groups"))
    )
    backlog = _backlog_at(
        messages,
        latest_commits.select(*PARTITION_COLUMNS, col("next_offset").alias("mark")),
    )
    backlog = backlog.withColumnRenamed("mark", "next_offset")
    return (
        partitions.join(latest_commits, list(GROUP_PARTITION_COLUMNS), "left")
        .join(backlog, [*PARTITION_COLUMNS, "next_offset"], "left")
        .selectExpr(
            *GROUP_PARTITION_COLUMNS,
            "next_offset",
            "end_offset",
            "IF(next_offset IS NULL, all_messages, backlog) AS pending",
            "IF(next_offset IS NULL, oldest_at, backlog_since) AS oldest_pending_at",
            """CASE
                WHEN next_offset IS NULL THEN 'no_offset'
                WHEN next_offset < first_offset THEN 'expired'
                WHEN backlog > 0 THEN 'behind'
                ELSE 'caught_up'
            END AS state""",
        )
    )


def offset_rewinds(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return commits that rewound a group's offset, with the message count of the rewound range."""
    rewinds = materialize(
        Sequences.of(
            commits.distinct(), GROUP_PARTITION_COLUMNS, ["committed_at", "next_offset"]
        )
        .add(before=lag_row("next_offset"))
        .rows.where("next_offset < before.next_offset")
        .selectExpr(
            *GROUP_PARTITION_COLUMNS,
            "committed_at",
            "before.next_offset AS from_offset",
            "next_offset AS to_offset",
        )
    )
    bounds = rewinds.selectExpr(
        "*", "stack(2, to_offset, 1, from_offset, -1) AS (mark, sign)"
    )
    return (
        lookup_join(
            bounds,
            materialize(_backlog_at(messages, bounds)),
            [*PARTITION_COLUMNS, "mark"],
        )
        .groupBy(*rewinds.columns)
        .agg(F.sum(col("sign") * col("backlog")).alias("replayed"))
    )


def _backlog_at(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the count and earliest arrival time of messages at or above each ``mark`` offset.

    Each partition is split into ranges at every requested offset and every multiple of the block
    length. Messages are pre-aggregated per range before the shuffle, and the counts are accumulated
    backwards from the partition's end. This avoids joining each message to every lower offset.
    """
    offsets = offsets.select(*PARTITION_COLUMNS, "mark").distinct()
    blocks = offsets.groupBy(
        *PARTITION_COLUMNS, floor_to(col("mark"), _BLOCK_LENGTH).alias("block")
    )
    offsets_per_block = blocks.agg(collect_list("mark").alias("marks"))
    with_block = messages.select(
        *POSITION_COLUMNS,
        "received_at",
        floor_to(col("msg_offset"), _BLOCK_LENGTH).alias("block"),
    )
    with_range = lookup_join(
        with_block, offsets_per_block, [*PARTITION_COLUMNS, "block"], "left"
    ).selectExpr(
        *PARTITION_COLUMNS,
        "coalesce(array_max(filter(marks, mark -> mark <= msg_offset)), block) AS mark",
        "received_at",
    )
    range_stats = (
        with_range.unionByName(offsets, allowMissingColumns=True)
        .groupBy(*PARTITION_COLUMNS, "mark")
        .agg(
            count("received_at").alias("messages"),
            F.min("received_at").alias("received_at"),
            bool_or(col("received_at").isNull()).alias("asked"),
        )
    )
    return (
        Sequences.of(range_stats, PARTITION_COLUMNS, ["mark"])
        .backwards()
        .add(backlog=running_sum("messages"), backlog_since=running_min("received_at"))
        .rows.where("asked")
        .select(*PARTITION_COLUMNS, "mark", "backlog", "backlog_since")
    )
