"""Detect CDC events that would corrupt an applications replica if applied in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit, struct

from feedloom.feed.changes import ACTIONS, CHANGE_ORDER
from feedloom.operators.sequences import Sequences, running_max
from feedloom.sources.scratch import materialize
from feedloom.sources.tables import POSITION_COLUMNS


def audit_change_log(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return one row per typed change and ``finding`` that applies to it.

    A change is out of order if a newer change to the same application arrived strictly before it.
    It is flagged ``revives`` if it is not a delete and the newest such change is, and ``stale``
    otherwise. ``newer_time`` is the time of that newest change. If an application has no insert
    and is missing from the snapshot, its first change is flagged ``no_insert``.
    """
    action = element_at(lit(list(ACTIONS)), col("action_order")).alias("action")
    change_log = materialize(changes.select("id", *CHANGE_ORDER, action))
    change = struct(*CHANGE_ORDER, "action")

    # Break arrival-time ties by change order so simultaneous arrivals do not count as out of order.
    arrival_order = dict.fromkeys(["received_at", *CHANGE_ORDER])
    revives_deleted_row = "newer.action = 'delete' AND action != 'delete'"
    out_of_order = (
        Sequences.of(change_log, ["id"], arrival_order)
        .add(newer=running_max(change))
        .rows.where(col("newer") > change)
        .withColumn("finding", expr(f"IF({revives_deleted_row}, 'revives', 'stale')"))
    )
    orphaned = (
        change_log.groupBy("id")
        .agg(
            F.min(change).alias("first"),
            expr("bool_or(action = 'insert') AS has_insert"),
        )
        .where("NOT has_insert")
        .join(snapshot, "id", "left_anti")
        .selectExpr("id", "first.*", "'no_insert' AS finding")
    )
    return out_of_order.unionByName(orphaned, allowMissingColumns=True).selectExpr(
        *POSITION_COLUMNS,
        "finding",
        "id",
        "action",
        "changed_at AS change_time",
        "newer.changed_at AS newer_time",
    )
