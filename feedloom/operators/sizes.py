"""Inspect size estimates, query plans and session settings without running a Spark job."""

import math

from pyspark.sql import DataFrame, SparkSession

# Data on disk is compressed, so this is on the order of 100 MB per task once decompressed.
_STORED_BYTES_PER_TASK = 32 * 2**20


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count from the DataFrame's size, capped at the shuffle partition count."""
    spark = df.sparkSession
    tasks_by_size = math.ceil(_estimate_size_bytes(df) / _STORED_BYTES_PER_TASK)
    return min(
        shuffle_tasks(spark), max(spark.sparkContext.defaultParallelism, tasks_by_size)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution and its skew join optimization are both enabled."""
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(key).lower() == "true" for key in config_keys)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold."""
    return _estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def is_stored(df: DataFrame) -> bool:
    """Return whether the plan only projects and filters a file scan, making it cheap to reread."""
    plan = _get_optimized_plan(df)
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
