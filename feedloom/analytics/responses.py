"""Survival analysis of the time from application to first employer response."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, least, lit, product, when

from feedloom.functions.times import HOUR
from feedloom.operators.joins import lookup_join

# Status of an application with no employer response yet.
UNANSWERED_STATUS = "sent"


def response_curves(changes: DataFrame, posts: DataFrame, as_of: int) -> DataFrame:
    """Estimate the share of applications ``still_waiting`` by job category and elapsed hour.

    ``changes`` are typed CDC records, complete up to ``as_of`` (epoch seconds). Averaging only the
    answered applications would understate response times, so this uses the Kaplan-Meier estimator
    and treats withdrawn and still-open applications as right-censored. Only updates count as
    responses.
    """
    time = col("changed_at")
    is_delete = col("deleted")
    is_response = ~col("inserted") & ~is_delete & (col("status") != UNANSWERED_STATUS)
    applications = (
        changes.where(time < as_of)
        .groupBy("id")
        .agg(
            F.min(when(col("inserted"), col("post_id"))).alias("post_id"),
            F.min(when(col("inserted"), time)).alias("sent_at"),
            F.min(when(is_response, time)).alias("answered_at"),
            F.min(when(is_delete, time)).alias("withdrawn_at"),
        )
        .where("sent_at IS NOT NULL")
        .withColumn("ended_at", least("answered_at", "withdrawn_at", lit(as_of)))
    )
    hourly_counts = (
        lookup_join(
            applications, posts.select("post_id", "category"), ["post_id"], "left"
        )
        .groupBy(
            "category", expr(f"greatest(ended_at - sent_at, 0) DIV {HOUR} AS hours")
        )
        .agg(
            count("*").alias("ended"),
            expr("count_if(answered_at = ended_at) AS answered"),
        )
    )
    # With one row per category and hour, window partition size is bounded by the time range.
    window = Window.partitionBy("category")
    hourly_survival = 1 - col("answered") / col("waiting")
    return (
        hourly_counts.withColumn(
            "waiting", F.sum("ended").over(window.orderBy(desc("hours")))
        )
        .withColumn(
            "still_waiting", product(hourly_survival).over(window.orderBy("hours"))
        )
        .select("category", "hours", "waiting", "answered", "still_waiting")
    )
