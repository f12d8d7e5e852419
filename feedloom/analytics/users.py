"""User analytics: profiles, active users, cohort retention and interest scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    grouping,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from feedloom.feed.interactions import drop_nulls, is_apply, label_counts
from feedloom.functions import times
from feedloom.operators.joins import lookup_join


def user_profiles(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """Summarize each user's clicks, applications, posts, devices, active days and top category."""
    categories = posts.select("post_id", "category")
    enriched = lookup_join(
        drop_nulls(interactions, "user_id"), categories, ["post_id"], "left"
    )
    dims = ("post_id", "uuid", "event_date", "category")
    # Grouping by user and dimension value spreads highly active users across tasks, avoiding skew.
    dim_stats = enriched.groupingSets(
        [["user_id", dim] for dim in dims], "user_id", *dims
    ).agg(
        *label_counts(),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        (grouping("category") == 0).alias("is_category"),
    )
    rank_key = struct(-(col("clicks") + col("applies")), "category")
    return dim_stats.groupBy("user_id").agg(
        F.sum(when(col("is_category"), col("clicks"))).alias("clicks"),
        F.sum(when(col("is_category"), col("applies"))).alias("applies"),
        count("post_id").alias("posts"),
        count("uuid").alias("devices"),
        count("event_date").alias("active_days"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min(when(col("category").isNotNull(), rank_key))["category"].alias(
            "top_category"
        ),
    )


def active_users(
    interactions: DataFrame, week_days: int = 7, month_days: int = 28
) -> DataFrame:
    """Compute exact DAU, rolling WAU and MAU, new users and applicants for each active date.

    Each active day starts an interval that ends at the window length or the user's next active day.
    A user's intervals never overlap, so they can be summed without a distinct count per window.
    """
    user_days = (
        drop_nulls(interactions, "user_id", "event_time")
        .groupBy("user_id", "event_date")
        .agg(F.max(is_apply()).alias("applied"))
    )
    # With one row per user and day, window partition size is bounded by the date range.
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_until_next = datediff(lead("event_date").over(user_window), "event_date")
    intervals = (
        user_days.withColumns(
            {
                "span": least(days_until_next, lit(month_days)),
                "is_first": lag("event_date").over(user_window).isNull(),
            }
        )
        .groupBy("event_date", "span")
        .agg(
            count("*").alias("users"),
            count_if("is_first").alias("new_users"),
            count_if("applied").alias("applicants"),
        )
    )
    return (
        intervals.withColumn("age", explode(expr("sequence(0, span - 1)")))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            expr("sum(IF(age = 0, users, 0)) AS daily_users"),
            expr(f"sum(IF(age < {week_days}, users, 0)) AS weekly_users"),
            expr("sum(users) AS monthly_users"),
            expr("sum(IF(age = 0, new_users, 0)) AS new_users"),
            expr("sum(IF(age = 0, applicants, 0)) AS applicants"),
        )
        .where("daily_users > 0")
    )


def retention_cohorts(interactions: DataFrame) -> DataFrame:
    """Compute weekly retention for user cohorts defined by first active week."""
    user_weeks = (
        drop_nulls(interactions, "user_id", "event_time")
        .select("user_id", times.week_start(col("event_date")).alias("week"))
        .distinct()
    )
    # In both windows, partitions have one row per week, so the date range bounds their size.
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS week_no")
        )
        .agg(count("*").alias("users"))
        .withColumn(
            "cohort_size", F.max("users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("users") / col("cohort_size"))
    )


def user_post_scores(
    interactions: DataFrame,
    as_of: int,
    apply_weight: float = 5,
    half_life: int = times.WEEK,
) -> DataFrame:
    """Compute user-post interest scores for a recommender at ``as_of`` (epoch seconds).

    Clicks have weight 1 and applications ``apply_weight``, decaying exponentially with a half-life
    of ``half_life`` seconds. Negligible scores are set to 0.
    """
    age = as_of - col("event_time")
    score = F.sum(
        when(is_apply(), apply_weight).otherwise(1) * F.pow(0.5, age / half_life)
    )
    return (
        drop_nulls(interactions, "user_id", "post_id")
        .where(age > 0)
        .groupBy("user_id", "post_id")
        .agg(
            *label_counts(),
            F.max("event_time").alias("last_time"),
            when(score < 1e-12, 0.0).otherwise(score).alias("score"),
        )
    )
