"""App logging quality checks: field completeness and parameter schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    when,
)

from feedloom.feed.events import (
    EVENT_FIELDS,
    RELEASE_PARAMS,
    app_events,
    parse_app_logs,
)
from feedloom.feed.parameters import explode_nested_params
from feedloom.functions.values import MISSING
from feedloom.sources.scratch import materialize


def field_completeness(messages: DataFrame) -> DataFrame:
    """Count missing values in each event field, per arrival date, platform and app version."""
    is_complete = ~array_contains(array(*EVENT_FIELDS), MISSING)
    return (
        app_events(messages, extra=RELEASE_PARAMS)
        .groupBy(
            col("received_at").cast("date").alias("received_date"), *RELEASE_PARAMS
        )
        .agg(
            count("*").alias("events"),
            *(
                count_if(col(field) == MISSING).alias(f"no_{field}")
                for field in EVENT_FIELDS
            ),
            count_if(is_complete).alias("complete"),
        )
    )


def param_catalog(messages: DataFrame) -> DataFrame:
    """List every parameter and nested field the apps send, flagging new and discontinued ones."""
    logs = parse_app_logs(messages).withColumn("date", col("received_at").cast("date"))
    is_missing = col("value") == MISSING
    catalog = materialize(
        explode_nested_params(logs, ["date"])
        .groupBy("param", "field")
        .agg(
            count("*").alias("messages"),
            count_if(is_missing).alias("missing"),
            count_distinct(when(~is_missing, col("value"))).alias("distinct_values"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return catalog.withColumns(
        {
            "is_new": col("first_date") > catalog.agg(F.min("first_date")).scalar(),
            "is_gone": col("last_date") < catalog.agg(F.max("last_date")).scalar(),
        }
    )
