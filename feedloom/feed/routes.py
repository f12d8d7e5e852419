"""Route messages by matching substrings of the payload, regardless of topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

# Substrings that identify a payload as an app log or a change record.
APP_LOG_MARKER = "request_body"
CHANGE_MARKER = "__action"

# Matches any string that contains INSERT when uppercased, including via non-ASCII case mappings.
# This avoids Spark's upper(), which takes seconds to load Unicode tables in every new JVM.
INSERT_PATTERN = "[Iiıﬁﬃ][Nn][Ssſ][Ee][Rr][Ttẗ]"


def is_app_log(value: Column) -> Column:
    """Check whether a payload matches the app-log route."""
    return value.contains(APP_LOG_MARKER)


def is_change(value: Column) -> Column:
    """Check whether a payload matches the change-record route."""
    return value.contains(CHANGE_MARKER)


def mentions_insert(value: Column) -> Column:
    """Check whether a payload matches the change-record route and contains "insert", ignoring case."""
    return is_change(value) & value.rlike(INSERT_PATTERN)


def route(value: Column) -> Column:
    """Return a payload's route name; a payload can match both routes or neither."""
    return (
        when(value.isNull(), "null_message")
        .when(is_app_log(value), when(is_change(value), "both").otherwise("app_log"))
        .when(is_change(value), "change_record")
        .otherwise("neither")
    )


def filter_app_log_messages(messages: DataFrame) -> DataFrame:
    """Return the unparsed messages on the app-log route."""
    return messages.where(is_app_log(col("value")))


def filter_change_messages(messages: DataFrame) -> DataFrame:
    """Return the unparsed messages on the change-record route."""
    return messages.where(is_change(col("value")))


def filter_insert_messages(messages: DataFrame) -> DataFrame:
    """Return the unparsed messages on the change-record route that contain "insert"."""
    return messages.where(mentions_insert(col("value")))
