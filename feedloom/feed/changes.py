"""Parse change data capture (CDC) records: JSON row images from the applications table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from feedloom.feed import routes
from feedloom.feed.envelopes import with_json_fields
from feedloom.functions import times
from feedloom.functions.clocks import parse_event_time
from feedloom.functions.values import parse_id
from feedloom.sources.tables import POSITION_COLUMNS

# The JSON fields that hold a change record's operation type and row image.
ACTION_FIELD = "__action"
ROW_FIELDS = ("id", "user_id", "post_id", "status", "create_at", "modify_at", "note")

# The operations that change a row.
ACTIONS = ("insert", "update", "delete")

# Sort key for one application's changes in the output of ``to_typed_changes``.
CHANGE_ORDER = ("changed_at", "action_order", "received_at", *POSITION_COLUMNS)


def parse_change_records(messages: DataFrame) -> DataFrame:
    """Return one row per change record, adding ``action`` and the row fields as strings.

    ``is_apply`` indicates whether the feed classifies the record as an application.
    """
    field_mapping = {"action": ACTION_FIELD} | {name: name for name in ROW_FIELDS}
    return (
        with_json_fields(routes.filter_change_messages(messages), field_mapping)
        .where("is_object")
        .drop("is_object")
        .withColumn("is_apply", routes.mentions_insert(col("value")))
    )


def is_action(action: Column, *names: str) -> Column:
    """Check whether an action is one of ``names``, ignoring ASCII case; false for null."""
    return action.isNotNull() & action.rlike(rf"(?i)^({'|'.join(names)})\z")


def false_applies(messages: DataFrame) -> DataFrame:
    """Return false-positive applications: non-insert change records that contain "insert"."""
    applies = parse_change_records(routes.filter_insert_messages(messages))
    return applies.where(~is_action(col("action"), "insert"))


def is_valid_change() -> Column:
    """Check whether a change record has a known action and a numeric id; never null."""
    return is_action(col("action"), *ACTIONS) & parse_id(col("id")).isNotNull()


def to_typed_changes(records: DataFrame) -> DataFrame:
    """Convert valid change records to typed application rows with operation flags and sort keys.

    The change time is ``modify_at``, falling back to the time the message was received. Changes
    within the same second are ordered insert, update, delete.
    """
    is_insert, is_delete = (
        is_action(col("action"), name) for name in ("insert", "delete")
    )
    modify_at = parse_id(col("modify_at"))
    return records.where(is_valid_change()).select(
        *(parse_id(col(name)).alias(name) for name in ("id", "user_id", "post_id")),
        "status",
        parse_event_time("create_at").alias("create_at"),
        modify_at.alias("modify_at"),
        "note",
        is_insert.alias("inserted"),
        is_delete.alias("deleted"),
        coalesce(modify_at, times.to_epoch(col("received_at"))).alias("changed_at"),
        when(is_insert, 1).when(is_delete, 3).otherwise(2).alias("action_order"),
        "received_at",
        *POSITION_COLUMNS,
    )
