"""Parse JSON message payloads into columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedloom.functions import payloads
from feedloom.operators.columns import with_pushdown_barrier


def with_json_fields(
    messages: DataFrame, field_mapping: Mapping[str, str], json_col: str = "value"
) -> DataFrame:
    """Add top-level JSON fields as string columns; ``field_mapping`` maps column to JSON field.

    ``is_object`` indicates whether the payload is one complete JSON object. If not, all fields are
    null. The payload is parsed once, regardless of how the columns are used downstream.
    """
    parsed = col("_members")
    is_object = payloads.is_object(parsed)
    columns = {
        column: when(is_object, parsed[field])
        for column, field in field_mapping.items()
    }
    parsed_messages = messages.withColumn(
        "_members", payloads.members(col(json_col), [*field_mapping.values()])
    )
    return (
        with_pushdown_barrier(parsed_messages, "_members")
        .withColumns({**columns, "is_object": is_object})
        .drop("_members")
    )
