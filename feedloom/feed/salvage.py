"""Recover clicks from app logs that were truncated in transit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, regexp_extract, when

from feedloom.feed.events import BODY_FIELD, drop_missing
from feedloom.feed.records import FeedRules, extract_click_records
from feedloom.operators.columns import with_pushdown_barrier
from feedloom.sources.tables import POSITION_COLUMNS

# Captures the possibly truncated body, still JSON-escaped, and its closing quote if present.
_BODY_PATTERN = rf'(?s)"{BODY_FIELD}"\s*:\s*"((?:[^"\\]++|\\.)*+)("?)'


def salvaged_clicks(rejects: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Recover click records from quarantined logs whose device and time survived truncation.

    The truncated parameter is dropped, since a partial id would identify the wrong user or post.
    ``whole_body`` is true if truncation occurred after the body, so no parameters were lost.
    """
    body, closing_quote = (
        regexp_extract("value", _BODY_PATTERN, group) for group in (1, 2)
    )
    intact_params = when(closing_quote != "", body).otherwise(
        regexp_extract(body, "(?s)^(.*)&", 1)
    )
    repaired = rejects.where("reason = 'bad_json'").select(
        *POSITION_COLUMNS,
        (closing_quote != "").alias("whole_body"),
        format_string(f'{{"{BODY_FIELD}":"%s"}}', intact_params).alias("value"),
    )
    clicks = extract_click_records(
        with_pushdown_barrier(repaired, "value"),
        rules,
        [*POSITION_COLUMNS, "whole_body"],
    )
    return drop_missing(clicks, "uuid", "time")
