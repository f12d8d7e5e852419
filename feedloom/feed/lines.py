"""Serialize and parse app events as TSV lines: six unescaped fields, each followed by a tab."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, get, lit, split

from feedloom.feed.events import EVENT_FIELDS

DELIMITER = "\t"

_UNSAFE_CHARS_PATTERN = r"[\t\r\n]"
_WELL_FORMED_LINE_PATTERN = r"^[^\t]++(?:\t[^\t]++){5}\t?\z"


def with_event_line(events: DataFrame) -> DataFrame:
    """Add the serialized ``line`` and a ``safe`` flag, true if no field has a tab or line break."""
    return events.withColumns(
        {
            "line": concat_ws(DELIMITER, *EVENT_FIELDS, lit("")),
            "safe": ~concat(*EVENT_FIELDS).rlike(_UNSAFE_CHARS_PATTERN),
        }
    )


def with_line_fields(lines: DataFrame) -> DataFrame:
    """Parse the event fields from each ``line`` by position, with null if the line is too short.

    ``well_formed`` is true if the line has six non-empty fields; the trailing tab is optional.
    """
    parts = split("line", DELIMITER)
    fields = {name: get(parts, index) for index, name in enumerate(EVENT_FIELDS)}
    return lines.withColumns(
        {**fields, "well_formed": col("line").rlike(_WELL_FORMED_LINE_PATTERN)}
    )


def import_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines from redelivered files, then parse them with ``with_line_fields``."""
    return with_line_fields(lines.select("file_name", "line_no", "line").distinct())
