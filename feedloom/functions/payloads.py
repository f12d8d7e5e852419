"""Parse JSON objects into string columns and serialize columns to JSON."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.types import StringType, StructField, StructType

_CORRUPT_RECORD_COLUMN = "_broken"

# Producers of these topics are known to write unquoted field names and raw control characters.
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowUnquotedFieldNames": "true",
    "allowUnquotedControlChars": "true",
}

# Spark's default format would truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def members(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields of a JSON object into a struct of nullable strings.

    Duplicate keys resolve to the last value. The fields are valid only where ``is_object`` is true.
    """
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*field_names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    return from_json(payload, schema, _READ_OPTIONS)


def is_object(parsed: Column) -> Column:
    """Check whether a ``members`` result was parsed from one complete JSON object."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def message(*columns: str | Column) -> Column:
    """Serialize the columns as a single-line JSON object, omitting null fields."""
    return to_json(struct(*columns), _WRITE_OPTIONS)
