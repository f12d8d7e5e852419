"""Parse device and database timestamps into epoch seconds.

Each function takes the name of a string column and is independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    when,
)

from feedloom.functions.sql import bind, string_literal
from feedloom.functions.times import DAY, HOUR, MINUTE
from feedloom.functions.values import parse_number

MAX_EVENT_TIME = 9_999_999_999

# Device timestamp format: year-month-day hour:minute:second. Zero padding is optional, and
# whitespace before a number and trailing text are ignored.
_NUMBER_PATTERN = r"[ \t]*[0-9]{1,4}"
_LENIENT_TIME_PATTERN = rf"^{_NUMBER_PATTERN}-{_NUMBER_PATTERN}-{_NUMBER_PATTERN} {_NUMBER_PATTERN}:{_NUMBER_PATTERN}:{_NUMBER_PATTERN}(?![0-9])"
_PADDED_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?![0-9])"
)
_PADDED_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def parse_local_time(time_col: str, zone: str = "UTC") -> Column:
    """Leniently parse a local time in ``zone`` into epoch seconds, or null if unparseable.

    Out-of-range components roll over, so February 30 falls in March. Nearly all values are
    zero-padded and in range; these use a cast, which is several times faster than lenient parsing.
    """
    timestamp = f"try_cast(substring({time_col}, 1, {_PADDED_LENGTH}) AS TIMESTAMP_NTZ)"
    strict_seconds = (
        f"bigint(CAST({timestamp} - TIMESTAMP_NTZ '1970-01-01' AS INTERVAL SECOND))"
    )

    components = f"try_cast(slice(regexp_extract_all({time_col}, '[0-9]+', 0), 1, 6) AS ARRAY<INT>)"
    days = "unix_date(add_months(make_date(n[0], 1, 1), n[1] - 1)) + n[2] - 1L"
    lenient_seconds = bind(
        components, "n", f"({days}) * {DAY} + n[3] * {HOUR} + n[4] * {MINUTE} + n[5]"
    )

    local_seconds = expr(f"""coalesce(
            IF({time_col} RLIKE {string_literal(_PADDED_TIME_PATTERN)}, {strict_seconds}, NULL),
            IF({time_col} RLIKE {string_literal(_LENIENT_TIME_PATTERN)}, {lenient_seconds}, NULL)
        )""")
    if zone == "UTC":
        return local_seconds
    return unix_seconds(to_utc_timestamp(timestamp_seconds(local_seconds), zone))


def parse_event_time(time_col: str) -> Column:
    """Parse up to ten digits or a UTC timestamp as epoch seconds; null unless positive and in range."""
    seconds = coalesce(
        parse_number(col(time_col), max_digits=10), parse_local_time(time_col)
    )
    return when(seconds.between(1, MAX_EVENT_TIME), seconds)
