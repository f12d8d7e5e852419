"""Column helpers for missing values, ID parsing and integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, sha2, unhex, when

# Placeholder for an absent or empty value in app events and click records.
MISSING = "-"


def parse_device_token(text: Column) -> Column:
    """Return the device token, or null if it is empty or the ``MISSING`` placeholder."""
    return when(~text.isin("", MISSING), text)


def parse_number(text: Column, max_digits: int) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a bigint; return null otherwise."""
    return when(text.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def parse_id(text: Column) -> Column:
    """Parse an ID of 1 to 18 ASCII digits, which always fits in 64 bits; return null otherwise."""
    return parse_number(text, max_digits=18)


def try_url_decode(text: Column) -> Column:
    """URL-decode the text once; return null if a ``%`` is not followed by two hex digits."""
    return when(~text.rlike("%(?![0-9A-Fa-f]{2})"), F.try_url_decode(text))


def floor_to(number: Column, step: int) -> Column:
    """Round the number down to the nearest multiple of ``step``."""
    return number - pmod(number, lit(step))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 hash of the full text, a compact key for shuffles and state."""
    return unhex(sha2(text, 256))
