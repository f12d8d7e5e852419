"""The grammar of request parameters, such as ``dmuser=7&dmalog=@atype=click@post_id=9``.

A body is a list of *tokens* between ``&``, each named by the text before its first ``=``. A token
whose value holds a further ``=``, trailing ones aside, is a *group*: the whole token is then a list
of *fields* between ``@``. Any other token is a *scalar*. At both levels the last entry of a name
wins, and nothing is trimmed or URL-decoded.

Spark's ``str_to_map`` fails on repeated names and ``parse_url`` takes the first, so neither fits.
The functions here take and return SQL expressions.
"""

from feedloom.functions.sql import bind, string_literal
from feedloom.functions.values import MISSING


def split_tokens(text: str, separator: str) -> str:
    """Split on a separator and drop trailing empty tokens; an empty string gives one empty token."""
    trimmed = f"trim(TRAILING '{separator}' FROM {text})"
    return f"""CASE
        WHEN NOT endswith({text}, '{separator}') THEN split({text}, '{separator}')
        WHEN {trimmed} = '' THEN array()
        ELSE split({trimmed}, '{separator}')
    END"""


def drop_blank_tokens(tokens: str) -> str:
    """Drop tokens consisting only of ``=`` signs, which the two-level grammar ignores."""
    return (
        f"filter({tokens}, token -> NOT startswith(token, '=') OR token RLIKE '[^=]')"
    )


def entry_name(entry: str) -> str:
    """Extract the name of a token or field."""
    return f"substring_index({entry}, '=', 1)"


def entry_names(entries: str) -> str:
    """Extract the names from an array of tokens or fields."""
    return f"transform({entries}, entry -> {entry_name('entry')})"


def entry_value(entry: str) -> str:
    """Extract the text after the first ``=`` of a token or field; empty if there is none."""
    return f"substring({entry}, length({entry_name(entry)}) + 2)"


def fill_missing(text: str) -> str:
    """Replace a null or empty string with the missing marker."""
    return f"IF({text} != '', {text}, '{MISSING}')"


def is_group(value: str) -> str:
    """Check whether a token's value contains fields. The regex runs only if it ends in ``=``."""
    return f"(contains({value}, '=') AND (NOT endswith({value}, '=') OR {value} RLIKE '=[^=]'))"


def scalar(value: str) -> str:
    """Return a scalar token's value without trailing ``=`` signs."""
    return f"substring_index({value}, '=', 1)"


def token_to_text(name: str, value: str) -> str:
    """Convert a token to a string: its scalar value, its fields as JSON, or the missing marker."""
    fields = deduplicate_by_name(
        f"split(trim(TRAILING '@' FROM {string_literal(name + '=')} || rare), '@')"
    )
    entry = f"({entry_name('field')}, {fill_missing(entry_value('field'))})"
    fields_json = f"to_json(map_from_entries(transform({fields}, field -> {entry})))"
    slow_path = f"IF({is_group('rare')}, {fields_json}, {fill_missing(scalar('rare'))})"
    return f"IF(contains({value}, '='), {bind(value, 'rare', slow_path)}, {fill_missing(value)})"


def searchable_fields(name: str, value: str) -> str:
    """Normalize a group to ``@field=value=@field=value=@``, so valueless fields also have an ``=``."""
    token = f"concat({string_literal(name + '=')}, {value})"
    trimmed = f"IF(endswith({value}, '@'), trim(TRAILING '@' FROM {token}), {token})"
    return f"concat('@', replace({trimmed}, '@', '=@'), '=@')"


def search_field(fields: str, name: str) -> str:
    """Find a field's last value in ``searchable_fields``; the result starts with ``@`` if absent."""
    if "=" in name or "@" in name:
        raise ValueError(f"a field name holds neither '=' nor '@': {name!r}")
    return f"substring_index(substring_index({fields}, {string_literal(f'@{name}=')}, -1), '=@', 1)"


def deduplicate_by_name(entries: str) -> str:
    """Keep the last token or field for each name, sorted by name.

    Sorting makes duplicates adjacent, keeping the cost O(n log n) for thousands of entries.
    """
    name = entry_name("entry")
    indexed = (
        f"transform({entries}, (entry, place) -> struct({name} AS name, place, entry))"
    )
    is_last = "NOT item.name <=> get(by_name, i + 1).name"
    deduplicated = f"filter(by_name, (item, i) -> {is_last}).entry"
    return bind(f"sort_array({indexed})", "by_name", deduplicated)
