"""Parse request parameters into rows, maps or selected columns, without shuffling."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, map_from_entries

from feedloom.functions import params
from feedloom.functions.sql import string_literal
from feedloom.functions.values import MISSING


@dataclass(frozen=True)
class Param:
    """A top-level parameter, or a field nested in ``group`` if one is given.

    Legacy apps send a scalar under the group's name and its fields as top-level parameters, so the
    lookup then falls back to the top level. It does not if the group is absent or lacks the field.
    """

    name: str
    group: str | None = None


def with_params(
    logs: DataFrame, param_mapping: Mapping[str, Param], body_col: str = "body"
) -> DataFrame:
    """Add one column per requested parameter, using the missing marker where it is absent.

    The body is split only once, and only the tokens of the requested parameters are parsed.
    """
    nested_params = [
        param for param in param_mapping.values() if param.group is not None
    ]
    group_cols = _slots("_fields", (param.group for param in nested_params))
    value_cols = _slots(
        "_value", [*(param.name for param in param_mapping.values()), *group_cols]
    )
    match_cols = _slots("_found", nested_params)

    def build_last_value_sql(name: str) -> str:
        token = f"get(_tokens, int(array_position(_names, {string_literal(name)})) - 1)"
        return f"substring({token}, {len(name) + 2})"

    def build_group_fields_sql(group: str) -> str:
        value = value_cols[group]
        return f"IF({params.is_group(value)}, {params.searchable_fields(group, value)}, NULL)"

    def build_lookup_sql(param: Param) -> str:
        return params.search_field(group_cols[param.group], param.name)

    def build_output_sql(param: Param) -> str:
        top_level = params.token_to_text(param.name, value_cols[param.name])
        if param.group is None:
            return top_level
        return f"""CASE
            WHEN {value_cols[param.group]} IS NULL OR startswith({match_cols[param]}, '@') THEN '{MISSING}'
            WHEN {match_cols[param]} IS NOT NULL THEN {params.fill_missing(match_cols[param])}
            ELSE {top_level}
        END"""

    # A plain split is equivalent to the full tokenizer unless the empty name is requested.
    tokens = (
        _two_level_tokens(body_col) if "" in value_cols else f"split({body_col}, '&')"
    )
    for projection in (
        {"_tokens": f"reverse({tokens})"},
        {"_names": params.entry_names("_tokens")},
        {temp_col: build_last_value_sql(name) for name, temp_col in value_cols.items()},
        {
            temp_col: build_group_fields_sql(group)
            for group, temp_col in group_cols.items()
        },
        {temp_col: build_lookup_sql(param) for param, temp_col in match_cols.items()},
        {column: build_output_sql(param) for column, param in param_mapping.items()},
    ):
        logs = logs.withColumns(
            {column: expr(sql) for column, sql in projection.items()}
        )
    return logs.drop(
        "_tokens",
        "_names",
        *value_cols.values(),
        *group_cols.values(),
        *match_cols.values(),
    )


def with_flat_params(logs: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``params``, a map from each top-level parameter to its unparsed value."""
    tokens = _with_deduplicated_entries(logs, params.split_tokens(body_col, "&"))
    return tokens.withColumn("params", expr(_entries_to_map("_winners"))).drop(
        "_winners"
    )


def with_nested_params(logs: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``params``, a map from each parameter to either its ``scalar`` or a map of ``fields``."""
    value = params.entry_value("token")
    scalar = params.fill_missing(params.scalar(value))
    fields = _entries_to_map(
        params.deduplicate_by_name(params.split_tokens("token", "@"))
    )
    value_struct = f"""IF(
        {params.is_group(value)},
        struct(NULL AS scalar, {fields} AS fields),
        struct({scalar} AS scalar, NULL AS fields)
    )"""
    entries = (
        f"transform(_winners, token -> ({params.entry_name('token')}, {value_struct}))"
    )
    tokens = _with_deduplicated_entries(logs, _two_level_tokens(body_col))
    return tokens.withColumn("params", map_from_entries(expr(entries))).drop("_winners")


def explode_flat_params(
    logs: DataFrame, keep: Sequence[str], body_col: str = "body"
) -> DataFrame:
    """Return one row per log and parameter: ``keep`` columns, ``param`` and unparsed ``value``."""
    tokens = _explode_tokens(logs, keep, params.split_tokens(body_col, "&"))
    return tokens.selectExpr(
        *keep, "param", f"{params.fill_missing('_value')} AS value"
    )


def explode_nested_params(
    logs: DataFrame, keep: Sequence[str], body_col: str = "body"
) -> DataFrame:
    """Explode each log into one row per scalar or group field.

    Returns the ``keep`` columns, ``param``, ``field`` (null for a scalar) and ``value``.
    """
    tokens = _explode_tokens(logs, keep, _two_level_tokens(body_col))
    fields = (
        f"IF({params.is_group('_value')}, {params.split_tokens('_token', '@')}, NULL)"
    )
    value = (
        f"IF(_field IS NULL, {params.scalar('_value')}, {params.entry_value('_field')})"
    )
    return (
        _with_deduplicated_entries(tokens, fields)
        .withColumn("_field", explode_outer("_winners"))
        .selectExpr(
            *keep,
            "param",
            f"{params.entry_name('_field')} AS field",
            f"{value} AS value",
        )
        .withColumn("value", expr(params.fill_missing("value")))
    )


def _slots(prefix: str, keys: Iterable) -> dict:
    """Map each distinct key to a temporary column name."""
    return {key: f"{prefix}_{index}" for index, key in enumerate(dict.fromkeys(keys))}


def _two_level_tokens(body_col: str) -> str:
    return params.drop_blank_tokens(params.split_tokens(body_col, "&"))


def _entries_to_map(entries: str) -> str:
    pair = f"({params.entry_name('entry')}, {params.fill_missing(params.entry_value('entry'))})"
    return f"map_from_entries(transform({entries}, entry -> {pair}))"


def _explode_tokens(logs: DataFrame, keep: Sequence[str], tokens: str) -> DataFrame:
    # With a plain explode, Catalyst would infer a size filter that recomputes the array.
    return (
        _with_deduplicated_entries(logs, tokens)
        .select(*keep, explode_outer("_winners").alias("_token"))
        .where("_token IS NOT NULL")
        .selectExpr(
            "*",
            f"{params.entry_name('_token')} AS param",
            f"{params.entry_value('_token')} AS _value",
        )
    )


def _with_deduplicated_entries(df: DataFrame, entries: str) -> DataFrame:
    """Add ``_winners``, the last entry per name. Most arrays have no duplicates and skip the sort."""
    has_duplicates = (
        f"size(array_distinct({params.entry_names('_entries')})) < size(_entries)"
    )
    deduplicated = (
        f"IF({has_duplicates}, {params.deduplicate_by_name('_entries')}, _entries)"
    )
    entries_df = df.withColumn("_entries", expr(entries))
    return entries_df.withColumn("_winners", expr(deduplicated)).drop("_entries")
