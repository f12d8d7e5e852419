"""The parameter grammar. All bodies here are made up for the tests."""

import json
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.feed import parameters
from feedloom.feed.parameters import Param
from feedloom.sources.tables import create_small_df
from tests.comparing import assert_same_rows

# (body, expected nested parameters, expected flat parameters or None if they are the same)
EXAMPLES = [
    ("a=1&b=2", {"a": "1", "b": "2"}, None),
    ("a=&b", {"a": "-", "b": "-"}, None),
    ("a=1&a=2", {"a": "2"}, None),
    ("a=1&a=", {"a": "-"}, None),
    ("a=1&A=2& a= 3", {"a": "1", "A": "2", " a": " 3"}, None),
    ("", {"": "-"}, None),
    ("&&", {}, None),
    ("a=1&&", {"a": "1"}, None),
    ("&a=1", {"": "-", "a": "1"}, None),
    ("=", {}, {"": "-"}),
    ("==", {}, {"": "="}),
    ("=v", {"": "v"}, None),
    ("a==", {"a": "-"}, {"a": "="}),
    ("t=YQ==", {"t": "YQ"}, {"t": "YQ=="}),
    ("a==b", {"a": {"a": "=b"}}, {"a": "=b"}),
    ("a=b=c", {"a": {"a": "b=c"}}, {"a": "b=c"}),
    ("m=x@y.z", {"m": "x@y.z"}, None),
    ("g=x@k=", {"g": "x@k"}, {"g": "x@k="}),
    ("g=x@k=YQ==", {"g": {"g": "x", "k": "YQ=="}}, {"g": "x@k=YQ=="}),
    (
        "g=@k=@f@j=1@",
        {"g": {"g": "-", "k": "-", "f": "-", "j": "1"}},
        {"g": "@k=@f@j=1@"},
    ),
    ("g=x@@k=1@k=2", {"g": {"g": "x", "": "-", "k": "2"}}, {"g": "x@@k=1@k=2"}),
    ("g=x@k=1&g=y@j=2", {"g": {"g": "y", "j": "2"}}, {"g": "y@j=2"}),
    ("g=x@k=1&g=y", {"g": "y"}, None),
    ("g@k=1@j=2", {"g@k": {"g": "-", "k": "1", "j": "2"}}, {"g@k": "1@j=2"}),
    ("q=a%20b+c&city=深圳", {"q": "a%20b+c", "city": "深圳"}, None),
]

LOOKUPS = [
    ("dmuser=7", Param("dmuser"), "7"),
    ("x=1", Param("dmuser"), "-"),
    ("device_token=a=b", Param("device_token"), '{"device_token":"a=b"}'),
    ("dmalog=@atype=click@post_id=9", Param("post_id", "dmalog"), "9"),
    ("dmalog=@atype=click&post_id=9", Param("post_id", "dmalog"), "-"),
    ("post_id=9", Param("post_id", "dmalog"), "-"),
    ("dmalog=-&post_id=9", Param("post_id", "dmalog"), "9"),
    ("dmalog&post_id=9", Param("post_id", "dmalog"), "9"),
    ("dmalog=x", Param("post_id", "dmalog"), "-"),
    ("dmalog=post_id=9@atype=click", Param("post_id", "dmalog"), "-"),
    ("dmch=/home", Param("dmch", "dmch"), "/home"),
    ("dmch=/home@pn=2", Param("dmch", "dmch"), "/home"),
    ("it's\\😀.*=1", Param("it's\\😀.*"), "1"),
    ("${spark.master}=1", Param("${spark.master}"), "1"),
]

REQUESTED_PARAMS = {
    f"found_{index}": Param(name, group)
    for index, (name, group) in enumerate(product(["a", "b", ""], [None, "a", ""]))
}


def split_tokens(text, separator):
    stripped = text.rstrip(separator)
    return stripped.split(separator) if stripped or not text else []


def pairs(text, separator):
    token_parts = (token.partition("=") for token in split_tokens(text, separator))
    return {name: value or "-" for name, _, value in token_parts}


def parse_nested_params(body):
    tokens = ((token, split_tokens(token, "=")) for token in split_tokens(body, "&"))
    return {
        parts[0]: pairs(token, "@") if parts[2:] else [*parts, "-"][1]
        for token, parts in tokens
        if parts
    }


def look_up_param(body, param):
    params = parse_nested_params(body)
    scope = params.get(param.group, {}) if param.group is not None else params
    value = (scope if isinstance(scope, dict) else params).get(param.name, "-")
    return value if isinstance(value, str) else json.dumps(value, sort_keys=True)


def create_bodies_df(spark, bodies):
    # Repartition to prevent Spark from constant-folding the expressions during planning.
    return create_small_df(
        spark, enumerate(bodies), "number int, body string"
    ).repartition(2)


def assert_matches_python_reference(spark, bodies):
    logs_df = create_bodies_df(spark, bodies)
    assert_same_rows(
        parameters.explode_flat_params(logs_df, ["number"]),
        [
            (index, *entry)
            for index, body in enumerate(bodies)
            for entry in pairs(body, "&").items()
        ],
    )
    assert_same_rows(
        parameters.explode_nested_params(logs_df, ["number"]),
        [
            (index, name, *entry)
            for index, body in enumerate(bodies)
            for name, value in parse_nested_params(body).items()
            for entry in (value.items() if isinstance(value, dict) else [(None, value)])
        ],
    )
    for _, body, *actual in parameters.with_params(logs_df, REQUESTED_PARAMS).collect():
        actual = [
            json.dumps(json.loads(v), sort_keys=True) if v[0] == "{" else v
            for v in actual
        ]
        assert actual == [
            look_up_param(body, param) for param in REQUESTED_PARAMS.values()
        ], body


def test_parses_examples_into_flat_and_nested_maps(spark):
    logs_df = create_bodies_df(spark, [body for body, *_ in EXAMPLES])
    flat = dict(parameters.with_flat_params(logs_df).drop("number").collect())
    nested = dict(parameters.with_nested_params(logs_df).drop("number").collect())
    for body, expected_nested, expected_flat in EXAMPLES:
        assert flat[body] == (expected_flat or expected_nested)
        assert {
            name: p.scalar or p.fields for name, p in nested[body].items()
        } == expected_nested
        assert parse_nested_params(body) == expected_nested


def test_extracts_requested_params(spark):
    requested_params = {
        f"found_{index}": param for index, (_, param, _) in enumerate(LOOKUPS)
    }
    logs_df = create_bodies_df(spark, [body for body, *_ in LOOKUPS])
    rows_by_body = {
        row.body: row
        for row in parameters.with_params(logs_df, requested_params).collect()
    }
    for column, (body, _, expected) in zip(requested_params, LOOKUPS):
        assert rows_by_body[body][column] == expected, body


def test_all_short_bodies_match_reference(spark):
    bodies = [
        "".join(chars)
        for length in range(7)
        for chars in product("ab=&@", repeat=length)
    ]
    assert_matches_python_reference(spark, bodies)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab=&@ \n\t深😀\\'", max_size=30), min_size=60, max_size=60))
def test_random_bodies_match_reference(spark, bodies):
    assert_matches_python_reference(spark, bodies)


def test_parses_large_body_without_truncation(spark):
    tokens = "&".join(f"p{index % 9000}={index}" for index in range(20_000))
    fields = "@".join(f"f{index % 4000}={index}" for index in range(9000))
    assert_matches_python_reference(
        spark, [f"b=first&{tokens}&a=x@{fields}@b=deep&b=last"]
    )


def test_rejects_field_name_containing_separator(spark):
    with pytest.raises(ValueError, match="field name"):
        parameters.with_params(
            create_bodies_df(spark, [""]), {"found": Param("a@b", "g")}
        )
