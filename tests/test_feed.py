"""Tests for the feed rules and batch job. All payloads, including malformed ones, are synthetic."""

import json
import re
import sys
from itertools import combinations
from pathlib import Path

import pytest

from feedloom.feed import events, lines, records, routes
from feedloom.feed.events import EVENT_FIELDS, HOME_PAGE
from feedloom.feed.interactions import drop_nulls, typed_feed
from feedloom.feed.records import FeedRules
from feedloom.jobs import publishing
from feedloom.sources.tables import read_table
from feedloom.sources.topics import read_messages
from tests.building import (
    MONDAY,
    app_log,
    make_change_record,
    make_app_log,
    messages,
    collect_sorted_rows,
)
from tests.comparing import assert_same_rows, physical_plan

NOW = str(MONDAY)

# Each entry is (payload, expected records, expected reject reason).
EXAMPLES = [
    (app_log(), [("d", "7", "9", "click", NOW)], None),
    (app_log(atype="view", page="/other"), [("d", "7", "9", "click", NOW)], None),
    (make_app_log(""), [("-", "-", "-", "click", "-")], None),
    (
        make_app_log("device_token=a\tb&dmuser=7&dmch=/p"),
        [("a\tb", "7", "-", "click", "-")],
        None,
    ),
    (f" \n{make_app_log('dmuser=7')}\n", [("-", "7", "-", "click", "-")], None),
    (
        '{"request_body":"x","request_body":"dmuser=2"}',
        [("-", "2", "-", "click", "-")],
        None,
    ),
    (make_change_record(), [("-", "7", "9", "apply", NOW)], None),
    (
        make_change_record("Insert", user_id=None, create_at="soon"),
        [("-", None, "9", "apply", "soon")],
        None,
    ),
    (
        make_change_record("delete", insert_by="x"),
        [("-", "7", "9", "apply", NOW)],
        None,
    ),
    (
        make_change_record(user_id=10**25, post_id=True),
        [("-", str(10**25), "true", "apply", NOW)],
        None,
    ),
    (
        make_change_record(request_body="dmuser=5"),
        [("-", "5", "-", "click", "-"), ("-", "7", "9", "apply", NOW)],
        None,
    ),
    (
        make_change_record(note="request_body"),
        [("-", "7", "9", "apply", NOW)],
        "no_request_body",
    ),
    (make_change_record(_broken="no"), [("-", "7", "9", "apply", NOW)], None),
    (make_change_record("update"), [], None),
    ('{"REQUEST_BODY":"dmuser=5","__ACTION":"insert"}', [], None),
    ('{"__action":"update",', [], None),
    ("not json", [], None),
    ("", [], None),
    ('{"__action":"insert","user_id":7,', [], "bad_json"),
    ('{"request_body":"dmuser=5', [], "bad_json"),
    ('{"request_body":"dmuser=5"', [], "bad_json"),
    ('[{"request_body":"dmuser=5"}]', [], "bad_json"),
    ('"request_body"', [], "bad_json"),
    (make_app_log(None), [], "no_request_body"),
    ('{"request_body":"x","request_body":null}', [], "no_request_body"),
    ('{"inner":{"request_body":"dmuser=5"}}', [], "no_request_body"),
    (None, [], "null_message"),
]


@pytest.fixture
def examples(spark):
    return messages(spark, *(payload for payload, *_ in EXAMPLES)).repartition(2)


def test_examples_produce_expected_records(examples):
    expected = [
        (offset, *row) for offset, (_, rows, _) in enumerate(EXAMPLES) for row in rows
    ]
    assert_same_rows(records.feed_records(examples, keep=["msg_offset"]), expected)


def test_examples_produce_expected_rejects(examples):
    expected = [
        (offset, reason, payload)
        for offset, (payload, _, reason) in enumerate(EXAMPLES)
        if reason
    ]
    rejects_df = records.select_rejects(records.classify_messages(examples))
    assert collect_sorted_rows(rejects_df, "msg_offset", "reason", "value") == expected


@pytest.mark.parametrize(
    "rules",
    [
        FeedRules(),
        FeedRules("Asia/Shanghai", click_page=HOME_PAGE, true_inserts_only=True),
    ],
)
def test_single_pass_matches_union_of_routes(examples, rules):
    union_df = records.union_routes(examples, examples, rules)
    assert_same_rows(records.feed_records(examples, rules), union_df)
    classified_df = (
        records.classify_messages(examples, rules).select("msg_offset").distinct()
    )
    assert classified_df.count() == len(EXAMPLES)


@pytest.mark.parametrize(
    "rules, kept",
    [
        (FeedRules(click_page=HOME_PAGE), [0, 4, 5]),
        (FeedRules(click_page="/other"), [2, 4, 5]),
        (FeedRules(true_inserts_only=True), [0, 1, 2, 3, 4]),
    ],
)
def test_click_and_insert_filters_are_independent(spark, rules, kept):
    logs = [app_log(), app_log(atype="view"), app_log(page="/other"), app_log(post="")]
    messages_df = messages(
        spark,
        *logs,
        make_change_record("INSERT"),
        make_change_record("update", note="inserted"),
    )
    records_df = records.feed_records(messages_df, rules, ["msg_offset"])
    assert [
        offset for (offset,) in collect_sorted_rows(records_df, "msg_offset")
    ] == kept


def test_insert_filter_matches_unicode_uppercasing(spark):
    letters = [
        char
        for char in map(chr, range(sys.maxunicode))
        if set(char.upper()) & {*"INSERT"}
    ]
    words = [
        f"{'insert'[:start]}{char}{'insert'[end:]}"
        for char in [*letters, "İ"]
        for start, end in combinations(range(7), 2)
    ]
    inserts_df = routes.filter_insert_messages(
        messages(spark, *(f"__action {word}" for word in words))
    )
    expected = [
        (offset,) for offset, word in enumerate(words) if "INSERT" in word.upper()
    ]
    assert collect_sorted_rows(inserts_df, "msg_offset") == expected


def test_batch_job_writes_json_lines_without_null_fields(spark, tmp_path):
    device = 'q"uote\ttab\nline 深😀\\'
    output_dir = str(tmp_path / "feed")
    publishing.publish_feed(
        messages(spark, app_log(device), make_change_record(user_id=None), None),
        output_dir,
    )

    files = Path(output_dir, "records").glob("part-*")
    output_records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert sorted(output_records, key=len) == [
        {"uuid": "-", "post_id": "9", "click_or_apply": "apply", "time": NOW},
        {
            "uuid": device,
            "user_id": "7",
            "post_id": "9",
            "click_or_apply": "click",
            "time": NOW,
        },
    ]
    rejects_df = publishing.read_published_rejects(spark, output_dir)
    assert collect_sorted_rows(rejects_df, "msg_offset", "reason") == [
        (2, "null_message")
    ]


def test_batch_job_does_not_overwrite_output(spark, tmp_path):
    with pytest.raises(FileExistsError):
        publishing.publish_feed(messages(spark, app_log()), str(tmp_path))


def test_strict_mode_reports_reject_and_writes_nothing(spark, tmp_path):
    messages_df = messages(spark, app_log(), make_app_log(None)).repartition(1)
    with pytest.raises(Exception, match="rejected as no_request_body at app_log/0/1"):
        publishing.quarantine(messages_df, str(tmp_path / "rejects"), strict=True)
    with pytest.raises(Exception, match="rejected as no_request_body"):
        publishing.publish_feed(
            messages_df, str(tmp_path / "feed"), FeedRules(fail_on_reject=True)
        )
    assert not list(tmp_path.iterdir())


def test_text_source_produces_same_records(spark, tmp_path):
    payloads = [app_log(), make_change_record(), "noise"]
    (tmp_path / "messages.txt").write_text("\n".join(payloads))
    records_df = records.feed_records(read_messages(spark, str(tmp_path), "text"))
    assert_same_rows(records_df, records.feed_records(messages(spark, *payloads)))


def test_safe_event_lines_round_trip(spark, awkward_tables):
    events_df = events.app_events(read_table(spark, awkward_tables, "raw_messages"))
    safe_df = lines.with_event_line(events_df).where("safe")
    parsed_df = lines.with_line_fields(safe_df.select("line")).where("well_formed")
    assert_same_rows(parsed_df.select(*EVENT_FIELDS), safe_df.select(*EVENT_FIELDS))
    assert 0 < safe_df.count() < events_df.count()


@pytest.mark.parametrize(
    "build",
    [
        records.feed_records,
        lambda raw_df: records.feed_records(raw_df, FeedRules(click_page=HOME_PAGE)),
        lambda raw_df: drop_nulls(
            typed_feed(raw_df), "user_id", "post_id", "event_time"
        ),
        lambda raw_df: events.extract_qualified_clicks(raw_df).select(*EVENT_FIELDS),
    ],
    ids=["feed", "strict", "typed", "qualified"],
)
def test_payload_is_scanned_parsed_and_split_once(spark, tables, build):
    plan = physical_plan(build(read_table(spark, tables, "raw_messages")))
    assert plan.count("FileScan") == plan.count("from_json(") == 1
    assert len(re.findall(r", &, -1\)", plan)) == 1
    assert "ReadSchema: struct<value:string>" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_route_filter_is_pushed_down_and_rejects_skip_parameter_parsing(spark, tables):
    raw_df = read_table(spark, tables, "raw_messages")
    assert "StringContains(value,__action)" in physical_plan(
        records.extract_apply_records(raw_df)
    )
    assert "split(" not in physical_plan(
        records.select_rejects(records.classify_messages(raw_df))
    )
