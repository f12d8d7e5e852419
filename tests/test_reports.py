"""Test report queries on small synthetic datasets against hand-computed results."""

from datetime import date
from math import log2, sqrt

import pyarrow.parquet as pq
import pytest

from feedloom.feed.events import HOME_PAGE
from feedloom.functions.times import DAY, HOUR, WEEK
from feedloom.plans.catalog import get_all_queries
from feedloom.sources.tables import SCHEMAS, create_small_df
from tests.building import (
    MONDAY,
    app_log,
    make_change_record,
    make_feed_message,
    make_app_log,
    moment,
)
from tests.comparing import assert_same_rows

T, TODAY = MONDAY, date(2024, 3, 4)
TOPIC_PARTITION = ("app_log", 0)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that writes the given tables to Parquet and runs a query on them."""

    def run_query(query_name, *options, **rows_by_table):
        for table_name, rows in rows_by_table.items():
            arrow_table = create_small_df(spark, rows, SCHEMAS[table_name]).toArrow()
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return get_all_queries()[query_name](spark, str(tmp_path), *options)

    return run_query


def sent(*payloads, at=T, first=0, partition=TOPIC_PARTITION, key=None):
    return [
        (*partition, offset, moment(at), key, value)
        for offset, value in enumerate(payloads, first)
    ]


def archived(*payloads):
    return [
        (0, offset, moment(T + offset), value) for offset, value in enumerate(payloads)
    ]


def click(delay=0, device="d", user=7, post=9):
    return make_feed_message(device, user, post, "click", T + delay)


def apply(delay=0, user=7, post=9):
    return make_feed_message("-", user, post, "apply", T + delay)


def posts(*specs):
    return [
        (post, 1, city, category, "title", None, None, None, None)
        for post, city, category in specs
    ]


def commits(group, *offsets):
    return [
        (group, *TOPIC_PARTITION, offset, moment(T + n))
        for n, offset in enumerate(offsets)
    ]


def test_search_terms(report):
    keywords = ["c++", "c%2B%2B", "C", "night+shift", "Night%20%20shift", "100%", "%20"]
    logs = [app_log(atype="show", more=f"&kw={keyword}") for keyword in keywords]
    actual_df = report(
        "search_terms", raw_messages=sent(*logs, app_log("e", more="&kw=c++"))
    )
    expected = [("c++", 2, 3, 2, 2, 1, 0.5), ("night shift", 2, 2, 1, 2, 0, 0.0)]
    assert_same_rows(
        actual_df, [*expected, *((term, 1, 1, 1, 1, 0, 0.0) for term in ("c", "100%"))]
    )


@pytest.mark.parametrize(
    "options, treated, sign", [((), "banner", 1), (["banner"], "control", -1)]
)
def test_trial_results(report, options, treated, sign):
    devices = [*zip("abx", ["click"] * 3, ["banner"] * 3)]
    devices += zip("cdx", ["click", "show", "show"], ["control"] * 3)
    logs = [
        app_log(d, atype=atype, more=f"&trial=t@arm={arm}") for d, atype, arm in devices
    ]
    actual_df = report("trial_results", *options, raw_messages=sent(*logs, logs[0]))
    effect_stats = {treated: (sign * 0.5, sign * 0.5 / sqrt(0.75 * 0.25))}
    arms = [("t", "banner", 2, 2, 1.0), ("t", "control", 2, 1, 0.5)]
    assert_same_rows(
        actual_df, [arm + effect_stats.get(arm[1], (None, None)) for arm in arms]
    )


def test_response_curves(report):
    changes = [make_change_record(id=n, modify_at=T) for n in (1, 2, 3)]
    changes += [
        make_change_record(id=4, status="Sent", modify_at=T),
        make_change_record("update", id=1, status="seen", modify_at=T + HOUR - 1),
        make_change_record("delete", id=2, status="seen", modify_at=T + HOUR),
        make_change_record("update", id=3, status="hired", modify_at=T + 2 * HOUR),
    ]
    actual_df = report(
        "response_curves", raw_messages=sent(*changes), job_posts=posts((9, "a", "x"))
    )
    steps = [(0, 4, 1, 0.75), (1, 3, 0, 0.75), (2, 2, 1, 0.375), (14 * 24, 1, 0, 0.375)]
    assert_same_rows(actual_df, [("x", *step) for step in steps])


def test_release_adoption(report):
    logs = [
        app_log(d, more=f"&platform=ios&app_ver={v}")
        for d, v in zip("aabcd-", "122211")
    ]
    actual_df = report("release_adoption", raw_messages=sent(*logs))
    assert_same_rows(
        actual_df, [(TODAY, "ios", "1", 1, 0.25), (TODAY, "ios", "2", 3, 0.75)]
    )


def test_salvaged_clicks(report):
    log = app_log(post=1234)
    actual_df = report(
        "salvaged_clicks", raw_messages=sent(log, log[:-1], log[:-4], log[:60])
    )
    expected = [(1, True, "d", "7", "1234"), (2, False, "d", "7", "-")]
    assert_same_rows(
        actual_df, [(*TOPIC_PARTITION, *row, "click", str(T)) for row in expected]
    )


def test_republished_runs(report):
    actual_df = report(
        "republished_runs", feed_archive=archived(*"abcdabcxab", None, None)
    )
    assert_same_rows(actual_df, [(0, 4, 6, 3, moment(T), moment(T + 4))])


def test_clock_skew_and_corrected_times(report):
    skews = {
        "fast": [0, 100, 120, 121, 200, 900],
        "borderline": [120] * 5,
        "rare": [999] * 4,
    }
    logs = sent(
        *(app_log(d, time=T + skew) for d in skews for skew in skews[d]), at=T + 0.9
    )
    assert_same_rows(
        report("device_clock_skew", raw_messages=logs), [("fast", 6, 120.5, 0, 900)]
    )
    corrected_df = report("corrected_event_times").select(
        "msg_offset", "corrected_time"
    )
    assert_same_rows(corrected_df, enumerate([T - 120, T - 20, T, T, T, T]))


def test_device_sessions(report):
    rows = [
        click(),
        click(),
        click(1799, user="-", post=1),
        click(3599),
        click(5, "-"),
        apply(9),
    ]
    actual_df = report("device_sessions", feed_archive=archived(*rows))
    assert_same_rows(
        actual_df,
        [("d", 1, T, T + 1799, 2, 2, 1), ("d", 2, T + 3599, T + 3599, 1, 1, 1)],
    )


def test_apply_attribution(report):
    rows = [
        click(0, "b"),
        click(0, "a"),
        click(0, "-"),
        apply(-1),
        apply(WEEK),
        apply(WEEK + 1),
    ]
    unattributed = [(7, 9, T + delay, 0, None, None, None) for delay in (-1, WEEK + 1)]
    actual_df = report("apply_attribution", feed_archive=archived(*rows))
    assert_same_rows(actual_df, [(7, 9, T + WEEK, 3, T, "a", WEEK), *unattributed])


def test_anonymous_click_owners(report):
    rows = [click(0, user=5), click(0, user=4), click(20, user=1)]
    rows += [click(delay, user="-") for delay in (10, 1820, 1821)]
    owners = [(T + 10, 9, 4, -10), (T + 1820, 9, 1, -1800), (T + 1821, 9, None, None)]
    actual_df = report("anonymous_click_owners", feed_archive=archived(*rows))
    assert_same_rows(actual_df, [("d", *owner) for owner in owners])


def test_crawler_devices(report):
    rows = [click(n, device, post=n) for device in ("bot", "slow") for n in range(29)]
    rows += [click(59, "bot"), click(60, "slow")]
    actual_df = report("crawler_devices", feed_archive=archived(*rows))
    assert_same_rows(actual_df, [("bot", 30, T, 30, 29, 1, 0.5)])


def test_active_users(report):
    rows = [click(day * DAY, user=user) for user, day in enumerate([0, 6, 7, 28])]
    actual_df = report(
        "active_users", feed_archive=archived(*rows, apply(7 * DAY, user=1))
    )
    counts_by_day = {
        0: (1, 1, 1, 1, 0),
        6: (1, 2, 2, 1, 0),
        7: (2, 2, 3, 1, 1),
        28: (1, 1, 3, 1, 0),
    }
    assert_same_rows(
        actual_df,
        [(moment(T + day * DAY).date(), *counts_by_day[day]) for day in counts_by_day],
    )


def test_retention_cohorts(report):
    rows = [
        click(0, user=1),
        click(WEEK - 1, user=2),
        apply(2 * WEEK, user=2),
        click(-1, user=3),
    ]
    expected = [
        (TODAY, 0, 2, 2, 1.0),
        (TODAY, 2, 1, 2, 0.5),
        (date(2024, 2, 26), 0, 1, 1, 1.0),
    ]
    assert_same_rows(
        report("retention_cohorts", feed_archive=archived(*rows)), expected
    )


def test_user_post_scores(report):
    rows = [click(-WEEK), apply(-2 * WEEK), click(0), click(-41 * WEEK, post=1)]
    actual_df = report("user_post_scores", feed_archive=archived(*rows))
    assert_same_rows(
        actual_df, [(7, 9, 1, 1, T - WEEK, 1.75), (7, 1, 1, 0, T - 41 * WEEK, 0.0)]
    )


def test_user_profiles(report):
    rows = [
        click(post=1),
        apply(DAY, post=2),
        click(post=3),
        make_feed_message("-", 8, "-", time="-"),
    ]
    job_posts = posts((1, "a", "b"), (2, "a", "Z"), (3, "a", None))
    actual_df = report(
        "user_profiles", feed_archive=archived(*rows), job_posts=job_posts
    )
    expected = [
        (7, 2, 1, 3, 1, 2, T, T + DAY, "Z"),
        (8, 1, 0, 0, 0, 0, None, None, None),
    ]
    assert_same_rows(actual_df, expected)


def test_market_rollup(report):
    rows = archived(
        click(post=1), click(post=1, user=8), apply(post=1), apply(post=404)
    )
    actual_df = report(
        "market_rollup", feed_archive=rows, job_posts=posts((1, "a", "x"))
    )
    levels = {"city_category": ("a", "x"), "city": ("a", None), "category": (None, "x")}
    expected = [(level, *group, 2, 1, 2, 1, 0.5) for level, group in levels.items()]
    expected += [(level, None, None, 0, 1, 1, 1, None) for level in levels]
    assert_same_rows(actual_df, [*expected, ("total", None, None, 2, 2, 2, 2, 1.0)])


def test_top_posts_by_city(report):
    rows = archived(
        *(click(post=n) for n in range(13)), apply(post=11), click(user=8, post=10)
    )
    job_posts = posts(*((n, "a", "x") for n in range(12)), (12, None, "x"))
    actual_df = report("top_posts_by_city", feed_archive=rows, job_posts=job_posts)
    top_posts = [
        (11, "title", 1, 1),
        (10, "title", 0, 2),
        *((n, "title", 0, 1) for n in range(8)),
    ]
    assert_same_rows(
        actual_df, [("a", TODAY, rank, *post) for rank, post in enumerate(top_posts, 1)]
    )


def test_listing_funnel(report):
    logs = [app_log(user=user, atype="show") for user in (1, 2, 3, 4)]
    logs += [app_log(user=1), app_log(user=2), app_log(user=3, time=T - 1)]
    logs += [
        make_change_record(user_id=user, create_at=T + DAY + user - 1)
        for user in (1, 2)
    ]
    actual_df = report(
        "listing_funnel", raw_messages=sent(*logs, app_log(atype="show", page="/b"))
    )
    assert_same_rows(
        actual_df, [(HOME_PAGE, 4, 2, 1, 0.5, 0.5), ("/b", 1, 0, 0, 0.0, None)]
    )


def test_page_transitions(report):
    visits = [(0, "/b"), (0, "/a"), (0, "/a"), (1799, "/b"), (3599, "/a")]
    logs = [app_log(time=T + delay, page=page) for delay, page in visits]
    expected = [
        (page, next_page, 1, 1, 0.5)
        for page in ("/a", "/b")
        for next_page in ("/b", None)
    ]
    assert_same_rows(report("page_transitions", raw_messages=sent(*logs)), expected)


def test_message_routes(report):
    logs = sent(
        None, "", "xxaction", "request_body", "__action InSeRt", "__action request_body"
    )
    routes = [
        ("null_message", 1, 0),
        ("neither", 2, 0),
        ("app_log", 1, 0),
        ("both", 1, 0),
    ]
    expected = [
        ("app_log", TODAY, *route) for route in [*routes, ("change_record", 1, 1)]
    ]
    assert_same_rows(report("message_routes", raw_messages=logs), expected)


def test_offset_gaps(report):
    logs = (
        sent(None, "", first=5)
        + sent("", first=8, at=T + 1)
        + sent("", first=10**5, at=T + 2)
    )
    gaps = [
        (7, 7, 1, moment(T), moment(T + 1)),
        (9, 99_999, 99_991, moment(T + 1), moment(T + 2)),
    ]
    assert_same_rows(
        report("offset_gaps", raw_messages=logs),
        [(*TOPIC_PARTITION, *gap) for gap in gaps],
    )


def test_redelivered_messages(report):
    dual_route_msg = make_change_record(request_body="dmuser=1")
    logs = sent(
        dual_route_msg, dual_route_msg, "noise", "noise", app_log(), at=T + 9
    ) + sent(dual_route_msg, first=5)
    actual_df = report("redelivered_messages", raw_messages=logs)
    assert_same_rows(actual_df, [(*TOPIC_PARTITION, 5, 3, moment(T), moment(T + 9), 4)])


def test_hourly_volume_alerts(report):
    volumes = enumerate([4, 4, 4, 8, 1, 0, 9])
    logs = [
        row
        for day, n in volumes
        for row in sent(*[""] * n, at=T + day * DAY, first=10 * day)
    ]
    actual = report("hourly_volume_alerts", raw_messages=logs).collect()
    midnight_rows = [row[2:] for row in sorted(actual) if row.hour_start.hour == 0]
    expected_with_baseline = [
        (8, 4, "none"),
        (1, 4, "none"),
        (0, 4, "low"),
        (9, 4, "high"),
    ]
    assert (
        len(actual) == 6 * 24 + 1
        and midnight_rows == [(4, None, "none")] * 3 + expected_with_baseline
    )


def test_partition_load(report):
    logs = sent("é", key="a") + sent(None, key="B", first=1) + sent("x", first=2)
    actual_df = report(
        "partition_load", raw_messages=logs + sent("", partition=("app_log", 1))
    )
    expected = [
        (*TOPIC_PARTITION, 3, 3, 0.75, 2, "B", 1),
        ("app_log", 1, 1, 0, 0.25, 0, None, 0),
    ]
    assert_same_rows(actual_df, expected)


def test_consumer_lag_and_rewinds(report):
    offset_commits = commits("old", 4) + commits("slow", 21, 6) + commits("done", 21)
    offset_commits.append(("lost", "gone", 0, 1, moment(T)))
    logs = sent("", "", first=5) + sent("", first=20, at=T - 1)
    lags = [
        ("old", 4, 3, "expired"),
        ("slow", 6, 2, "behind"),
        ("lost", None, 3, "no_offset"),
    ]
    expected = [
        (group, *TOPIC_PARTITION, offset, 21, lag, moment(T - 1), state)
        for group, offset, lag, state in lags
    ]
    actual_df = report(
        "consumer_lag", raw_messages=logs, offset_commits=offset_commits * 2
    )
    assert_same_rows(
        actual_df, [*expected, ("done", *TOPIC_PARTITION, 21, 21, 0, None, "caught_up")]
    )
    assert_same_rows(
        report("offset_rewinds"), [("slow", *TOPIC_PARTITION, moment(T + 1), 21, 6, 2)]
    )


def test_field_completeness(report):
    logs = sent(
        app_log(), app_log(time="soon"), app_log(user=""), make_app_log("platform=ios")
    )
    expected = [
        (TODAY, "-", "-", 3, 0, 1, 1, 0, 0, 0, 1),
        (TODAY, "ios", "-", *[1] * 7, 0),
    ]
    assert_same_rows(report("field_completeness", raw_messages=logs), expected)


def test_param_catalog(report):
    logs = sent(make_app_log("a=1&old"), make_app_log("a=1")) + sent(
        make_app_log("a&g=x@k=2"), at=T + DAY, first=2
    )
    next_day = date(2024, 3, 5)
    expected = [("a", None, 3, 1, 1, TODAY, next_day, False, False)]
    expected += [("old", None, 1, 1, 0, TODAY, TODAY, False, True)]
    expected += [
        ("g", field, 1, 0, 1, next_day, next_day, True, False) for field in "gk"
    ]
    assert_same_rows(report("param_catalog", raw_messages=logs), expected)


def test_false_applies(report):
    logs = sent(
        make_change_record("INSERT"),
        make_change_record("insert "),
        make_change_record("update"),
        make_change_record(None, note="Insert"),
    )
    expected = [
        (*TOPIC_PARTITION, offset, action, "7", "9", str(T))
        for offset, action in [(1, "insert "), (3, None)]
    ]
    assert_same_rows(report("false_applies", raw_messages=logs), expected)


def test_apply_reconciliation(report):
    created_at_by_user = {1: T, 3: T, 4: T - 1, 5: T, 6: None}
    applications = [
        (user, user, 9, "sent", time, None, None)
        for user, time in created_at_by_user.items()
    ]
    rows = archived(*(apply(user=user) for user in (1, 2, 3, 3)))
    actual_df = report(
        "apply_reconciliation", feed_archive=rows * 2, applications=applications
    )
    expected = [(1, 1, 1, "matched"), (2, 0, 1, "not_stored"), (3, 1, 2, "repeated")]
    expected += [(4, 1, 0, "before_archive"), (5, 1, 0, "lost")]
    assert_same_rows(actual_df.drop("post_id", "create_at"), expected)


def test_change_log_audit(report):
    logs = sent(
        make_change_record("delete", modify_at=30),
        make_change_record("update", id=2, modify_at=30),
    )
    late_changes = [
        make_change_record(modify_at=10),
        make_change_record("delete", modify_at=20),
    ]
    late_changes.append(make_change_record("update", id=2, modify_at=5))
    same_arrival_changes = [
        make_change_record("update", id=3, modify_at=2),
        make_change_record(id=3, modify_at=1),
    ]
    logs += sent(*late_changes, *same_arrival_changes, at=T + 1, first=2)
    expected = [(2, "revives", 1, "insert", 10, 30), (3, "stale", 1, "delete", 20, 30)]
    expected += [
        (4, "stale", 2, "update", 5, 30),
        (4, "no_insert", 2, "update", 5, None),
    ]
    actual_df = report("change_log_audit", raw_messages=logs, applications=[])
    assert_same_rows(actual_df, [(*TOPIC_PARTITION, *finding) for finding in expected])


def test_feed_handover_with_idle_partition_produces_no_duplicates(report):
    idle_partition = ("db_change", 0)
    logs = sent(app_log(), None, first=5) + sent(app_log(), at=T + WEEK, first=9)
    logs += sent(make_change_record(), at=T + WEEK, first=3, partition=idle_partition)
    actual_df = report(
        "feed_handover", raw_messages=logs, offset_commits=commits("feed_shadow", 6)
    )
    first_run = [
        (1, *TOPIC_PARTITION, 0, 7, 2, 1, 0),
        (1, *idle_partition, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(
        actual_df,
        [
            *first_run,
            (2, *TOPIC_PARTITION, 7, 10, 1, 1, 0),
            (2, *idle_partition, 0, 4, 1, 0, 1),
        ],
    )


def test_recommendation_backtest(report):
    rows = archived(
        *(click(user=user, post=post) for user, post in [(1, 1), (2, 2), (3, 3)])
    )
    logs = sent(
        *(app_log(user=user, post=post) for user in (1, 99) for post in (1, 3, 404))
    )
    job_posts = posts(*((post, "a", "x") for post in (1, 2, 3)))
    actual_df = report(
        "recommendation_backtest",
        feed_archive=rows,
        job_posts=job_posts,
        raw_messages=logs,
    )
    expected_popular = ("popular", "click", 1, 2, 1.0, 0.5, 1 / (log2(3) + 1))
    assert_same_rows(
        actual_df, [expected_popular, ("similar", "click", 1, 0, 0.0, 0.0, 0.0)]
    )
