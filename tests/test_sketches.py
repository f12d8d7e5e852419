"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from feedloom.monitoring import feed_quality
from feedloom.plans.behaviour import queries as behaviour
from feedloom.plans.monitoring import queries as monitoring
from tests.comparing import run_reference_sql


@pytest.fixture(params=["large_tables", "awkward_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_post_reach(spark, data_dir):
    sql = """
        SELECT post_id, date_trunc('week', event_date)::DATE AS week,
               count(DISTINCT event_date), count(DISTINCT uuid)
        FROM {{clean_interactions}}
        WHERE click_or_apply = 'click' AND uuid NOTNULL AND post_id NOTNULL AND event_time NOTNULL
        GROUP BY post_id, ROLLUP (week)
    """
    exact_counts = {row[:2]: row[2:] for row in run_reference_sql(data_dir, sql)}
    actual = behaviour.approx_post_reach(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(exact_counts.keys())
    for row in actual:
        days, devices = exact_counts[row[:2]]
        assert (row.days, row.devices) == (
            days,
            pytest.approx(devices, rel=0.05, abs=2),
        )


def test_audience_overlap(spark, data_dir):
    sql = """
        SELECT category, list(user_id) FROM {{user_histories}} JOIN job_posts USING (post_id)
        WHERE category NOTNULL GROUP BY category
    """
    audiences = {
        category: set(users) for category, users in run_reference_sql(data_dir, sql)
    }
    actual = behaviour.approx_audience_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(audiences), 2))
    for row in actual:
        a = audiences[row.category_a]
        b = audiences[row.category_b]
        assert row[2:5] == pytest.approx((len(a), len(b), len(a | b)), rel=0.05, abs=2)
        assert row.users_both == pytest.approx(
            len(a & b), abs=max(2, 0.05 * len(a | b))
        )
        assert 0 <= row.users_both <= min(row.users_a, row.users_b)


def test_delay_quantiles(spark, data_dir):
    sql = """
        SELECT received_at::DATE, click_or_apply, list_sort(list(received - event_time))
        FROM {{typed_feed}} WHERE event_time NOTNULL GROUP BY ALL
    """
    exact_delays = {row[:2]: row[2] for row in run_reference_sql(data_dir, sql)}
    actual = monitoring.approx_delay_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == Counter(exact_delays.keys())
    for row in actual:
        delays = exact_delays[row[:2]]
        assert (row.records, row.min_delay, row.max_delay) == (
            len(delays),
            delays[0],
            delays[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in delays
            assert (
                bisect_right(delays, estimate) >= (quantile - 0.002) * len(delays) - 1
            )
            assert bisect_left(delays, estimate) <= (quantile + 0.002) * len(delays) + 1


def check_heavy_hitters(rows, field, exact_counts):
    total = exact_counts.total()
    estimates = {row.value: row.records for row in rows if row.field == field}
    assert {row.total for row in rows if row.field == field} == {total}
    assert {
        value for value, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for value, estimate in estimates.items():
        assert (
            exact_counts[value] >= 0.001 * total >= abs(estimate - exact_counts[value])
        )


def test_feed_heavy_hitters(spark, tables):
    actual = monitoring.heavy_hitters(spark, tables).collect()
    records = run_reference_sql(
        tables, "SELECT uuid, user_id, post_id FROM {{interaction_feed}}"
    )
    for field, values in zip(("uuid", "user_id", "post_id"), zip(*records)):
        check_heavy_hitters(
            actual, field, Counter(v for v in values if v not in (None, "-"))
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    device_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 331 = 0 THEN 1 WHEN id % 701 = 0 THEN 2 END"
    records_df = spark.range(200_000).selectExpr(
        f"string(coalesce({device_expr}, -id)) AS uuid",
        "'-' AS user_id",
        "string(NULL) AS post_id",
    )
    actual = feed_quality.find_heavy_hitters(records_df).collect()
    check_heavy_hitters(
        actual, "uuid", Counter(records_df.toArrow()["uuid"].to_pylist())
    )
    assert sorted(row.value for row in actual) == ["0", "1"]
