"""Test lenient timestamp parsing and conversions between epoch seconds, dates and timestamps."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from feedloom.functions import clocks, times
from feedloom.functions.values import parse_id, try_url_decode
from feedloom.sources.tables import create_small_df

NOON_EPOCH_SECONDS = 1527854400

LOCAL_TIMES = {
    "2018-06-01 12:00:00": NOON_EPOCH_SECONDS,
    "2018-06-01 12:00:00.987": NOON_EPOCH_SECONDS,
    "2018-06-01 12:00:00+08:00": NOON_EPOCH_SECONDS,
    " 2018-06-01  12:00:00": NOON_EPOCH_SECONDS,
    "2018-\t6- 1 12:0:0 and 99999999999999999999 more": NOON_EPOCH_SECONDS,
    "2018-06-01 12:00:001": NOON_EPOCH_SECONDS + 1,
    "2018-6-1 2:3:4": 1527818584,
    "2018-02-30 00:00:00": 1519948800,
    "2018-13-01 00:00:00": 1546300800,
    "2018-06-00 00:00:00": 1527724800,
    "2018-06-01 24:00:00": 1527897600,
    "2018-06-01 11:59:60": NOON_EPOCH_SECONDS,
    "1969-12-31 23:59:59": -1,
    # This time falls in a daylight saving gap in the session time zone.
    "2024-03-10 02:30:00": 1710037800,
    "2018-06-01 12:00:00000": None,
    "2018-06-01T12:00:00": None,
    "2018-06-01+12:00:00": None,
    "2018-06-01%2012%3A00%3A00": None,
    "２０１８-06-01 12:00:00": None,
    "2018-06-01": None,
    "1527854400": None,
    "-": None,
    "": None,
    None: None,
}


def evaluate(spark, inputs, column, input_type="string"):
    df = create_small_df(
        spark, [(value,) for value in inputs], f"input {input_type}"
    ).repartition(1)
    return dict(df.select("input", column).collect())


def test_parse_local_time(spark):
    assert evaluate(spark, LOCAL_TIMES, clocks.parse_local_time("input")) == LOCAL_TIMES


@pytest.mark.parametrize(
    "zone, hours", [("Asia/Shanghai", 8), ("America/New_York", -4)]
)
def test_parse_local_time_uses_given_time_zone(spark, zone, hours):
    inputs = ["2018-06-01 12:00:00", "2018-5-32 12:0:0"]
    actual = evaluate(spark, inputs, clocks.parse_local_time("input", zone))
    assert set(actual.values()) == {NOON_EPOCH_SECONDS - hours * times.HOUR}


def test_parse_local_time_handles_extreme_field_values(spark):
    inputs = ["0-0-0 0:0:0", "0000-00-00 00:00:00", "9999-9999-9999 9999:9999:9999"]
    actual = evaluate(spark, inputs, clocks.parse_local_time("input", "Asia/Shanghai"))
    assert None not in actual.values()


def test_parse_event_time_requires_positive_value_of_at_most_ten_digits(spark):
    expected = {
        "1": 1,
        "0000000001": 1,
        "9999999999": 9999999999,
        "2018-06-01 12:00:00": NOON_EPOCH_SECONDS,
        **dict.fromkeys(["0", "-1", "10000000000", " 1", "1\n", "1970-01-01 00:00:00"]),
        "2300-01-01 00:00:00": None,
    }
    assert evaluate(spark, expected, clocks.parse_event_time("input")) == expected


def test_parse_id_accepts_up_to_eighteen_ascii_digits(spark):
    expected = {"0": 0, "007": 7, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(
        ["1" * 19, "", "-1", "+1", "1.0", " 1", "1\n", "１", None]
    )
    assert evaluate(spark, expected, parse_id(col("input"))) == expected


def test_try_url_decode_decodes_once_and_returns_null_for_malformed_escapes(spark):
    expected = {
        "a+b%3a%3A": "a b::",
        "%2520": "%20",
        "%C3%A9": "é",
        "%": None,
        "%+1": None,
    }
    assert evaluate(spark, expected, try_url_decode(col("input"))) == expected


def test_epoch_seconds_round_down(spark):
    expected = {
        datetime(1970, 1, 1, 0, 0, 1, 999_999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 1): -1,
        datetime(2024, 3, 10, 2, 30): 1710037800,
    }
    assert (
        evaluate(spark, expected, times.to_epoch(col("input")), "timestamp_ntz")
        == expected
    )


def test_weeks_start_on_monday_in_utc(spark):
    monday = times.epoch_second(datetime(2024, 3, 4))
    expected = {
        monday - 1: date(2024, 2, 26),
        monday: date(2024, 3, 4),
        1: date(1969, 12, 29),
    }
    week_start = times.week_start(times.to_date(col("input")))
    assert evaluate(spark, expected, week_start, "bigint") == expected
