"""Builders for synthetic test messages and DataFrames."""

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedloom.feed.events import HOME_PAGE
from feedloom.feed.interactions import INTERACTION_SCHEMA, with_event_date
from feedloom.functions.times import epoch_second
from feedloom.sources.tables import MESSAGE_SCHEMA, SCHEMAS, create_small_df

# A Monday at midnight, in epoch seconds.
MONDAY = epoch_second(datetime(2024, 3, 4))


def moment(epoch_seconds: float) -> datetime:
    """Convert epoch seconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


def make_app_log(request_body: str | None) -> str:
    """Build an app log payload with the given request body."""
    return json.dumps({"request_body": request_body})


def app_log(
    device="d", user=7, post=9, time=MONDAY, atype="click", page=HOME_PAGE, more=""
) -> str:
    """Build a well-formed app log payload."""
    timestamp = time if isinstance(time, str) else moment(time)
    return make_app_log(
        f"device_token={device}&dmuser={user}&time={timestamp}&dmch={page}@pn=1"
        f"&dmalog=@atype={atype}@post_id={post}{more}"
    )


def make_change_record(action="insert", **overrides) -> str:
    """Build a CDC record as JSON, with optional field overrides."""
    defaults = {
        "id": 1,
        "user_id": 7,
        "post_id": 9,
        "status": "sent",
        "create_at": MONDAY,
    }
    return json.dumps({"__action": action, **defaults, **overrides})


def make_feed_message(device="d", user=7, post=9, label="click", time=MONDAY) -> str:
    """Build the JSON payload of a published feed message."""
    fields = {"uuid": device, "user_id": user, "post_id": post, "click_or_apply": label}
    return json.dumps(
        {name: str(value) for name, value in {**fields, "time": time}.items()}
    )


def messages(
    spark: SparkSession, *payloads, received=MONDAY, first_offset=0
) -> DataFrame:
    """Create a DataFrame of raw messages at consecutive offsets in one partition."""
    rows = [
        ("app_log", 0, offset, moment(received), None, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return create_small_df(spark, rows, MESSAGE_SCHEMA)


def archive(spark: SparkSession, *payloads, first_offset=0) -> DataFrame:
    """Create a DataFrame of published feed messages at consecutive offsets in one partition."""
    rows = [
        (0, offset, moment(MONDAY), payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return create_small_df(spark, rows, SCHEMAS["feed_archive"])


def interactions(spark: SparkSession, rows) -> DataFrame:
    """Create an interactions DataFrame from (device, user, post, label, time) tuples."""
    return with_event_date(create_small_df(spark, rows, INTERACTION_SCHEMA))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
