"""Parse app logs and extract six-field app events from them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, col, lit

from feedloom.feed import routes
from feedloom.feed.envelopes import with_json_fields
from feedloom.feed.parameters import Param, with_params
from feedloom.functions.clocks import parse_local_time
from feedloom.functions.values import MISSING
from feedloom.operators.columns import with_pushdown_barrier

# The JSON field that holds an app log's request parameters.
BODY_FIELD = "request_body"

# The source request parameter for each app event field.
EVENT_PARAMS = {
    "uuid": Param("device_token"),
    "user_id": Param("dmuser"),
    "time_text": Param("time"),
    "page": Param("dmch", group="dmch"),
    "post_id": Param("post_id", group="dmalog"),
    "atype": Param("atype", group="dmalog"),
}
EVENT_FIELDS = ("uuid", "user_id", "time", "page", "post_id", "atype")

# The parameters that identify the app release that sent a log.
RELEASE_PARAMS = {"platform": Param("platform"), "app_ver": Param("app_ver")}

# The page shown on app launch.
HOME_PAGE = "/jianzhi/index/"


def parse_app_logs(messages: DataFrame) -> DataFrame:
    """Return app log messages with their request parameters in a new ``body`` column."""
    parsed_logs = with_json_fields(
        routes.filter_app_log_messages(messages), {"body": BODY_FIELD}
    )
    return parsed_logs.where("body IS NOT NULL").drop("is_object")


def with_event_fields(
    logs: DataFrame, zone: str = "UTC", extra: Mapping[str, Param] | None = None
) -> DataFrame:
    """Add the event fields, the raw ``time_text`` and any ``extra`` parameters."""
    events = with_params(logs, {**EVENT_PARAMS, **(extra or {})})
    return events.withColumn("time", to_epoch_string("time_text", zone))


def app_events(
    messages: DataFrame, zone: str = "UTC", extra: Mapping[str, Param] | None = None
) -> DataFrame:
    """Return one row per app log, with the message columns and those from ``with_event_fields``.

    ``zone`` is the device time zone. Unused fields are pruned and never computed.
    Apply ``with_pushdown_barrier`` to a field before filtering on it.
    """
    return with_event_fields(parse_app_logs(messages), zone, extra).drop("body")


def to_epoch_string(time_col: str, zone: str = "UTC") -> Column:
    """Convert device-local times to epoch-second strings, or the missing marker if unparseable."""
    return coalesce(parse_local_time(time_col, zone).cast("string"), lit(MISSING))


def drop_missing(events: DataFrame, *fields: str) -> DataFrame:
    """Drop events where any of the given fields equals the missing marker."""
    return with_pushdown_barrier(events, *fields).where(
        ~array_contains(array(*fields), MISSING)
    )


def may_be_real_click(body: Column) -> Column:
    """Build a cheap prefilter that keeps all qualified clicks and avoids parsing most other logs."""
    return body.contains("atype=click")


def is_qualified_click(page: str) -> Column:
    """Check whether an app event is a click action on a post on the given page."""
    return (
        (col("page") == page) & (col("atype") == "click") & (col("post_id") != MISSING)
    )


def extract_qualified_clicks(
    messages: DataFrame, page: str = HOME_PAGE, zone: str = "UTC"
) -> DataFrame:
    """Return the ``app_events`` rows that are click actions on a post on the given page."""
    logs = parse_app_logs(messages).where(may_be_real_click(col("body")))
    events = with_event_fields(logs, zone).drop("body")
    return with_pushdown_barrier(events, "page", "atype", "post_id").where(
        is_qualified_click(page)
    )
