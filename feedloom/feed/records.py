"""Build the interaction feed of click and apply records from mixed raw messages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    format_string,
    isnull,
    lit,
    raise_error,
    when,
)

from feedloom.feed import routes
from feedloom.feed.changes import ACTION_FIELD, parse_change_records, is_action
from feedloom.feed.events import (
    BODY_FIELD,
    app_events,
    is_qualified_click,
    may_be_real_click,
    extract_qualified_clicks,
    with_event_fields,
)
from feedloom.functions import payloads
from feedloom.functions.values import MISSING
from feedloom.operators.columns import with_pushdown_barrier
from feedloom.sources.tables import POSITION_COLUMNS

CLICK = "click"
APPLY = "apply"
IGNORED = "ignored"
REJECT_REASONS = ("null_message", "bad_json", "no_request_body")

RECORD_FIELDS = ("uuid", "user_id", "post_id", "click_or_apply", "time")
RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_FIELDS)

REJECT_FIELDS = (*POSITION_COLUMNS, "received_at", "reason", "value")
REJECT_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, received_at timestamp_ntz,"
    " reason string, value string"
)

# Maps apply record fields to their source fields in the change record.
_APPLY_FIELD_MAPPING = {"user_id": "user_id", "post_id": "post_id", "time": "create_at"}


@dataclass(frozen=True)
class FeedRules:
    """Rules for classifying messages as clicks or applications.

    By default every app log is a click, regardless of its action, and every change record that
    contains "insert" anywhere is an application.

    Attributes:
        zone: The device time zone.
        click_page: If set, only click actions on a post on this page count as clicks.
        true_inserts_only: If set, only change records whose action is an insert are applications.
        fail_on_reject: If set, a message that cannot be processed fails the job.
    """

    zone: str = "UTC"
    click_page: str | None = None
    true_inserts_only: bool = False
    fail_on_reject: bool = False


def classify_messages(messages: DataFrame, rules: FeedRules = FeedRules()) -> DataFrame:
    """Classify messages, returning one row per outcome and at least one row per message.

    ``outcome`` is ``click``, ``apply``, a reject reason, or ``ignored``. The message columns are
    preserved. Clicks and applies include their record fields, and clicks also include the event's
    ``page`` and ``atype``.

    Both routes share one scan and one JSON parse, with no shuffle.
    """
    value = col("value")
    parsed = col("_members")
    outcome = col("outcome")
    json_fields = payloads.members(
        when(expr("_app_log OR _insert"), value),
        [BODY_FIELD, ACTION_FIELD, *_APPLY_FIELD_MAPPING.values()],
    )
    classified = (
        messages.withColumns(
            {
                "_app_log": routes.is_app_log(value),
                "_insert": routes.mentions_insert(value),
            }
        )
        .withColumn("_members", json_fields)
        .withColumn("outcome", explode(_verdicts(rules)))
        .where(outcome.isNotNull())
        .select(
            "*",
            parsed[BODY_FIELD].alias("body"),
            *(
                parsed[source].alias(f"_apply_{field}")
                for field, source in _APPLY_FIELD_MAPPING.items()
            ),
        )
    )
    is_click = outcome == CLICK
    is_apply = outcome == APPLY
    apply_fields = {"uuid": lit(MISSING)} | {
        name: col(f"_apply_{name}") for name in _APPLY_FIELD_MAPPING
    }
    return _with_events(classified, rules).select(
        *messages.columns,
        "outcome",
        *(
            when(is_click, col(field)).when(is_apply, apply_value).alias(field)
            for field, apply_value in apply_fields.items()
        ),
        *(when(is_click, col(name)).alias(name) for name in ("page", "atype")),
    )


def _with_events(classified: DataFrame, rules: FeedRules) -> DataFrame:
    """Add the event fields and mark clicks excluded by the rules as ignored."""
    if rules.click_page is None:
        return with_event_fields(classified, rules.zone)
    body, outcome = col("body"), col("outcome")
    prefiltered = classified.withColumn("body", when(may_be_real_click(body), body))
    is_excluded = (outcome == CLICK) & ~is_qualified_click(rules.click_page)
    events = with_event_fields(prefiltered, rules.zone)
    reclassified = events.withColumn(
        "outcome", when(is_excluded, IGNORED).otherwise(outcome)
    )
    return with_pushdown_barrier(reclassified, "outcome")


def _verdicts(rules: FeedRules) -> Column:
    """Build an array of a message's click, apply and reject/ignored outcomes, each null if absent."""
    parsed = col("_members")
    is_app_log = col("_app_log")
    mentions_insert = col("_insert")
    is_object = payloads.is_object(parsed)
    has_body = parsed[BODY_FIELD].isNotNull()
    is_click = is_app_log & is_object & has_body
    is_apply = mentions_insert & is_object
    if rules.true_inserts_only:
        is_apply &= is_action(parsed[ACTION_FIELD], "insert")

    null_message, bad_json, no_request_body = REJECT_REASONS
    reason = (
        when(isnull("value"), null_message)
        .when((is_app_log | mentions_insert) & ~is_object, bad_json)
        .when(is_app_log & ~has_body, no_request_body)
    )
    if rules.fail_on_reject:
        error_message = format_string(
            "message rejected as %s at %s/%s/%s", reason, *POSITION_COLUMNS
        )
        reason = when(reason.isNotNull(), raise_error(error_message).cast("string"))
    return array(
        when(is_click, CLICK),
        when(is_apply, APPLY),
        coalesce(reason, when(~is_click & ~is_apply, IGNORED)),
    )


def is_record() -> Column:
    """Check whether a ``classify_messages`` row is a click or an apply."""
    return col("outcome").isin(CLICK, APPLY)


def is_reject() -> Column:
    """Check whether a ``classify_messages`` row is a rejected message."""
    return col("outcome").isin(*REJECT_REASONS)


def select_records(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select feed records from ``classify_messages`` output, with the ``keep`` columns first."""
    records = classified.where(is_record()).withColumnRenamed(
        "outcome", "click_or_apply"
    )
    return records.select(*keep, *RECORD_FIELDS)


def select_rejects(classified: DataFrame) -> DataFrame:
    """Select rejects from ``classify_messages`` output, with their position, reason and payload."""
    return (
        classified.where(is_reject())
        .withColumnRenamed("outcome", "reason")
        .select(*REJECT_FIELDS)
    )


def feed_records(
    messages: DataFrame, rules: FeedRules = FeedRules(), keep: Sequence[str] = ()
) -> DataFrame:
    """Extract click and apply records: the ``keep`` columns followed by five string columns.

    Clicks use the missing marker for absent fields. Applies have no device, use null for absent
    fields, and take their time from the change record's raw ``create_at``.
    """
    return select_records(classify_messages(messages, rules), keep)


def extract_click_records(
    messages: DataFrame, rules: FeedRules = FeedRules(), keep: Sequence[str] = ()
) -> DataFrame:
    """Extract only the ``feed_records`` clicks, pushing the app-log filter down to the scan."""
    if rules.click_page is None:
        events = app_events(messages, rules.zone)
    else:
        events = extract_qualified_clicks(messages, rules.click_page, rules.zone)
    return events.withColumn("click_or_apply", lit(CLICK)).select(*keep, *RECORD_FIELDS)


def extract_apply_records(
    messages: DataFrame, rules: FeedRules = FeedRules(), keep: Sequence[str] = ()
) -> DataFrame:
    """Extract only the ``feed_records`` applies, without parsing app logs."""
    inserts = parse_change_records(routes.filter_insert_messages(messages))
    if rules.true_inserts_only:
        inserts = inserts.where(is_action(col("action"), "insert"))
    fields = {field: col(source) for field, source in _APPLY_FIELD_MAPPING.items()}
    fields |= {"uuid": lit(MISSING), "click_or_apply": lit(APPLY)}
    return inserts.withColumns(fields).select(*keep, *RECORD_FIELDS)


def union_routes(
    app_logs: DataFrame, changes: DataFrame, rules: FeedRules = FeedRules()
) -> DataFrame:
    """Union clicks from ``app_logs`` with applies from ``changes``, unordered and with duplicates."""
    return extract_click_records(app_logs, rules).unionByName(
        extract_apply_records(changes, rules)
    )


def to_messages(records: DataFrame) -> DataFrame:
    """Serialize feed records as keyless JSON messages in a single ``value`` column."""
    return records.select(payloads.message(*RECORD_FIELDS).alias("value"))
