"""Individual feed pipeline stages, plus event file export and import."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedloom.feed import changes, events, lines, parameters, records, routes
from feedloom.feed.events import EVENT_FIELDS, EVENT_PARAMS, HOME_PAGE, RELEASE_PARAMS
from feedloom.feed.parameters import Param
from feedloom.jobs.event_files import Backfill, export_event_lines
from feedloom.plans.inputs import raw_messages
from feedloom.sources.scratch import create_scratch_folder
from feedloom.sources.tables import POSITION_COLUMNS, read_table

_EVENT_COLUMNS = (*POSITION_COLUMNS, "received_at", *EVENT_FIELDS)

# Parameters that analysts often need but that are not part of the app event schema.
EXTRA_PARAMS = {
    **RELEASE_PARAMS,
    "kw": Param("kw"),
    "device_token": Param("device_token"),
    "pn": Param("pn", group="dmch"),
    "city": Param("city", group="dmch"),
    "pos": Param("pos", group="dmalog"),
    "ranker": Param("ranker", group="dmalog"),
}


def route_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparsed messages routed as app logs."""
    return routes.filter_app_log_messages(raw_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, "value"
    )


def route_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparsed messages routed as CDC records."""
    return routes.filter_change_messages(raw_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, "value"
    )


def filter_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparsed CDC messages whose payload mentions an insert."""
    return routes.filter_insert_messages(raw_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, "value"
    )


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the device, user, time, page, post and action from each app log."""
    return events.app_events(raw_messages(spark, data_dir)).select(*_EVENT_COLUMNS)


def qualified_clicks(
    spark: SparkSession, data_dir: str, page: str = HOME_PAGE
) -> DataFrame:
    """Return the app events that qualify as post clicks on ``page``."""
    return events.extract_qualified_clicks(raw_messages(spark, data_dir), page).select(
        *_EVENT_COLUMNS
    )


def nested_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each app log into one row per scalar parameter or group field."""
    return parameters.explode_nested_params(
        _read_app_logs(spark, data_dir), POSITION_COLUMNS
    )


def flat_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each app log into one row per top-level parameter, keeping its full value."""
    return parameters.explode_flat_params(
        _read_app_logs(spark, data_dir), POSITION_COLUMNS
    )


def param_columns(
    spark: SparkSession, data_dir: str, params: Mapping[str, Param] = EXTRA_PARAMS
) -> DataFrame:
    """Extract the given parameters and group fields from each app log as columns."""
    return parameters.with_params(_read_app_logs(spark, data_dir), params).select(
        *POSITION_COLUMNS, *params
    )


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app log's time string and its epoch seconds parsed as UTC and Shanghai time."""
    time_col = "time_text"
    logs = parameters.with_params(
        _read_app_logs(spark, data_dir), {time_col: EVENT_PARAMS[time_col]}
    )
    return logs.select(
        *POSITION_COLUMNS,
        time_col,
        events.to_epoch_string(time_col, "UTC").alias("epoch_utc"),
        events.to_epoch_string(time_col, "Asia/Shanghai").alias("epoch_shanghai"),
    )


def change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CDC records into string columns and flag those the feed treats as applications."""
    return changes.parse_change_records(raw_messages(spark, data_dir)).drop(
        "msg_key", "value"
    )


def click_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's click records."""
    return records.extract_click_records(raw_messages(spark, data_dir))


def apply_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's application records."""
    return records.extract_apply_records(raw_messages(spark, data_dir))


def union_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the click and application records, scanning the input separately for each."""
    messages = raw_messages(spark, data_dir)
    return records.union_routes(messages, messages)


def event_lines_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export app events as TSV and return each line with a flag for whether it was exportable."""
    path = f"{create_scratch_folder(spark, 'export')}/events"
    return export_event_lines(app_events(spark, data_dir), path)


def event_lines_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each input event line into six fields and flag whether it is well formed."""
    return lines.import_lines(read_table(spark, data_dir, "event_lines")).drop("line")


def event_lines_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill clicks from well-formed historical event lines and return the published messages."""
    backfill = Backfill(spark, create_scratch_folder(spark, "backfill"))
    backfill.load(read_table(spark, data_dir, "event_lines"))
    return backfill.messages()


def _read_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.parse_app_logs(raw_messages(spark, data_dir))
