"""App version adoption and A/B test results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from feedloom.feed.events import RELEASE_PARAMS, app_events, drop_missing
from feedloom.feed.parameters import Param
from feedloom.operators.joins import lookup_join, with_group_total
from feedloom.operators.ranking import top_k
from feedloom.sources.scratch import materialize
from feedloom.sources.tables import POSITION_COLUMNS

# Apps enrolled in an A/B test send parameters such as ``trial=banner@arm=a``.
_TRIAL_PARAMS = {
    "trial": Param("trial", group="trial"),
    "arm": Param("arm", group="trial"),
}

# Default control arm names, in priority order.
CONTROL_NAMES = ("control", "a")


def release_adoption(messages: DataFrame) -> DataFrame:
    """Return daily device counts per app version and their ``share`` of the platform's devices.

    Each device is counted once per day, under the version in its latest message, so same-day
    upgrades and highly active devices do not bias the shares.
    """
    events = drop_missing(app_events(messages, extra=RELEASE_PARAMS), "uuid")
    dated_events = events.withColumn("received_date", col("received_at").cast("date"))
    latest_first = [desc(column) for column in ("received_at", *POSITION_COLUMNS)]
    versions = (
        top_k(dated_events, ["received_date", "uuid"], latest_first, 1)
        .groupBy("received_date", *RELEASE_PARAMS)
        .agg(count("*").alias("devices"))
    )
    totals = with_group_total(
        versions, ["received_date", "platform"], "devices", "all_devices"
    )
    return totals.selectExpr(*versions.columns, "devices / all_devices AS share")


def trial_results(
    messages: DataFrame, control: Sequence[str] = CONTROL_NAMES
) -> DataFrame:
    """Compute the device-level click rate of each A/B test arm and compare it with the control.

    The control arm is the first name in ``control`` present in the test; if there is none, ``lift``
    and ``z_score`` are null. Devices are the unit of assignment, so each is counted once and those
    seen in multiple arms are excluded. ``z_score`` comes from a pooled two-proportion z-test; an
    absolute value above about 2 indicates statistical significance.
    """
    events = drop_missing(
        app_events(messages, extra=_TRIAL_PARAMS), "uuid", *_TRIAL_PARAMS
    )
    arms = materialize(
        events.groupBy("trial", "uuid")
        .agg(
            expr("IF(min(arm) = max(arm), min(arm), NULL) AS arm"),
            expr("bool_or(atype = 'click') AS clicked"),
        )
        .where("arm IS NOT NULL")
        .groupBy("trial", "arm")
        .agg(count("*").alias("devices"), count_if("clicked").alias("clickers"))
    )
    control_names = [control] if isinstance(control, str) else list(control)
    priority = array_position(lit(control_names), col("arm"))
    controls = top_k(arms.where(priority > 0), ["trial"], [priority], 1)
    controls = controls.select("trial", struct("*").alias("control"))

    lift = expr("clickers / devices - control.clickers / control.devices")
    pooled_rate = expr("(clickers + control.clickers) / (devices + control.devices)")
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * expr("1 / devices + 1 / control.devices")
    )
    is_treatment = expr("arm != control.arm")
    return lookup_join(arms, controls, ["trial"], "left").select(
        *arms.columns,
        expr("clickers / devices AS click_rate"),
        when(is_treatment, lift).alias("lift"),
        when(is_treatment, try_divide(lift, std_error)).alias("z_score"),
    )
