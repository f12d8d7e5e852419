"""A click model that separates post attractiveness from listing page position bias."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, least

from feedloom.feed.events import app_events
from feedloom.feed.interactions import drop_nulls
from feedloom.feed.parameters import Param
from feedloom.functions.values import parse_id
from feedloom.operators.columns import with_pushdown_barrier
from feedloom.operators.joins import RepeatedLookup, lookup_join
from feedloom.sources.scratch import materialize, release

_EXPOSURE_KEYS = ("post_id", "pn")


def count_listing_exposures(messages: DataFrame) -> DataFrame:
    """Count ``shows`` and ``clicks`` per post and listing page ``pn``, capping clicks at shows."""
    events = app_events(messages, extra={"pn": Param("pn", group="dmch")})
    parsed = events.select(
        *(parse_id(col(name)).alias(name) for name in _EXPOSURE_KEYS), "atype"
    )
    is_impression = col("atype") == "show"
    is_click = col("atype") == "click"
    return (
        drop_nulls(with_pushdown_barrier(parsed, *parsed.columns), *_EXPOSURE_KEYS)
        .where(is_impression | is_click)
        .groupBy(*_EXPOSURE_KEYS)
        .agg(count_if(is_impression).alias("shows"), count_if(is_click).alias("clicks"))
        .where("shows > 0")
        .withColumn("clicks", least("clicks", "shows"))
    )


def estimate_position_bias(exposures: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate a ``weight`` per post (attractiveness) and listing page (examination probability).

    In the position-based click model, a user clicks a post if they examine it and find it
    attractive. Expectation-maximization apportions each unclicked impression between both factors.
    """
    exposures = materialize(exposures)
    joined = exposures.selectExpr("*", "0.5D AS appeal", "0.5D AS attention")
    with RepeatedLookup(exposures, ["post_id"]) as post_lookup:
        weights = materialize(_update_weights(joined))
        for _ in range(iterations - 1):
            post_weights = weights.where("kind = 'post'").selectExpr(
                "id AS post_id", "weight AS appeal"
            )
            page_weights = weights.where("kind = 'pn'").selectExpr(
                "id AS pn", "weight AS attention"
            )
            joined = lookup_join(post_lookup.join(post_weights), page_weights, ["pn"])
            previous_weights, weights = weights, materialize(_update_weights(joined))
            release(previous_weights)
    release(exposures)
    return weights


def _update_weights(exposures: DataFrame) -> DataFrame:
    def expected_count_expr(factor: str, other_factor: str) -> str:
        unclicked = f"(shows - clicks) * {factor} * (1 - {other_factor}) / (1 - {factor} * {other_factor})"
        return f"clicks + IF(clicks = shows, 0, {unclicked})"

    expected_counts = exposures.selectExpr(
        f"""stack(
            2,
            'post', post_id, {expected_count_expr("appeal", "attention")},
            'pn', pn, {expected_count_expr("attention", "appeal")}
        ) AS (kind, id, credit)""",
        "shows",
    )
    return expected_counts.groupBy("kind", "id").agg(
        expr("sum(shows) AS shows"), expr("sum(credit) / sum(shows) AS weight")
    )
