"""Search term analytics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lower,
    regexp_replace,
    trim,
    try_divide,
)

from feedloom.feed.events import app_events, drop_missing
from feedloom.feed.parameters import Param
from feedloom.functions.values import parse_device_token, try_url_decode
from feedloom.operators.columns import with_pushdown_barrier


def search_terms(messages: DataFrame) -> DataFrame:
    """Compute event counts, device counts and click-through rate per normalized search term.

    Only some apps URL-encode queries, so variant ``spellings`` are normalized by decoding where
    possible, lowercasing and collapsing whitespace. A single ``+`` between two words is an encoded
    space; any other is literal, as in ``c++``. Blank searches are excluded.
    """
    searches = drop_missing(app_events(messages, extra={"words": Param("kw")}), "words")
    with_spaces = regexp_replace("words", r"(?<=[^+ ])\+(?=[^+ ])", " ")
    decoded = coalesce(
        try_url_decode(regexp_replace(with_spaces, r"\+", "%2B")), with_spaces
    )
    term = lower(trim(regexp_replace(decoded, r"[ \t\r\n]+", " ")))
    return (
        with_pushdown_barrier(searches.withColumn("term", term), "term")
        .where("term != ''")
        .groupBy("term")
        .agg(
            count_distinct("words").alias("spellings"),
            count("*").alias("events"),
            count_distinct(parse_device_token(col("uuid"))).alias("devices"),
            expr("count_if(atype = 'show') AS shows"),
            expr("count_if(atype = 'click') AS clicks"),
        )
        .withColumn("click_rate", try_divide("clicks", "shows"))
    )
