"""Prevent repeated evaluation of expensive column expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    reparse every payload for each predicate. Filters on generator output are not pushed down, so
    the columns pass through a single-row generator that leaves the data unchanged.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns)))).select(
        *df.columns
    )
