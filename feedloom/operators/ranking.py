"""Top-k ranking per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows for each key, with a 1-based ``rank``.

    Spark optimizes this pattern into a window group limit both before and after the shuffle, so
    each map task emits at most ``k`` rows per key, even for hot keys.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)
