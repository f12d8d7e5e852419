"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedloom.functions.values import floor_to
from feedloom.operators.sizes import (
    is_broadcastable,
    is_stored,
    shuffle_tasks,
    is_skew_join_enabled,
)
from feedloom.operators.skew import HotKeys, ensure_materialized

_SALT_COLUMN = "_lane"


def lookup_join(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a lookup table that has far fewer rows per key, usually one.

    A small ``lookup_df`` is broadcast. Otherwise, if the facts are materialized, hot keys are
    detected cheaply by sampling the key columns and salted across tasks. Unmaterialized facts are
    computed once without being written, provided adaptive query execution (AQE) can split their
    skewed partitions.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The join keys must have the same
    types on both sides.
    """
    if not is_broadcastable(lookup_df):
        # Size estimates ignore aggregation, so materialize the table to get its actual size.
        lookup_df = ensure_materialized(lookup_df)
    if is_broadcastable(lookup_df):
        return facts.join(broadcast(lookup_df), list(keys), how)
    if is_stored(facts) or not is_skew_join_enabled(facts.sparkSession):
        return _join_salted(*_salt_hot_keys(facts, keys), lookup_df, how)
    # AQE won't split a join whose partitioning is reused downstream. An extra key prevents reuse.
    left, right = (
        df.withColumn(_SALT_COLUMN, F.hash(*keys) % 2) for df in (facts, lookup_df)
    )
    return left.join(right, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


class RepeatedLookup:
    """A ``lookup_join`` for iterative jobs that join the same facts to successive lookup tables.

    The facts are salted, shuffled and sorted once and then cached, so each iteration shuffles
    only the lookup table. Use it as a context manager to release the cache on exit.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str]) -> None:
        self._facts = facts
        self._keys = list(keys)

    def __enter__(self) -> "RepeatedLookup":
        return self

    def __exit__(self, *_) -> None:
        if "_prepared" in vars(self):
            self._prepared[0].unpersist()

    def join(
        self, lookup_df: DataFrame, sized_like: DataFrame | None = None
    ) -> DataFrame:
        """Inner join the facts to ``lookup_df``.

        If ``lookup_df`` is not materialized, pass a materialized table with the same keys and row
        width as ``sized_like`` to estimate its size.
        """
        if is_broadcastable(lookup_df if sized_like is None else sized_like):
            return self._facts.join(broadcast(lookup_df), self._keys)
        return _join_salted(*self._prepared, lookup_df, "inner")

    @cached_property
    def _prepared(self) -> tuple[DataFrame, HotKeys]:
        salted, hot_keys = _salt_hot_keys(self._facts, self._keys)
        shuffled = salted.repartition(
            shuffle_tasks(salted.sparkSession), *self._keys, _SALT_COLUMN
        )
        return (
            shuffled.sortWithinPartitions(*self._keys, _SALT_COLUMN).persist(),
            hot_keys,
        )


def _salt_hot_keys(facts: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, HotKeys]:
    materialized = ensure_materialized(facts)
    hot_keys = HotKeys.of(materialized, keys)
    # Salt by row position in the files: stable across task retries, and spreads identical rows.
    salt = pmod(F.hash(monotonically_increasing_id()), lit(hot_keys.lanes))
    return (
        materialized.withColumn(
            _SALT_COLUMN, when(hot_keys.matches(), salt).otherwise(0)
        ),
        hot_keys,
    )


def _join_salted(
    salted: DataFrame, hot_keys: HotKeys, lookup_df: DataFrame, how: str
) -> DataFrame:
    max_salt = when(hot_keys.matches(), hot_keys.lanes - 1).otherwise(0)
    replicated = lookup_df.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [*hot_keys.keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile: int = 1024
) -> DataFrame:
    """Perform a many-to-many inner join of two materialized tables.

    A key's cost depends on its output pairs rather than its input rows, so the pairs are split into
    tiles of about ``tile`` by ``tile`` rows and distributed across tasks.
    """
    tagged_keys = left.selectExpr(key, "true AS _left").union(
        right.selectExpr(key, "false")
    )
    grid_sizes = tagged_keys.groupBy(key).agg(
        expr(f"ceil(count_if(_left) / {tile}) AS _rows"),
        expr(f"ceil(count_if(NOT _left) / {tile}) AS _columns"),
    )
    grid_sizes = ensure_materialized(grid_sizes.where("_rows * _columns > 1"))

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        return lookup_join(df, grid_sizes, [key], "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), expr(f"coalesce({hash_axis}s, 1)")).alias(
                hash_axis
            ),
            expr(
                f"explode(sequence(0, coalesce({replica_axis}s, 1) - 1)) AS {replica_axis}"
            ),
        )

    pairs = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), [key, "_row", "_column"]
    )
    return pairs.drop("_row", "_column")


def with_group_total(
    df: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add the per-key sum of ``column`` without shuffling all of a key's rows to one partition."""
    materialized = ensure_materialized(df)
    return lookup_join(
        materialized, materialized.groupBy(*keys).agg(F.sum(column).alias(name)), keys
    )


def with_follow_up_flag(
    starts: DataFrame,
    follow_ups: DataFrame,
    keys: Sequence[str],
    max_delay: int,
    name: str,
) -> DataFrame:
    """Flag each start event that has a row in ``follow_ups`` 0 to ``max_delay`` seconds later.

    Both tables need the join keys and ``event_time``; a start with a null time is flagged false.
    Time is bucketed into periods of ``max_delay`` seconds, so only the last follow-up in the
    start's period and the first in the next period matter. Each start therefore joins to at most
    one row, even for hot keys.
    """
    time = col("event_time")
    period = floor_to(time, max_delay)
    bounds = (
        follow_ups.select(
            *keys, time, explode(array(period, period - max_delay)).alias("_period")
        )
        .groupBy(*keys, "_period")
        .agg(
            F.max(when(period == col("_period"), time)).alias("_last"),
            F.min(when(period > col("_period"), time)).alias("_next"),
        )
    )
    has_follow_up = (col("_last") >= time) | (col("_next") <= time + max_delay)
    return (
        lookup_join(
            starts.withColumn("_period", period), bounds, [*keys, "_period"], "left"
        )
        .withColumn(name, coalesce(has_follow_up, lit(False)))
        .drop("_period", "_last", "_next")
    )
