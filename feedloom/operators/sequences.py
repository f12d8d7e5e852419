"""Window functions for skewed keys that may be too large for one task.

A standard window sorts all rows of a key in a single task. Here each hot key is range partitioned
into consecutive slices, and the window runs on them in parallel. One summary row per slice then
carries lag/lead values or running aggregates across slice boundaries, so the result matches that
of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from feedloom.operators.sizes import is_broadcastable, shuffle_tasks
from feedloom.operators.skew import HotKeys, ensure_materialized
from feedloom.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class BoundaryAggregates:
    """Aggregate functions that select a value from the first and last row of a slice."""

    first: Callable[[Column], Column]
    last: Callable[[Column], Column]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four parts so that it can be evaluated per slice.

    Attributes:
        inside: Evaluates the function within one slice.
        summary: Aggregates a slice for use by other slices, given its ``BoundaryAggregates``.
        outside: Computes a slice's carry-over value from the other slices' summaries.
        combine: Merges ``inside`` and ``outside`` into the final value; ``outside`` may be null.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[BoundaryAggregates], Column]
    outside: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_row(*columns: str) -> SlicedWindowFunction:
    """Get the previous row's ``columns`` as a struct, or null for a key's first row."""
    value = struct(*columns)
    return _offset_function(value, lag, lambda boundaries: boundaries.last(value))


def lead_row(*columns: str) -> SlicedWindowFunction:
    """Get the next row's ``columns`` as a struct, or null for a key's last row."""
    value = struct(*columns)
    return _offset_function(value, lead, lambda boundaries: boundaries.first(value))


def running_sum(value: Column | str) -> SlicedWindowFunction:
    """Compute the cumulative sum through the current row. ``value`` must not be null."""
    return _running_aggregate(value, F.sum, _add_partial_sums)


def running_max(value: Column | str) -> SlicedWindowFunction:
    """Compute the cumulative maximum through the current row, ignoring nulls."""
    return _running_aggregate(value, F.max, greatest)


def running_min(value: Column | str) -> SlicedWindowFunction:
    """Compute the cumulative minimum through the current row, ignoring nulls."""
    return _running_aggregate(value, F.min, least)


def total(value: Column | str) -> SlicedWindowFunction:
    """Compute the sum over all rows of the key. ``value`` must not be null."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        inside=lambda window: F.sum(value).over(window.rowsBetween(*frame)),
        summary=lambda _: F.sum(value),
        outside=lambda summary, window: F.sum(summary).over(window.rowsBetween(*frame))
        - summary,
        combine=_add_partial_sums,
    )


def _offset_function(
    value: Column,
    offset_fn: Callable,
    summary_fn: Callable[[BoundaryAggregates], Column],
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        inside=lambda window: offset_fn(value).over(window),
        summary=summary_fn,
        outside=lambda summary, window: offset_fn(summary).over(window),
        combine=coalesce,
    )


def _running_aggregate(
    value: Column | str, agg_fn: Callable, combine_fn: Callable
) -> SlicedWindowFunction:
    start = Window.unboundedPreceding
    return SlicedWindowFunction(
        inside=lambda window: agg_fn(value).over(window.rowsBetween(start, 0)),
        summary=lambda _: agg_fn(value),
        outside=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(start, -1)
        ),
        combine=combine_fn,
    )


def _add_partial_sums(inside: Column, outside: Column) -> Column:
    return inside + coalesce(outside, lit(0))


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by key and ordered. All window functions added share one shuffle."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _sliced: bool = False
    _backwards: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Order each key's rows by the ``order`` columns, ascending with nulls first."""
        keys, order = tuple(keys), tuple(order)
        source_df = df if is_broadcastable(df) else ensure_materialized(df)
        if is_broadcastable(source_df) or not (hot_keys := HotKeys.of(source_df, keys)):
            return cls(source_df, keys, order)
        # Range partitioning samples its boundaries, so slices are balanced for any distribution.
        # Materializing keeps each row's slice assignment stable across later reads and retries.
        sliced = materialize(
            source_df.where(hot_keys.matches())
            .repartitionByRange(2 * shuffle_tasks(df.sparkSession), *keys, *order)
            .withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        unsliced = source_df.where(~hot_keys.matches()).withColumn(
            _SLICE_COLUMN, lit(_UNSLICED)
        )
        return cls(unsliced.unionByName(sliced), keys, order, _sliced=True)

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including the columns added so far."""
        return self._rows.drop(_SLICE_COLUMN)

    def backwards(self) -> "Sequences":
        """Return the same sequences with the sort order reversed."""
        return replace(self, _backwards=not self._backwards)

    def where(self, condition: Column) -> "Sequences":
        """Filter the sequences to the rows that match ``condition``."""
        return replace(self, _rows=self._rows.where(condition))

    def add(self, **functions: SlicedWindowFunction) -> "Sequences":
        """Add one column for each window function, named by its keyword."""
        if not self._sliced:
            window = self._window(self._keys, self._order)
            new_columns = {name: fn.inside(window) for name, fn in functions.items()}
            return replace(self, _rows=self._rows.withColumns(new_columns))

        window = self._window((*self._keys, _SLICE_COLUMN), self._order)
        inside = self._rows.withColumns(
            {name: fn.inside(window) for name, fn in functions.items()}
        )
        # Safe to broadcast: one row per slice of each hot key, at most four times the task count.
        joined = inside.join(
            broadcast(self._carried(functions)),
            struct(*self._keys, _SLICE_COLUMN) == col("_carried_to"),
            "left",
        )
        combined = joined.withColumns(
            {
                name: fn.combine(col(name), col("_carried")[name])
                for name, fn in functions.items()
            }
        )
        return replace(self, _rows=combined.drop("_carried", "_carried_to"))

    def _carried(self, functions: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the carry-over values for each slice of a hot key from its other slices."""
        selectors = (max_by, min_by) if self._backwards else (min_by, max_by)
        boundaries = BoundaryAggregates(
            *(partial(fn, ord=struct(*self._order)) for fn in selectors)
        )
        window = self._window(self._keys, (_SLICE_COLUMN,))
        outside = [
            fn.outside(col(name), window).alias(name) for name, fn in functions.items()
        ]
        return (
            self._rows.where(col(_SLICE_COLUMN) != _UNSLICED)
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(
                *(fn.summary(boundaries).alias(name) for name, fn in functions.items())
            )
            .select(
                struct(*self._keys, _SLICE_COLUMN).alias("_carried_to"),
                struct(*outside).alias("_carried"),
            )
        )

    def _window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        direction = desc if self._backwards else asc
        return Window.partitionBy(*keys).orderBy(*map(direction, order))
