"""Detect hot keys that cause data skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, xxhash64

from feedloom.operators.sizes import get_broadcast_threshold, is_stored, shuffle_tasks
from feedloom.sources.scratch import materialize

# Target sample size per shuffle partition. A key that fills half a partition appears about
# 500 times in the sample, so it is unlikely to be missed.
_SAMPLED_ROWS_PER_TASK = 1000

_TYPICAL_ROW_BYTES = 64


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame unless it is already a stored table."""
    return df if is_stored(df) else materialize(df)


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys that each hold more than half the rows of an average shuffle partition.

    There are fewer hot keys than twice the number of partitions, regardless of table size. They
    only affect partitioning, so a bad estimate hurts performance but never changes a result. Keys
    whose data fits within the broadcast threshold are not worth salting and are excluded.

    Attributes:
        keys: Key column names.
        hashes: Hashes of the hot keys.
        lanes: Number of salt buckets needed to bring the largest key within the skew threshold.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    lanes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by sampling. Scans ``df`` twice, so use ``ensure_materialized`` first."""
        num_partitions = shuffle_tasks(df.sparkSession)
        row_count = df.count()
        skew_threshold = max(
            row_count / num_partitions / 2,
            get_broadcast_threshold(df.sparkSession) / _TYPICAL_ROW_BYTES,
            1,
        )
        if row_count <= skew_threshold:
            return cls(tuple(keys), (), 1)
        fraction = min(1.0, num_partitions * _SAMPLED_ROWS_PER_TASK / row_count)
        hot_keys = (
            df.sample(fraction=fraction, seed=0)
            .groupBy(xxhash64(*keys).alias("hash"))
            .agg((count("*") / fraction).alias("rows"))
            .where(col("rows") > skew_threshold)
            .collect()
        )
        max_key_rows = max((key.rows for key in hot_keys), default=1)
        return cls(
            tuple(keys),
            tuple(key.hash for key in hot_keys),
            math.ceil(max_key_rows / skew_threshold),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(*self.hashes)
