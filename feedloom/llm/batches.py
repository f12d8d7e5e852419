"""Run NumPy code over DataFrames in size-bounded Arrow chunks."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.llm.ragged import lengths_to_offsets, run_offsets
from feedloom.operators.sizes import shuffle_tasks

# Processing a chunk uses tens of times its size in memory, and is fastest if that fits in cache.
CHUNK_BYTES = 2**19

# One Arrow or NumPy array per schema field.
Columns = Sequence[pa.Array | np.ndarray]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column arrays, casting them to the schema."""
    spark = df.sparkSession
    _add_library_to_worker_path(spark)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)
    column_names = df.columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch.rename_columns(column_names) for batch in batches if len(batch)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    # Use positional names because ``mapInArrow`` treats a dot in a column name as field access.
    return df.toDF(*(f"_{i}" for i in range(len(column_names)))).mapInArrow(
        process_partition, schema
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, about ``chunk_bytes`` each, without a shuffle."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(chunk)
            for batch in batches
            for chunk in iter_chunks(batch, chunk_bytes)
        )

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    order: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of complete groups, sorted by a numeric ``key`` and ``order``.

    Unlike ``applyInArrow``, each call handles many small groups. The caller must bound group size.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.RecordBatch] = []
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch, chunk_bytes)
        ):
            last_group_start = int(run_offsets(chunk[key].to_numpy())[-2])
            if last_group_start or (buffer and buffer[-1][key][0] != chunk[key][0]):
                yield func(pa.concat_batches([*buffer, chunk[:last_group_start]]))
                buffer = []
            buffer.append(chunk[last_group_start:])
        if buffer:
            yield func(pa.concat_batches(buffer))

    # Small groups can be compute-heavy, so set the partition count to stop AQE coalescing by size.
    repartitioned = df.repartition(shuffle_tasks(df.sparkSession), key)
    return map_batches(
        repartitioned.sortWithinPartitions(key, *order), process_partition, schema
    )


def with_computed_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
    keep: Sequence[str] | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns (all by default) plus the columns computed by ``func``.

    ``func`` receives one Arrow array per input column. Its outputs replace same-named columns.
    """
    computed_schema = StructType.fromDDL(schema)
    requested_columns = df.columns if keep is None else keep
    keep = [
        name for name in requested_columns if name.lower() not in computed_schema.names
    ]
    projected = df.select(*map(named, dict.fromkeys([*keep, *input_columns])))

    def process_chunk(chunk: pa.RecordBatch) -> Columns:
        return [
            *(chunk[name] for name in keep),
            *func(*(chunk[name] for name in input_columns)),
        ]

    fields = [*(projected.schema[name] for name in keep), *computed_schema]
    return map_chunks(projected, process_chunk, StructType(fields), chunk_bytes)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose ``text`` satisfies ``predicate``, leaving all columns unchanged."""
    return map_chunks(
        docs, lambda chunk: chunk.filter(predicate(chunk["text"])).columns, docs.schema
    )


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting it so dots are not read as field access."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def iter_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of a batch, each exceeding ``chunk_bytes`` by at most its last row."""
    row_sizes = sum(map(_row_bytes, batch.columns))
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(row_sizes)[:-1] // chunk_bytes).tolist()
    ):
        yield batch[start:end]


def chunk_texts(texts: pa.Array) -> list[pa.Array]:
    """Split the texts with ``iter_chunks``. Empty input produces one empty chunk."""
    return [
        chunk["text"] for chunk in iter_chunks(pa.record_batch({"text": texts}))
    ] or [texts]


def _row_bytes(column: pa.Array) -> np.ndarray:
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + 8
    if pa.types.is_list(column.type):
        return column.value_lengths().fill_null(0).to_numpy().astype(np.int64) * 4 + 8
    return np.full(len(column), 8)


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library root to the workers' ``PYTHONPATH`` so it can run from a source checkout."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
