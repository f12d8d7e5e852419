"""Helpers for comparing DataFrames with reference SQL run in DuckDB on the same tables."""

import contextlib
import io
import json
import math
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from feedloom.plans.statements import expand_includes
from feedloom.sources.tables import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return conn


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` and return its rows, expanding includes of SQL stored alongside the queries."""
    with connect(data_dir) as conn:
        return conn.sql(expand_includes(sql)).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame matches the SQL result's schema and rows, ignoring row order."""
    with connect(data_dir) as conn:
        expected = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same multiset of rows, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextlib.contextmanager
def row_counts(spark: SparkSession) -> Iterator[Callable[[str], int]]:
    """Yield a function that sums the output rows of plan nodes whose names match a regex.

    SQL executions from before the ``with`` block are excluded.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_list(status_store.executionsList())
        }

    def count_output_rows(pattern: str) -> int:
        total = 0
        for execution_id in get_execution_ids() - prior_execution_ids:
            metrics_text = str(status_store.executionMetrics(execution_id))
            metric_values = dict(re.findall(r"(\d+) -> ([\d,]*\d)", metrics_text))
            for node in as_list(status_store.planGraph(execution_id).allNodes()):
                if re.search(pattern, node.name()):
                    for metric_id in re.findall(
                        r"number of output rows,(\d+)", str(node.metrics())
                    ):
                        total += int(metric_values.get(metric_id, "0").replace(",", ""))
        return total

    prior_execution_ids = get_execution_ids()
    yield count_output_rows


def _sort_rows(rows) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, rows),
        key=lambda row: json.dumps(
            [v for v in row if not isinstance(v, float)], default=str
        ),
    )


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9)
    return found == wanted
