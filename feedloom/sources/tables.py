"""The input tables and their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The columns that identify a message in an input topic.
POSITION_COLUMNS = ("topic", "partition_id", "msg_offset")
PARTITION_COLUMNS = ("topic", "partition_id")

MESSAGE_FIELDS = (*POSITION_COLUMNS, "received_at", "msg_key", "value")
MESSAGE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, received_at timestamp_ntz,"
    " msg_key string, value string"
)

SCHEMAS = {
    "raw_messages": MESSAGE_SCHEMA,
    "offset_commits": (
        "group_id string, topic string, partition_id bigint, next_offset bigint,"
        " committed_at timestamp_ntz"
    ),
    "feed_archive": (
        "partition_id bigint, msg_offset bigint, published_at timestamp_ntz, value string"
    ),
    "event_lines": "file_name string, line_no bigint, line string",
    "applications": (
        "id bigint, user_id bigint, post_id bigint, status string, create_at bigint,"
        " modify_at bigint, note string"
    ),
    "job_posts": (
        "post_id bigint, employer_id bigint, city string, category string, title string,"
        " hourly_wage decimal(8,2), tags array<string>, published_at timestamp_ntz,"
        " closed_at timestamp_ntz"
    ),
    "erasure_requests": "request_id bigint, user_id bigint, requested_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return an input table's path, ``<data_dir>/<name>.parquet`` (a file or a directory)."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Timestamps are in UTC."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    # Restore the declared column order, since Spark moves partition columns to the end.
    return df.select(*StructType.fromDDL(SCHEMAS[name]).names)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it needs no Python worker and has a known size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
