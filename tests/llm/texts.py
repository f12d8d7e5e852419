"""Texts that are made up for the tests, and tables of them."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from feedloom.sources.tables import create_small_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé".split()


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate sentences of random words. Each seed produces a distinct text."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


# Null, empty, blank, very short, irregularly spaced, non-Latin, duplicate and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "One\tTWO\r\n\nthree\xa0four\x00five  ",
    "日本語のテキスト 🙂 Ωμέγα İstanbul é",
    generate_text(1),
    generate_text(1),
    generate_text(2, 90_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id bigint, text string")


def create_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_TEXTS``, a duplicate of document 7 and a row with a null ID.

    Adds ``a.b`` and ``conflicting_columns`` as extra columns to test dotted names and collisions.
    """
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, EDGE_CASE_TEXTS[7]),
        (None, generate_text(3)),
    ]
    df = create_small_df(spark, rows, "doc_id bigint, text string")
    return df.withColumns(
        {name: lit("extra") for name in ("a.b", *conflicting_columns)}
    )


def index_by_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read a Parquet column's non-null values into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    pairs = zip(table[0].to_pylist(), table[column].to_pylist())
    return {key: value for key, value in pairs if value is not None}
