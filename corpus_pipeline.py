"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from feedloom.llm import packing
from feedloom.llm.near_duplicates import remove_near_duplicates
from feedloom.llm.quality import QualityRules
from feedloom.llm.queries import BYTE_TOKENIZER
from feedloom.llm.repeats import strip_repeated_spans
from feedloom.llm.tables import read_corpus_table
from feedloom.llm.toxicity import ToxicityModel
from feedloom.llm.vocabulary import read_tokenizer
from feedloom.sources.scratch import materialize_step, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    model = ToxicityModel.fit(docs, read_corpus_table(spark, sf_dir, "labels"))
    return model.without_toxic(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts."""
    rules = QualityRules().fit(docs, read_corpus_table(spark, sf_dir, "labels"))
    return rules.passing(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity on five-word shingles, keeping each cluster's minimum row."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of at least 200 bytes and drop documents that end up blank."""
    stripped_docs = strip_repeated_spans(docs).where(col("text").rlike(r"\S"))
    return stripped_docs.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk to a 2048-token sequence."""
    chunks = packing.tokenize_and_split(docs, read_tokenizer(BYTE_TOKENIZER))
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final output.

    Each stage's output is materialized in the shared checkpoint directory, so losing an executor
    only reruns that executor's tasks. At most two stage outputs are retained at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoints = []
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
        release(*checkpoints)
        checkpoints = [docs]
    return docs
