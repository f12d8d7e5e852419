"""Queries that run each corpus operator on a full table with production settings.

``tokenizer_dir`` is the directory that contains the tokenizer files; see ``read_tokenizer``.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from feedloom.llm import packing, token_ids
from feedloom.llm.languages import LanguageModel
from feedloom.llm.main_texts import extract_main_texts
from feedloom.llm.minhash import MinHash
from feedloom.llm.near_duplicates import near_duplicates
from feedloom.llm.neighbours import CodeIndex
from feedloom.llm.quality import QualityRules
from feedloom.llm.repeats import remove_repeats
from feedloom.llm.tables import read_corpus_table
from feedloom.llm.token_counts import count_tokens
from feedloom.llm.toxicity import ToxicityModel
from feedloom.llm.vocabulary import read_tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on three-word shingles."""
    minhash = MinHash(shingle_words=3, threshold=Fraction(85, 100))
    return near_duplicates(_read_documents(spark, data_dir), minhash)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 200 bytes, and hash the remainder."""
    return remove_repeats(
        _read_documents(spark, data_dir), 200, keep=["doc_id"]
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    tokenizer = read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(_read_documents(spark, data_dir), tokenizer)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the texts and labels from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = ToxicityModel.fit(docs.where(~is_held_out), labels.where(~is_held_out))
    return model.score(
        docs.withColumn("held_out", is_held_out), keep=["doc_id", "held_out"]
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return CodeIndex.build(embeddings).search(embeddings.where("vec_id % 20 = 0"), k=20)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 2048 tokens."""
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer, keep=["doc_id"])
    return counts.withColumn(
        "over_limit", col("n_tokens") > packing.SequenceCapacity.tokens
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_in_fold(2, 4)
    model = LanguageModel.fit(docs.where(~is_held_out))
    return model.identify(
        docs.withColumn("held_out", is_held_out), keep=["doc_id", "held_out"]
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word and repeat counts, content share and quality filter result."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    rules = QualityRules().fit(docs, labels.where(~_is_in_fold(0, 5)))
    return rules.judge(docs, keep=["doc_id"]).drop("content_lines")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_texts(
        read_corpus_table(spark, data_dir, "pages"), keep=["page_id", "url"]
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    tokenizer = read_tokenizer(BYTE_TOKENIZER, tokenizer_dir)
    return token_ids.round_trip(
        _read_documents(spark, data_dir), tokenizer, keep=["doc_id"]
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', cast(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold
