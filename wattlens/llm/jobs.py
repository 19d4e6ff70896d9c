"""The text jobs over a folder of corpus tables; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlens.llm import (
    exact_dedup,
    html_text,
    language_id,
    packing,
    personal_data,
    piece_encoding,
    quality_rules,
    simhash_dedup,
    source_mixing,
    substring_dedup,
    token_counts,
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    trusted = quality_rules.trusted_documents(read_table(spark, tables_dir, "labels"))
    return quality_rules.judge_quality(read_table(spark, tables_dir, "documents"), trusted)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens of every document, say which exceed the limit and where to cut those."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents of equal text and say which one of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and group those that near fingerprints connect."""
    return simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack(read_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.learn(docs))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the passages that documents share with other documents."""
    return substring_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of every document, and say which were kept out of training."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_id.identify(docs, *language_id.learn(docs))
    return found.select("doc_id", language_id.is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document as ids of the piece model, and decode them to prove that nothing is lost."""
    return piece_encoding.encode_documents(read_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say how many words of every document a mix of all sources takes."""
    return source_mixing.mix_sources(read_table(spark, tables_dir, "documents"))
