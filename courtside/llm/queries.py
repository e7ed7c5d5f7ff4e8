"""Corpus queries over a folder that holds ``documents.parquet``, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtside.llm import (
    balanced_shards,
    byte_bpe,
    filter_audit,
    fingerprints,
    language_id,
    license_scan,
    near_duplicates,
    quality_thresholds,
    repeated_passages,
    sentencepiece_ids,
    source_mixing,
    token_files,
)
from courtside.llm.text import read_documents


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to, as counts and digests."""
    return sentencepiece_ids.token_digests(read_documents(spark, folder), tokenizer_path("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited form of it, with their likeness."""
    return fingerprints.fingerprint_documents(read_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and the one document to keep of each."""
    return near_duplicates.near_duplicates(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language_id.identify_languages(read_documents(spark, folder))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus."""
    return repeated_passages.passage_digests(read_documents(spark, folder))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list every document as read back from them."""
    return token_files.stored_tokens(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names."""
    return license_scan.scan_licenses(read_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it is worth keeping."""
    return quality_thresholds.judge_quality(read_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A balanced shard for every document, equal texts together."""
    return balanced_shards.shard_documents(read_documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often training reads each document so that languages and sources reach their target weights."""
    return source_mixing.mix_sources(read_documents(spark, folder))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What each quality filter removes in every order of the filters, for each language."""
    return filter_audit.audit_filters(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level ids of every document, and the bytes that they decode to, as counts and digests."""
    return byte_bpe.token_digests(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.tiktoken"))
