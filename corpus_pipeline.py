"""Prepare the documents table for language-model training, stage by stage.

Every stage takes all rows that the one before it kept, and its result is
written as Parquet and read back before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm import byte_bpe, exact_duplicates, jaccard_join, language_id, source_mix
from larder.llm.corpus import read_documents, stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages."""
    return language_id.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, ignoring the case of A-Z."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target; a document taken twice is there twice."""
    return source_mix.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return byte_bpe.encode(docs, byte_bpe.default_ranks())


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; returns the encoded training rows."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
