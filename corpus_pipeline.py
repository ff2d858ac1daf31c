"""Prepares a document corpus for training, as stages that each read what the one
before wrote: language identification, exact dedup, near-duplicate removal, mixing of
sources and packing into training sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortrec.llm import exact_dedup, jaccard, language, mixing, packing
from cohortrec.plans.workspace import write_run_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages the corpus labels."""
    return language.keep_known_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, that with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_shingles(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    return jaccard.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the sources' documents to meet the sources' target weights."""
    return mixing.remix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, as pieces of documents: their token ids and place."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_shingles),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_run_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
