"""From raw documents to packed training sequences, one operator after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkrec.llm import languages, mixing, packing, quality, simhash
from sparkrec.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return languages.keep_known(docs)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: SimHash over 3-word shingles, groups
    linked at 3 or fewer differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents that fill training sequences.  The vocabulary is
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``; each stage's result is written
    below the shared folder and read by the next."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
