"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet and read again as the next one's input, so no stage
repeats the work of those before it, even if executors are lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from filingspark.llm import exact_dedup, mixing, packing, quality, simhash
from filingspark.llm.text import stored
from filingspark.llm.tokens import tokenizer_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.only_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each component of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 1,024 tokens."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), window=1024, end_id=0)


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
