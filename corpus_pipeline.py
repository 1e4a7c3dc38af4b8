"""Preparing a text corpus for training, stage by stage.

Toxic texts go, one document of each group of near duplicates stays, documents
with benchmark passages go, personal data is masked, and what is left is packed
into training sequences. Every stage is written to the shared folder before the
next one reads it, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignkit.llm.decontamination import remove_benchmark_text
from campaignkit.llm.near_duplicates import drop_near_duplicates
from campaignkit.llm.packing import default_tokenizer, pack_documents
from campaignkit.llm.personal_data import mask_personal_data
from campaignkit.llm.storage import read_corpus, stored
from campaignkit.llm.toxicity import drop_toxic, learn


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, judged by the labelled ones."""
    return drop_toxic(docs, learn(docs, read_corpus(spark, tables_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return remove_benchmark_text(docs, read_corpus(spark, tables_dir, "benchmark"))


def with_masked_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts masked."""
    return mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("personal_data", with_masked_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
