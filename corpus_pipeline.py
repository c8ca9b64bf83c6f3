"""Turns raw documents into training batches.

Each stage takes what the one before it kept and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyset.llm.common import stored
from tallyset.llm.exact_duplicates import drop_duplicates
from tallyset.llm.packing import packed_batches
from tallyset.llm.simhash import drop_near_duplicates
from tallyset.llm.surrogates import replace_personal_data
from tallyset.llm.toxicity import drop_toxic
from tallyset.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents, by a model fitted on the labelled ones of the source table."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return replace_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents into batches of similar length."""
    return packed_batches(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact duplicates", exact_dedup),
    ("near duplicates", near_dedup),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
