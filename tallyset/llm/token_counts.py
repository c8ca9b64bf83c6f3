"""Token counts of texts, without keeping any token id."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.llm.pretokens import batch_bpe, tokenizer_spec
from tallyset.sources.tables import read_table

CONTEXT = 1024


def token_count(text: Column, spec: str) -> Column:
    """How many tokens the byte-level BPE tokenizer of ``spec`` makes of each text; null counts as empty.

    Each distinct pre-token of a task goes through the tokenizer once; its piece count is then joined
    to the pre-token frequencies of each document and summed.  Documents stay where they are read: no
    shuffle, and a hot source or a group of copies costs no more than other rows.
    """

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = batch_bpe(spec)
        for batch in texts:
            yield pd.Series(encoder.count(batch.tolist()))

    return count(F.coalesce(text, F.lit("")))


def document_token_counts(spark: SparkSession, folder: str, limit: int = CONTEXT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, folder, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_spec()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
