"""Training batches of similar length: bucket boundaries that waste the least padding.

The boundaries come from the histogram of all lengths by dynamic programming, so no other choice of as
many buckets pads less.  Each bucket is then dealt into batches that hold at most a budget of tokens,
padding included.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyset.llm.common import stored
from tallyset.llm.pretokens import tokenizer_spec
from tallyset.llm.token_counts import token_count
from tallyset.sources.tables import read_table

MAX_LENGTH = 4096
BUCKETS = 12
TOKEN_BUDGET = 65_536
#: Sequences that one task puts into batches.
DEAL = 200_000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets over ascending ``lengths`` with the least total padding."""
    n = len(lengths)
    if not n:
        return []
    total = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = lengths * total[1:]  # all up to j in one bucket; the tokens themselves are the same for any choice
    choices = []
    for _ in range(min(buckets, n) - 1):
        better, choice = cost.copy(), np.full(n, -1)
        for j in range(1, n):
            split = cost[:j] + lengths[j] * (total[j + 1] - total[1 : j + 1])
            i = int(split.argmin())
            if split[i] < better[j]:
                better[j], choice[j] = split[i], i
        choices.append(choice)
        cost = better
    ends, j = [n - 1], n - 1
    for choice in reversed(choices):
        if choice[j] >= 0:
            j = int(choice[j])
            ends.append(j)
    return [int(lengths[j]) for j in reversed(ends)]


def pack_batches(
    docs: DataFrame,
    n_tokens: Column,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Sequences of all rows of ``docs`` with their bucket and batch.

    A row of more than ``max_length`` tokens is cut into several sequences, so nothing is lost and the
    histogram has at most ``max_length`` rows, which is all that the job brings together.  A row
    without tokens is left out.  Returns ``doc_id``, ``first_token``, ``n_tokens``, ``bucket_length``
    (what the sequence is padded to) and ``batch_id``; a batch has one bucket and at most
    ``token_budget`` tokens with padding.
    """
    if max_length > token_budget:
        raise ValueError("the token budget must hold one sequence of the largest length")
    # Written before the filter, which would otherwise count the tokens a second time.
    counted = stored(docs.select("doc_id", n_tokens.cast("long").alias("total")), "lengths").where("total > 0")
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(max_length).cast("long")))
    sequences = counted.select("doc_id", "total", first.alias("first_token")).select(
        "doc_id",
        "first_token",
        F.least(F.col("total") - F.col("first_token"), F.lit(max_length)).alias("n_tokens"),
        F.monotonically_increasing_id().alias("row"),
    )
    sequences = stored(sequences, "sequences")
    histogram = sorted(sequences.groupBy("n_tokens").count().collect())
    lengths, counts = (np.array([r[k] for r in histogram], np.int64) for k in (0, 1))
    ends = best_boundaries(lengths, counts, buckets)
    if not ends:
        return sequences.select("doc_id", "first_token", "n_tokens", F.lit(0).cast("long").alias("bucket_length"), F.lit("").alias("batch_id"))
    held = np.bincount(np.searchsorted(ends, lengths), counts, minlength=len(ends))
    deals = [max(1, -(-int(n) // DEAL)) for n in held]
    bucket = sum((F.col("n_tokens") > end).cast("int") for end in ends)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("bucket") + 1)
    dealt = (
        sequences.withColumn("bucket", bucket)
        .withColumn("bucket_length", pick(ends).cast("long"))
        .withColumn("deal", F.pmod(F.xxhash64("row"), pick(deals)))
    )
    place = F.row_number().over(Window.partitionBy("bucket", "deal").orderBy("row")) - 1
    batch = F.floor(place / F.floor(F.lit(token_budget) / F.col("bucket_length")))
    return dealt.select(
        "doc_id", "first_token", "n_tokens", "bucket_length", F.concat_ws("-", "bucket", "deal", batch).alias("batch_id")
    )


def packed_batches(docs: DataFrame) -> DataFrame:
    """Batches over the token counts of ``docs``, each text followed by one end token."""
    return pack_batches(docs, token_count(F.col("text"), tokenizer_spec()) + 1)


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Training batches for all documents."""
    return packed_batches(read_table(spark, folder, "documents"))
