"""Approximate operators for inputs too large for exact answers at interactive cost.

* `vocabulary_sizes`: theta sketches per side, merged map-side; the union
  and intersection estimates come from set operations on the sketches.
* `heavy_hitters`: keys above a share of all rows, counted exactly.
* `hashed_difference`: A minus B on 64-bit token hashes; B ships only
  hashes, and a hash collision can only drop a token, never admit one
  that occurs in B.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyset.operators.tokenize import SIDE
from tallyset.session import fresh_location


def vocabulary_sizes(tagged: DataFrame, labels: tuple[str, str] = ("A", "B"), lg_entries: int = 14) -> DataFrame:
    """One row of estimated distinct keys: ``a_distinct, b_distinct, union_distinct, both_distinct``.

    ``lg_entries`` is the log2 of the sketch size; 14 keeps the relative
    standard error under 1 %.
    """
    side = F.col(SIDE)
    sk = tagged.agg(
        F.theta_sketch_agg(F.when(side == labels[0], F.col("token")), lg_entries).alias("sa"),
        F.theta_sketch_agg(F.when(side == labels[1], F.col("token")), lg_entries).alias("sb"),
    )
    est = F.theta_sketch_estimate
    return sk.select(
        est("sa").cast("double").alias("a_distinct"),
        est("sb").cast("double").alias("b_distinct"),
        est(F.theta_union("sa", "sb", lg_entries)).cast("double").alias("union_distinct"),
        F.greatest(est(F.theta_intersection("sa", "sb")).cast("double"), F.lit(0.0)).alias("both_distinct"),
    )


def heavy_hitters(tokens: DataFrame, share: float, column: str = "token") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their count: ``token, est_cnt``.

    The count is exact: map-side aggregation leaves one row per task and
    key, which costs less than any summary kept in Python.  The counts are
    stored once, for the total and for the cut.
    """
    at = fresh_location(tokens.sparkSession, "token-counts")
    tokens.groupBy(column).agg(F.count(F.lit(1)).alias("n")).write.parquet(at)
    counts = tokens.sparkSession.read.parquet(at)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(total * share)).select(column, F.col("n").cast("double").alias("est_cnt"))


def hashed_difference(tagged: DataFrame, labels: tuple[str, str] = ("A", "B")) -> DataFrame:
    """Tokens of A whose 64-bit hash no token of B has.

    Never returns a token that occurs in B.  Two distinct A tokens with one
    hash, or an A token sharing a hash with a B token, are dropped; with
    64-bit hashes this is a vanishing share.
    """
    side = F.col(SIDE)
    h = F.xxhash64(F.col("token"))
    rows = tagged.where(side.isin(list(labels))).select(
        h.alias("h"),
        F.when(side == labels[0], F.col("token")).alias("a_token"),
        (side == labels[1]).alias("is_b"),
    )
    per_hash = rows.groupBy("h").agg(
        F.bool_or("is_b").alias("in_b"),
        F.min("a_token").alias("token"),
        F.max("a_token").alias("_other"),
    )
    return per_hash.where(~F.col("in_b") & (F.col("token") == F.col("_other"))).select("token")
