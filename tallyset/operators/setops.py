"""Set and bag operations over two (or more) relations with the same key columns.

Every operation tags the rows with their origin and runs one keyed
aggregate (one shuffle, with map-side partial aggregation); the result is
a filter and projection of per-key presence or counts.  Nothing is
broadcast, so the plan does not depend on how large either side is, and
NULL keys group together as in SQL set operations.

The ``*_tagged`` forms take an already tagged relation (``*keys, side``),
which is how the text jobs feed them from a single scan of their lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyset.operators.aggregates import count_by_key, key_columns, key_membership, side_counts
from tallyset.operators.tokenize import SIDE, tag_sources


def _keys(tagged: DataFrame, side: str) -> list[str]:
    return key_columns(tagged, (side,))


# --- tagged forms -----------------------------------------------------------------


def union_counts_tagged(tagged: DataFrame, side: str = SIDE, labels: tuple[str, str] = ("A", "B")) -> DataFrame:
    """Every distinct key of A or B with its total occurrences in both: ``*keys, cnt``."""
    keys = _keys(tagged, side)
    return count_by_key(tagged.where(F.col(side).isin(list(labels))).select(*keys), keys)


def intersection_tagged(tagged: DataFrame, side: str = SIDE, labels: tuple[str, str] = ("A", "B")) -> DataFrame:
    """Distinct keys found on both sides, however often."""
    keys = _keys(tagged, side)
    return key_membership(tagged, keys, side, labels).where("in_a AND in_b").select(*keys)


def difference_tagged(tagged: DataFrame, side: str = SIDE, labels: tuple[str, str] = ("A", "B")) -> DataFrame:
    """Distinct keys of A that never occur in B: one B occurrence removes a key."""
    keys = _keys(tagged, side)
    return key_membership(tagged, keys, side, labels).where("in_a AND NOT in_b").select(*keys)


def counts_tagged(tagged: DataFrame, side: str = SIDE, labels: tuple[str, str] = ("A", "B")) -> DataFrame:
    """``*keys, a_cnt, b_cnt`` for every key of A or B."""
    return side_counts(tagged, _keys(tagged, side), side, labels, ("a_cnt", "b_cnt"))


def symmetric_difference_of(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys on exactly one side, labelled ``A`` or ``B``."""
    only = counts.where((F.col("a_cnt") == 0) | (F.col("b_cnt") == 0))
    return only.select(*keys, F.when(F.col("a_cnt") > 0, F.lit("A")).otherwise(F.lit("B")).alias("side"))


def intersect_all_of(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bag intersection: each shared key with the smaller of its two counts."""
    return counts.select(*keys, F.least("a_cnt", "b_cnt").alias("cnt")).where("cnt > 0")


def except_all_of(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bag difference: occurrences of each key in A beyond those in B."""
    return counts.select(*keys, (F.col("a_cnt") - F.col("b_cnt")).alias("cnt")).where("cnt > 0")


def partition_of(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key with both counts and its region: ``A_ONLY``, ``B_ONLY`` or ``BOTH``."""
    region = (
        F.when(F.col("b_cnt") == 0, F.lit("A_ONLY")).when(F.col("a_cnt") == 0, F.lit("B_ONLY")).otherwise(F.lit("BOTH"))
    )
    return counts.select(*keys, "a_cnt", "b_cnt", region.alias("region"))


# --- two-relation forms -----------------------------------------------------------


def union_counts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Counted union: every distinct key of A or B with its total occurrences (``cnt BIGINT``).

    Neither SQL ``UNION`` (loses counts) nor ``UNION ALL`` (keeps repeats).
    """
    return union_counts_tagged(tag_sources(a, b))


def intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct keys present in both A and B (set semantics, symmetric)."""
    return intersection_tagged(tag_sources(a, b))


def difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct keys of A absent from B (set semantics, unlike ``exceptAll``)."""
    return difference_tagged(tag_sources(a, b))


def symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct keys in exactly one of A and B, with ``side`` naming which."""
    return symmetric_difference_of(counts_tagged(tag_sources(a, b)), a.columns)


def intersect_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag intersection with ``cnt = min(a, b)``."""
    return intersect_all_of(counts_tagged(tag_sources(a, b)), a.columns)


def except_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag difference with ``cnt = a - b`` where positive."""
    return except_all_of(counts_tagged(tag_sources(a, b)), a.columns)


def set_partition(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every key of A or B with ``a_cnt``, ``b_cnt`` and ``region``."""
    return partition_of(counts_tagged(tag_sources(a, b)), a.columns)


# --- more than two relations ------------------------------------------------------


def multiway_counts(tagged: DataFrame, labels: Sequence[str], side: str = SIDE) -> DataFrame:
    """Per-side counts for any number of sides: ``*keys, <label>_cnt..., cnt``."""
    keys = _keys(tagged, side)
    names = [f"{lab.lower()}_cnt" for lab in labels]
    counts = side_counts(tagged, keys, side, labels, names)
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return counts.withColumn("cnt", total)


def multiway_intersection(tagged: DataFrame, labels: Sequence[str], side: str = SIDE) -> DataFrame:
    """Distinct keys occurring on every one of the listed sides."""
    labels = list(dict.fromkeys(labels))
    keys = _keys(tagged, side)
    rows = tagged.where(F.col(side).isin(labels))
    flags = [F.bool_or(F.col(side) == F.lit(lab)).alias(f"_in{i}") for i, lab in enumerate(labels)]
    seen = rows.groupBy(*keys).agg(*flags)
    every = " AND ".join(f"_in{i}" for i in range(len(labels)))
    return seen.where(every).select(*keys)
