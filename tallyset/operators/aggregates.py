"""Keyed aggregates over token (or row) relations.

All of them are a single ``groupBy`` on the key columns: Spark combines
partial results before the shuffle, so a key that holds a large share of
all rows (a very frequent word) reaches the reducers as one row per map
task, and no salting is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyset.operators.tokenize import SIDE


def key_columns(df: DataFrame, exclude: Sequence[str] = (SIDE,)) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def count_by_key(df: DataFrame, keys: Sequence[str] | None = None, name: str = "cnt") -> DataFrame:
    """Occurrences per distinct key: ``*keys, cnt BIGINT``."""
    keys = list(keys) if keys is not None else key_columns(df, ())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def side_counts(
    tagged: DataFrame,
    keys: Sequence[str] | None = None,
    side: str = SIDE,
    labels: Sequence[str] = ("A", "B"),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Occurrences of each key on each side: ``*keys, a_cnt, b_cnt, ...`` (0 when absent).

    Only rows whose side is one of ``labels`` are counted; a key that
    occurs on none of them gives no row.
    """
    keys = list(keys) if keys is not None else key_columns(tagged, (side,))
    names = list(names) if names is not None else [f"{lab.lower()}_cnt" for lab in labels]
    rows = tagged.where(F.col(side).isin(list(labels)))
    aggs = [F.count_if(F.col(side) == F.lit(lab)).alias(n) for lab, n in zip(labels, names)]
    return rows.groupBy(*keys).agg(*aggs)


def key_membership(
    tagged: DataFrame,
    keys: Sequence[str] | None = None,
    side: str = SIDE,
    labels: tuple[str, str] = ("A", "B"),
) -> DataFrame:
    """For each distinct key, whether it occurs on side A and on side B: ``*keys, in_a, in_b``."""
    keys = list(keys) if keys is not None else key_columns(tagged, (side,))
    rows = tagged.where(F.col(side).isin(list(labels)))
    return rows.groupBy(*keys).agg(
        F.bool_or(F.col(side) == F.lit(labels[0])).alias("in_a"),
        F.bool_or(F.col(side) == F.lit(labels[1])).alias("in_b"),
    )


def exclusion_marker(
    tagged: DataFrame,
    keys: Sequence[str] | None = None,
    side: str = SIDE,
    labels: tuple[str, str] = ("A", "B"),
) -> DataFrame:
    """Marker table of a staged difference: every key of A or B, ``-1`` if it occurs in B, else ``0``.

    A minimum, not a sum and not a last-value-wins, so it does not depend
    on the order in which occurrences arrive.
    """
    keys = list(keys) if keys is not None else key_columns(tagged, (side,))
    rows = tagged.where(F.col(side).isin(list(labels)))
    marker = F.min(F.when(F.col(side) == F.lit(labels[1]), F.lit(-1)).otherwise(F.lit(0))).cast("int")
    return rows.groupBy(*keys).agg(marker.alias("marker"))
