"""Top-k reports.

A global top-k is a ``TakeOrderedAndProject``: each task keeps its own k
best rows and only those reach the final merge.  A per-group top-k is a
``row_number`` window under a ``place <= k`` filter, which Spark turns
into a partial group limit before the shuffle, so a group's task
receives at most k rows from each map task rather than the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], place: str = "place") -> DataFrame:
    """The ``k`` first rows by ``order`` with their 1-based ``place`` (no gaps)."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(place, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column], place: str = "place") -> DataFrame:
    """The ``k`` first rows of each group by ``order``, with their place within the group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(place, F.row_number().over(w).cast("int")).where(F.col(place) <= k)
