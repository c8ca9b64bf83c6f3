"""Data-quality steps: re-delivery detection and per-row problem reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(df: DataFrame, line_key: Sequence[str] = ("file_path", "byte_offset"),
                   order: Sequence[str] = ("ingested_at", "line_id")) -> DataFrame:
    """One row per line key: the row delivered first (earliest ``order``), all columns unchanged.

    A ``min_by`` aggregate, so re-deliveries are dropped with map-side
    partial aggregation and no group is ever gathered in one place.
    """
    cols = [c for c in df.columns if c not in line_key]
    best = df.groupBy(*line_key).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return best.select(*line_key, "_r.*").select(*df.columns)


def mark_redeliveries(df: DataFrame, line_key: Sequence[str] = ("file_path", "byte_offset"),
                      order: Sequence[str] = ("ingested_at", "line_id"), out: str = "redelivered") -> DataFrame:
    """``df`` with ``out``: True for every row that is not the first delivery of its line key.

    The first delivery of each key is found by a ``min`` aggregate (combined
    map-side, so a key delivered millions of times costs one row per task
    before the shuffle) and joined back; a row is a re-delivery when its
    ``order`` values are not the first ones.  ``order`` must identify a row
    within its key.
    """
    keys = list(line_key)
    first = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first"))
    first = first.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_first")
    # NULL keys match each other, as they group together above.
    same = [df[k].eqNullSafe(first[f"_k{i}"]) for i, k in enumerate(keys)]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    marked = df.join(first, cond, "left").drop(*[f"_k{i}" for i in range(len(keys))])
    return marked.withColumn(out, F.struct(*order) != F.col("_first")).drop("_first")
