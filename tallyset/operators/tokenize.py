"""Flat-map text to tokens, and tag token relations with their origin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyset.functions.tokens import line_text, token_array

SIDE = "side"


def tokenize(
    df: DataFrame,
    column: str = "value",
    keep: Sequence[str] = (),
    position: str | None = None,
    byte_offset: str | None = None,
) -> DataFrame:
    """One row per token occurrence of ``column``: ``*keep, [position,] token``.

    NULL, empty and delimiter-only text gives no rows.  ``position`` names
    an optional 1-based INT column with the token's place in its line.
    With ``byte_offset`` a leading U+FEFF is dropped from rows where that
    column is 0 (the first line of a file).
    """
    keep = list(keep)
    tokens = token_array(line_text(column, byte_offset))
    if position is None:
        return df.select(*keep, F.explode(tokens).alias("token"))
    exploded = df.select(*keep, F.posexplode(tokens).alias("_pos", "token"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(position), "token")


def _check_keys(df: DataFrame, reserved: Sequence[str]) -> None:
    clash = [c for c in df.columns if c in reserved]
    if clash:
        raise ValueError(f"key columns {clash} clash with output columns {list(reserved)}")


def tag_sources(a: DataFrame, b: DataFrame, side: str = SIDE, labels: tuple[str, str] = ("A", "B")) -> DataFrame:
    """Concatenate two relations with the same key columns, labelling each row with its origin.

    Repeats are kept.  Names and types must agree so that no implicit
    cast changes equality.
    """
    _check_keys(a, [side])
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        raise ValueError(f"inputs differ: {a.schema.simpleString()} vs {b.schema.simpleString()}")
    return a.withColumn(side, F.lit(labels[0])).unionByName(b.withColumn(side, F.lit(labels[1])))
