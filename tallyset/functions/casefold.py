"""Case- and composition-insensitive token keys.

``norm(t)`` is the Unicode default full lower-case mapping of ``t`` (with
the final-sigma rule), followed by NFC.  Spark has no NFC function, so the
mapping runs as an Arrow-batched pandas UDF.  Callers should apply it to
distinct tokens (after a partial aggregation), never to raw occurrences:
the vocabulary is far smaller than the token stream.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _norm_one(t: str | None) -> str | None:
    if t is None:
        return None
    return unicodedata.normalize("NFC", t.lower())


@F.pandas_udf(StringType())
def _norm_series(tokens: pd.Series) -> pd.Series:
    return tokens.map(_norm_one, na_action="ignore")


def with_norm(df: DataFrame, token: str = "token", out: str = "norm") -> DataFrame:
    """Add column ``out`` = norm(``token``), in one pass over ``df``."""
    return df.withColumn(out, _norm_series(F.col(token)))
