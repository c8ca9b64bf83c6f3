"""Column expressions that parse the tab-separated lines of stored stages.

A stage line is normally ``token<TAB>value``.  Parsing is tolerant: a line
without a tab is a key with no value (NULL), a trailing tab gives an empty
value, and fields after the second are ignored.  Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
# Largest count a stage may hold: the BIGINT maximum, as decimal text.
MAX_COUNT_TEXT = "9223372036854775807"
# Marker values of a marker stage: keep and drop.
MARKER_VALUES = ("0", "-1")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(line: str | Column) -> Column:
    return F.split(_col(line), TAB, -1)


def stage_key(line: str | Column = "value") -> Column:
    """Text before the first tab, or the whole line without a tab."""
    return F.get(_fields(line), 0)


def stage_value(line: str | Column = "value") -> Column:
    """Second field: between the first and second tab; NULL without a tab."""
    return F.get(_fields(line), 1)


def tab_count(line: str | Column = "value") -> Column:
    """Number of tab characters in the line."""
    return F.size(_fields(line)) - 1


def is_count_text(val: str | Column) -> Column:
    """Decimal digits, no sign, no leading zero (``0`` itself allowed), at most the BIGINT maximum."""
    v = _col(val)
    shaped = v.rlike(r"^(0|[1-9][0-9]*)\z")
    fits = (F.length(v) < len(MAX_COUNT_TEXT)) | (
        (F.length(v) == len(MAX_COUNT_TEXT)) & (v <= F.lit(MAX_COUNT_TEXT))
    )
    return F.coalesce(shaped & fits, F.lit(False))


def is_valid_value(kind: str | Column, val: str | Column) -> Column:
    """Whether a second field is well formed for a stage of the given kind.

    ``marker``: exactly ``0`` or ``-1``; ``counts``: a count as in
    `is_count_text`; ``keys``: empty.  Other kinds never validate.
    """
    k, v = _col(kind), _col(val)
    return F.coalesce(
        F.when(k == "marker", v.isin(*MARKER_VALUES))
        .when(k == "counts", is_count_text(v))
        .when(k == "keys", v == "")
        .otherwise(F.lit(False)),
        F.lit(False),
    )
