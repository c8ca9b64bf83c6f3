"""Column expressions that turn line text into tokens.

A token is a maximal run of characters other than the five delimiters
below.  Vertical tab and no-break space are not delimiters, so they stay
inside tokens.  Tokens are compared by exact code points: no case folding,
no trimming of punctuation, no Unicode normalization.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters: space, tab, line feed, carriage return, form feed.
DELIMITERS = " \t\n\r\f"
# A token is a maximal run of non-delimiter characters (Java regex).
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# Byte-order mark that may open the first line of a file.
BYTE_ORDER_MARK = "﻿"

_MAX_LEN = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_text(value: str | Column = "value", byte_offset: str | Column | None = "byte_offset") -> Column:
    """The text of a line as a job reads it.

    One leading U+FEFF is dropped from the first line of a file
    (``byte_offset`` 0); every other line, and NULL, is kept unchanged.
    With ``byte_offset=None`` the value is returned as is (Spark's text
    reader already drops the mark at the start of a file).
    """
    v = _col(value)
    if byte_offset is None:
        return v
    first_line = (_col(byte_offset) == 0) & v.startswith(BYTE_ORDER_MARK)
    return F.when(first_line, F.substring(v, 2, _MAX_LEN)).otherwise(v)


def token_array(text: str | Column) -> Column:
    """Array of the tokens of ``text`` in order; NULL text gives NULL."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def joined_tokens(text: str | Column) -> Column:
    """Tokens of ``text`` joined by single spaces; NULL when there are none."""
    arr = token_array(text)
    return F.when(F.size(arr) > 0, F.array_join(arr, " "))


def strip_delimiters(text: str | Column) -> Column:
    """``text`` without leading and trailing delimiter characters."""
    return F.regexp_replace(_col(text), r"^[ \t\n\r\f]+|[ \t\n\r\f]+\z", "")
