"""Wall-clock time literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime) -> Column:
    """``value`` as a TIMESTAMP_NTZ literal, whatever the time zone of the Python process."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
