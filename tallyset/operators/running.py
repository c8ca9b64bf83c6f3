"""Running maxima in a global order, computed in parallel.

A running aggregate in one global order is usually written as a window
with no partitioning, which moves every row into one task.  Here the rows
are range-partitioned on the order column instead: each partition takes
its own running maximum, and the maximum of all earlier partitions is
carried in from a table with one row per partition (so its size is
bounded by the partition count, not by the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, order: str, value: str, out: str, parts: int | None = None) -> DataFrame:
    """One row per distinct ``order`` value with ``out``: the greatest ``value`` at strictly smaller ``order``.

    ``out`` is NULL for the first ``order`` value (and wherever only NULL
    values precede).  ``parts`` is the number of range partitions; it
    defaults to ``spark.sql.shuffle.partitions``.
    """
    if parts is None:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per = df.groupBy(order).agg(F.max(value).alias("_m"))
    ranged = per.repartitionByRange(parts, order).withColumn("_part", F.spark_partition_id())
    inside = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_m").over(inside))
    tops = ranged.groupBy("_part").agg(F.max("_m").alias("_top"))
    # One row per range partition, so this window and the broadcast stay small.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select("_part", F.max("_top").over(earlier).alias("_carry"))
    joined = local.join(F.broadcast(carry), "_part", "left")
    return joined.select(order, F.greatest("_local", "_carry").alias(out))
