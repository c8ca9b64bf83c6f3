"""Row numbers within groups of any size.

A window per group sorts all its rows in one task.  Here the rows are range-partitioned by group and order
and numbered within each partition; a group that goes on in the next partition takes its count along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyset.session import fresh_location


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """``df`` with ``name``: the place of each row in its group by ``order``, from 1 on.

    Rows of a group must differ in ``order``.  ``df`` must not have columns ``_part`` and ``_earlier``.
    """
    spark, groups = df.sparkSession, list(groups)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = fresh_location(spark, "numbered")
    # Stored, as range partitioning samples and could deal the rows in another way when it runs again.
    df.repartitionByRange(parts, *groups, *order).withColumn("_part", F.spark_partition_id()).write.parquet(location)
    ranged = spark.read.parquet(location)
    counts = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # Each partition can continue one group, so there are fewer rows than partitions.
    carried = counts.select("_part", *groups, F.sum("_n").over(before).alias("_earlier")).where("_earlier > 0")
    within = F.row_number().over(Window.partitionBy("_part", *groups).orderBy(*order))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("_part", *groups)]
    numbered = ranged.withColumn(name, within.cast("long")).alias("l").join(F.broadcast(carried).alias("r"), same, "left")
    return numbered.select(*[F.col(f"l.{c}") for c in df.columns], (F.col(f"l.{name}") + F.coalesce("r._earlier", F.lit(0))).alias(name))
