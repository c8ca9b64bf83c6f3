"""Jobs that watch when lines of ``text_lines`` arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.operators.periods import one_sided_changes, periods_of
from tallyset.operators.tokenize import SIDE
from tallyset.plans.inputs import lines_of

ONE_SIDED_ARRIVAL_PERIODS_SQL = """
WITH steps AS (
  SELECT ingested_at AS moment, collection, 1 AS step FROM text_lines WHERE collection IN ('A', 'B')
  UNION ALL SELECT ingested_at + INTERVAL 1 HOUR, collection, -1 FROM text_lines WHERE collection IN ('A', 'B')),
times AS (SELECT moment, coalesce(sum(step) FILTER (WHERE collection = 'A'), 0) AS a, coalesce(sum(step) FILTER (WHERE collection = 'B'), 0) AS b FROM steps GROUP BY moment),
states AS (SELECT moment, sum(a) OVER (ORDER BY moment) > 0 AND sum(b) OVER (ORDER BY moment) = 0 AS alone FROM times),
changes AS (SELECT * FROM states QUALIFY alone <> coalesce(lag(alone) OVER (ORDER BY moment), false)),
periods AS (SELECT moment AS from_time, lead(moment) OVER (ORDER BY moment) AS to_time, alone FROM changes)
SELECT from_time, to_time, (SELECT count(*) FROM text_lines WHERE collection = 'A' AND ingested_at >= from_time AND ingested_at < to_time) AS left_rows
FROM periods WHERE alone
"""


def one_sided_arrival_periods(spark: SparkSession, folder: str, left: str = "A", right: str = "B", gap: str = "1 hour") -> DataFrame:
    """Periods in which collection ``left`` received lines and ``right`` did not: ``from_time, to_time, left_rows``.

    A collection is receiving for ``gap`` from each line that arrives.  ``left_rows`` counts the lines of
    ``left`` that arrived in the period; re-deliveries and empty lines count as well.
    """
    arrivals = lines_of(spark, folder, [left, right]).select(F.col("collection").alias(SIDE), F.col("ingested_at").alias("at"))
    periods = periods_of(one_sided_changes(arrivals, gap, labels=(left, right)))
    # Lines and periods meet by the slots of time that a period touches.
    touched = periods.withColumn("first", F.window("from_time", gap)["start"]).withColumn("last", F.window("to_time", gap)["start"])
    touched = touched.withColumn("slot", F.explode(F.sequence("first", "last", F.expr(f"INTERVAL '{gap}'"))))
    counted = arrivals.where(F.col(SIDE) == left).groupBy("at").agg(F.count(F.lit(1)).alias("n"))
    met = touched.join(counted.withColumn("slot", F.window("at", gap)["start"]), "slot").where("at >= from_time AND at < to_time")
    rows = met.groupBy("from_time").agg(F.sum("n").alias("left_rows"))
    return periods.join(rows, "from_time", "left").select("from_time", "to_time", F.coalesce("left_rows", F.lit(0)).cast("long").alias("left_rows"))
