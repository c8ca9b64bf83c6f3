"""How the members of a keyed table come and go from year to year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyset.sources.tables import read_table

YEARLY_CUSTOMER_RETENTION_SQL = """
WITH y AS (SELECT DISTINCT o_custkey AS c, year(o_orderdate) AS y FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT y, EXISTS (SELECT 1 FROM y p WHERE p.c = a.c AND p.y < a.y) AS earlier,
             EXISTS (SELECT 1 FROM y p WHERE p.c = a.c AND p.y = a.y - 1) AS before,
             EXISTS (SELECT 1 FROM y p WHERE p.c = a.c AND p.y = a.y + 1) AS after FROM y a),
g AS (SELECT y, count(*) AS active, count(*) FILTER (WHERE NOT earlier) AS new_customers,
             count(*) FILTER (WHERE before) AS kept, count(*) FILTER (WHERE earlier AND NOT before) AS returned,
             count(*) FILTER (WHERE NOT after) AS leaving FROM f GROUP BY y)
SELECT g.y AS order_year, g.active, g.new_customers, g.kept, g.returned, coalesce(p.leaving, 0) AS lost
FROM g LEFT JOIN g p ON p.y = g.y - 1
"""


def yearly_retention(active: DataFrame, member: str, year: str) -> DataFrame:
    """Per year: ``active`` members, and which of them are ``new``, ``kept`` or ``returned``; and the ``lost`` ones.

    Repeated rows change nothing, and rows without member or year are ignored.  Repeats are dropped
    before the window, so a busy member is a row per year there.  Each member-year then counts for its own
    year and, if the member pauses after it, as a loss of the next one.
    """
    by_member = Window.partitionBy("member").orderBy("year")
    years = active.select(F.col(member).alias("member"), F.col(year).alias("year")).dropna().distinct()
    years = years.withColumns({"before": F.lag("year").over(by_member), "after": F.lead("year").over(by_member)})
    state = F.when(F.col("before").isNull(), "new").when(F.col("before") == F.col("year") - 1, "kept").otherwise("returned")
    lost = F.when(F.col("after").isNull() | (F.col("after") > F.col("year") + 1), "lost")
    events = F.array(F.struct(F.col("year"), state.alias("state")), F.struct((F.col("year") + 1).alias("year"), lost.alias("state")))
    counted = years.select(F.inline(events)).where("state IS NOT NULL").groupBy("year").agg(
        F.count_if(F.col("state") != "lost").alias("active"),
        *[F.count_if(F.col("state") == s).alias(s) for s in ("new", "kept", "returned", "lost")],
    )
    return counted.where("active > 0")


def yearly_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, how many ordering customers are new, kept or returning, and how many of the year before were lost."""
    orders = read_table(spark, folder, "orders").select("o_custkey", F.year("o_orderdate").alias("order_year"))
    counts = yearly_retention(orders, "o_custkey", "order_year")
    return counts.select(F.col("year").alias("order_year"), "active", F.col("new").alias("new_customers"), "kept", "returned", "lost")
