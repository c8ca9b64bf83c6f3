"""Jobs about who or what covers a whole set: customers of every nation, files that show every listed word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.operators.covering import covering_groups
from tallyset.operators.tokenize import SIDE
from tallyset.plans.inputs import tagged_tokens
from tallyset.plans.quality_jobs import clean_lists
from tallyset.sources.tables import read_table, token_lists

CUSTOMERS_SERVED_BY_WHOLE_REGION_SQL = """
WITH homes AS (SELECT DISTINCT s_suppkey, r_name AS region, n_nationkey AS nation FROM supplier
               JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey),
needed AS (SELECT region, count(DISTINCT nation) AS nations FROM homes GROUP BY region),
bought AS (SELECT region, o_custkey AS custkey, count(DISTINCT nation) AS nations FROM orders
           JOIN lineitem ON l_orderkey = o_orderkey JOIN homes ON l_suppkey = s_suppkey WHERE o_custkey IS NOT NULL GROUP BY ALL)
SELECT region, custkey, nations FROM bought JOIN needed USING (region, nations)
"""


def holders_of_all(held: DataFrame, needed: DataFrame, group: str, item: str, holder: str) -> DataFrame:
    """Relational division: per ``group``, the holders of every item that ``needed`` has for it.

    ``needed`` has ``group`` and ``item``; ``held`` has ``holder`` and ``item``, where an item belongs to one
    group.  Repeated rows change nothing and NULLs hold nothing.  Returns ``group``, ``holder`` and ``n``, the
    number of items of the group.
    """
    needed = needed.select(group, item).dropna().distinct()
    sizes = needed.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    counted = held.select(holder, item).dropna().distinct().join(needed, item).groupBy(group, holder).agg(F.count(F.lit(1)).alias("n"))
    return counted.join(sizes, [group, "n"]).select(group, holder, "n")


def customers_served_by_whole_region(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who have bought from suppliers in every nation of a region that has any: ``region, custkey, nations``."""
    tables = {name: read_table(spark, folder, name) for name in ("orders", "lineitem", "supplier", "nation", "region")}
    homes = tables["supplier"].select("s_suppkey", F.col("s_nationkey").alias("n_nationkey"))
    nations = tables["nation"].join(tables["region"], F.col("n_regionkey") == F.col("r_regionkey")).select("n_nationkey", F.col("r_name").alias("region"))
    lines = tables["lineitem"].select(F.col("l_orderkey").alias("o_orderkey"), F.col("l_suppkey").alias("s_suppkey"))
    bought = tables["orders"].select("o_orderkey", "o_custkey").join(lines, "o_orderkey").join(homes, "s_suppkey")
    found = holders_of_all(bought, homes.join(nations, "n_nationkey"), "region", "n_nationkey", "o_custkey")
    return found.select("region", F.col("o_custkey").alias("custkey"), F.col("n").alias("nations"))


def word_list_covering_files(spark: SparkSession, folder: str) -> DataFrame:
    """A small set of files that together show every listed word that is in use: ``pick, collection, file_path, new_words``.

    Files are picked one after another, each adding at least nine tenths of the most that any file could.
    """
    words = clean_lists(token_lists(spark, folder)).select("token").distinct()
    # Most tokens are on no list: they are dropped before anything is shuffled.  The lists fit in memory, see `covering_groups`.
    used = tagged_tokens(spark, folder, None, keep=["file_path"]).join(F.broadcast(words), "token").select(SIDE, "file_path", "token").distinct()
    picks = covering_groups(used.select(F.struct(F.col(SIDE).alias("collection"), "file_path").alias("group"), F.col("token").alias("item")))
    return picks.select("pick", "group.*", F.col("new_items").alias("new_words"))
