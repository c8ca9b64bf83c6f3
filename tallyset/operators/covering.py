"""A small choice of groups that together hold every item, picked greedily.

The greedy choice always takes the group with the most items that are not covered yet, which would cost a
pass over the data for each pick.  What a group can add only ever gets less.  So after one pass, every group
that still adds nearly as much as the best one did is a good pick, and a pass yields many picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyset.session import fresh_location

#: Groups that are looked at between two passes; the others wait for the next one.
CANDIDATES = 500


def _without(held: DataFrame, covered: set) -> DataFrame:
    """The rows of ``held`` whose item is not ``covered``; they stay where they are, since the items fit in memory."""
    items = held.sparkSession.createDataFrame([(i,) for i in covered], held.select("item").schema)
    return held.join(F.broadcast(items), "item", "left_anti")


def covering_groups(held: DataFrame, share: float = 0.9) -> DataFrame:
    """Groups that together hold all items of ``held``: ``pick, group, new_items``.

    ``held`` has ``group`` (any type) and ``item``; repeated rows change nothing.  Picks count from 1 on.  Each one
    adds ``new_items``, at least ``share`` of the most that any group could have added then.  The items must
    fit in memory (words of lists, not of texts); groups and rows need not.
    """
    spark, location = held.sparkSession, fresh_location(held.sparkSession, "held-items")
    held.select("group", "item").dropna().distinct().write.parquet(location)
    left, covered, picks = spark.read.parquet(location), set(), []
    while True:
        if covered:
            left = _without(spark.read.parquet(location), covered)
        sizes = left.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
        best = sizes.orderBy(F.desc("n"), "group").limit(CANDIDATES).collect()
        if not best:
            break
        # No group can add more than this until the next pass.
        most = best[0].n
        close = spark.createDataFrame([(r.group,) for r in best if r.n >= share * most], held.select("group").schema)
        items = {r.group: set(r.new) for r in left.join(F.broadcast(close), "group").groupBy("group").agg(F.collect_set("item").alias("new")).collect()}
        for row in best:
            new = items.get(row.group, set()) - covered
            if len(new) >= share * most:
                picks.append((len(picks) + 1, row.group, len(new)))
                covered |= new
    group = held.schema["group"].dataType.simpleString()
    return spark.createDataFrame(picks, f"pick BIGINT, group {group}, new_items BIGINT")
