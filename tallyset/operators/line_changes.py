"""What changed between two versions of a file: lines dropped, added or moved.

Equal lines are matched copy by copy.  Of the matched lines, as many as possible are taken to have stayed in
place: the longest sequence that ascends in both versions.  Between changes, lines follow each other in both
versions alike.  Such a stretch stays or moves as a whole, so the sequence is searched among stretches, of
which near copies have few, however long they are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyset.operators.numbering import number_rows
from tallyset.session import fresh_location


def staying(places: list[int], sizes: list[int]) -> list[int]:
    """Which stretches to keep so that their ``places`` ascend and their ``sizes`` add up to the most.

    Of several such choices, the one with the earliest stretches, compared from the first on.
    """
    order = {place: i for i, place in enumerate(sorted(places))}
    # best[k]: the most lines of a sequence that starts at stretch k; tops, a binary indexed tree, has the most after a place.
    best, tops = [0] * len(places), [0] * (len(places) + 1)
    for k in range(len(places) - 1, -1, -1):
        behind = len(places) - 1 - order[places[k]]
        i, most = behind, 0
        while i:
            most, i = max(most, tops[i]), i & (i - 1)
        best[k] = most + sizes[k]
        i = behind + 1
        while i <= len(places):
            tops[i] = max(tops[i], best[k])
            i += i & -i
    kept, left, after = [], max(best, default=0), -1
    for k, place in enumerate(places):
        if left and best[k] == left and place > after:
            kept.append(k)
            left, after = left - sizes[k], place
    return kept


def _moved(ends: pd.DataFrame) -> pd.DataFrame:
    """First and last place of each stretch of a pair that moved; ``ends`` has the ends of all its stretches."""
    starts, stops = (ends[ends.is_start == flag].sort_values("a_place") for flag in (True, False))
    sizes = (stops.a_place.to_numpy() - starts.a_place.to_numpy() + 1).tolist()
    moved = [True] * len(starts)
    for k in staying(starts.b_place.tolist(), sizes):
        moved[k] = False
    return starts[["a_group", "b_group"]].assign(first=starts.a_place, last=stops.a_place.to_numpy())[moved]


def line_changes(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The changed lines of each pair of versions.

    ``pairs`` has ``a_group`` and ``b_group``; ``lines`` has ``side`` (``A`` or ``B``), ``group``, ``line`` and
    ``no``, the place of the line in its version.  Returns ``a_group, b_group, line, nth, change, a_no, b_no``:
    the ``nth`` copy of ``line`` is ``dropped`` (``b_no`` is NULL), ``added`` (``a_no`` is NULL) or ``moved``.
    """
    spark, pair = pairs.sparkSession, ["a_group", "b_group"]

    def stored(df: DataFrame, name: str) -> DataFrame:
        location = fresh_location(spark, name)
        df.write.parquet(location)
        return spark.read.parquet(location)

    copies = number_rows(lines.select("side", "group", "line", "no"), ["side", "group", "line"], ["no"], "nth")
    a, b = (
        pairs.join(copies.where(F.col("side") == side).select(F.col("group").alias(f"{name}_group"), "line", "nth", F.col("no").alias(f"{name}_no")), f"{name}_group")
        for side, name in (("A", "a"), ("B", "b"))
    )
    both = stored(a.join(b, [*pair, "line", "nth"], "full"), "matched-lines")
    placed = number_rows(both.where("a_no IS NOT NULL AND b_no IS NOT NULL"), pair, ["a_no"], "a_place")
    placed = stored(number_rows(placed, pair, ["b_no"], "b_place"), "placed-lines")
    beside = lambda step: placed.select(*pair, (F.col("a_place") + step).alias("a_place"), (F.col("b_place") + step).alias("b_place"))
    keys = [*pair, "a_place", "b_place"]
    ends = [placed.select(*keys).join(beside(step), keys, "left_anti").withColumn("is_start", F.lit(step == 1)) for step in (1, -1)]
    moved = ends[0].unionAll(ends[1]).groupBy(*pair).applyInPandas(_moved, "a_group string, b_group string, first long, last long")
    moved = moved.select(*pair, F.explode(F.sequence("first", "last")).alias("a_place"))
    columns = [*pair, "line", "nth", "change", "a_no", "b_no"]
    change = F.when(F.col("b_no").isNull(), "dropped").otherwise("added")
    found = both.where("a_no IS NULL OR b_no IS NULL").withColumn("change", change).select(*columns)
    return found.unionAll(placed.join(moved, [*pair, "a_place"]).withColumn("change", F.lit("moved")).select(*columns))
