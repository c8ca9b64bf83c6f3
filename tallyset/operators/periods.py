"""Periods in which one side was active and another was not.

A side is active from each of its events on for a given time (``gap``).  Within a slot of that length, all
events of a side run into each other, so only the first and the last one count.  They are found by a partial
aggregate in every task; what is left to sort is bounded by the time that passed, not by the number of
events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyset.operators.tokenize import SIDE


def one_sided_changes(events: DataFrame, gap: str, keys: Sequence[str] = (), labels: tuple[str, str] = ("A", "B")) -> DataFrame:
    """When ``labels[0]`` starts and stops to be active alone: ``*keys``, ``at`` and ``alone``.

    ``events`` has the key columns, ``side`` and ``at`` (TIMESTAMP_NTZ, not NULL).  A side is active at a time
    ``t`` if it has an event later than ``t`` minus ``gap`` (such as ``'1 hour'``) and not later than ``t``.
    ``alone`` tells the state from ``at`` on; successive rows of a key differ in it.
    """
    keys, lasts = list(keys), F.expr(f"INTERVAL '{gap}'")
    slots = events.where(F.col(SIDE).isin(list(labels))).groupBy(*keys, SIDE, F.window("at", gap)).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    steps = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("step")), F.struct((F.col("last") + lasts).alias("at"), F.lit(-1).alias("step"))))
    steps = slots.select(*keys, SIDE, steps.alias("one")).groupBy(*keys, F.col("one.at").alias("at"))
    steps = steps.agg(*[F.sum(F.when(F.col(SIDE) == label, F.col("one.step")).otherwise(0)).alias(name) for label, name in zip(labels, ("left", "right"))])
    in_order = Window.partitionBy(*keys).orderBy("at")
    active = lambda name: F.sum(name).over(in_order) > 0
    states = steps.select(*keys, "at", (active("left") & ~active("right")).alias("alone"))
    before = F.coalesce(F.lag("alone").over(in_order), F.lit(False))
    return states.withColumn("before", before).where("alone <> before").drop("before")


def periods_of(changes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, from_time, to_time`` of each period between the ``changes``; ``to_time`` is NULL for one that has not ended."""
    following = F.lead("at").over(Window.partitionBy(*keys).orderBy("at"))
    return changes.select(*keys, F.col("at").alias("from_time"), following.alias("to_time"), "alone").where("alone").drop("alone")
