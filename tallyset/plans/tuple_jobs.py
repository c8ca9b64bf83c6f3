"""Set and bag operations on whole rows of the ``tuples`` relation.

Rows of A and B compare on ``(k1, k2, k3)`` as whole values: NULL equals
NULL and NaN equals NaN (Spark's grouping semantics), -0.0 equals 0.0 and
is reported as 0.0, and ``k2`` compares exactly.  The same operators as
for tokens apply, with three key columns instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.operators.aggregates import key_membership
from tallyset.operators.setops import (
    counts_tagged,
    difference_tagged,
    except_all_of,
    intersect_all_of,
    intersection_tagged,
    symmetric_difference_of,
    union_counts_tagged,
)
from tallyset.operators.tokenize import SIDE
from tallyset.session import fresh_location
from tallyset.sources.tables import table_path, tuples
from tallyset.sources.text_files import check_output_location

KEYS = ["k1", "k2", "k3"]


def zero_signed(c: str) -> F.Column:
    """A double with -0.0 turned into 0.0 (NaN and NULL unchanged)."""
    return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c))


def tagged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``k1, k2, k3, side`` for relations A and B."""
    rows = tuples(spark, folder).where(F.col("relation").isin("A", "B"))
    return rows.select("k1", "k2", zero_signed("k3").alias("k3"), F.col("relation").alias(SIDE))


_ROWS_SQL = """
WITH t AS (SELECT relation AS side, k1, k2, CASE WHEN k3 = 0 THEN 0.0 ELSE k3 END AS k3
           FROM tuples WHERE relation IN ('A', 'B')),
c AS (SELECT k1, k2, k3, count(*) FILTER (WHERE side = 'A') AS a, count(*) FILTER (WHERE side = 'B') AS b
      FROM t GROUP BY k1, k2, k3)
"""
TUPLE_UNION_COUNTS_SQL = _ROWS_SQL + "SELECT k1, k2, k3, a + b AS cnt FROM c"
TUPLE_INTERSECTION_SQL = _ROWS_SQL + "SELECT k1, k2, k3 FROM c WHERE a > 0 AND b > 0"
TUPLE_DIFFERENCE_SQL = _ROWS_SQL + "SELECT k1, k2, k3 FROM c WHERE a > 0 AND b = 0"
TUPLE_MEMBERSHIP_SQL = _ROWS_SQL + "SELECT k1, k2, k3, a > 0 AS in_a, b > 0 AS in_b FROM c"
TUPLE_SYMMETRIC_DIFFERENCE_SQL = _ROWS_SQL + (
    "SELECT k1, k2, k3, CASE WHEN a > 0 THEN 'A' ELSE 'B' END AS side FROM c WHERE a = 0 OR b = 0"
)
TUPLE_INTERSECT_ALL_SQL = _ROWS_SQL + "SELECT k1, k2, k3, least(a, b) AS cnt FROM c WHERE least(a, b) > 0"
TUPLE_EXCEPT_ALL_SQL = _ROWS_SQL + "SELECT k1, k2, k3, a - b AS cnt FROM c WHERE a > b"
TUPLE_CHANGED_KEYS_SQL = _ROWS_SQL + """
SELECT k1, count(*) FILTER (WHERE a > 0 AND b = 0) AS only_a, count(*) FILTER (WHERE b > 0 AND a = 0) AS only_b
FROM c WHERE k1 IS NOT NULL GROUP BY k1
HAVING bool_or(a > 0) AND bool_or(b > 0) AND (only_a > 0 OR only_b > 0)
"""


def tuple_union_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct row of A or B with its total copies in both: ``k1, k2, k3, cnt``."""
    return union_counts_tagged(tagged_rows(spark, folder))


def tuple_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows present in both relations."""
    return intersection_tagged(tagged_rows(spark, folder))


def tuple_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of A that never occur in B."""
    return difference_tagged(tagged_rows(spark, folder))


def tuple_membership(spark: SparkSession, folder: str) -> DataFrame:
    """For every distinct row of A or B: ``in_a``, ``in_b``."""
    return key_membership(tagged_rows(spark, folder), KEYS)


def tuple_symmetric_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows in exactly one relation, with ``side``."""
    return symmetric_difference_of(counts_tagged(tagged_rows(spark, folder)), KEYS)


def tuple_intersect_all(spark: SparkSession, folder: str) -> DataFrame:
    """Bag intersection of the rows: ``cnt = min(a, b)``."""
    return intersect_all_of(counts_tagged(tagged_rows(spark, folder)), KEYS)


def tuple_except_all(spark: SparkSession, folder: str) -> DataFrame:
    """Bag difference of the rows: ``cnt = a - b`` where positive."""
    return except_all_of(counts_tagged(tagged_rows(spark, folder)), KEYS)


def tuple_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Record ids in both relations whose sets of ``(k2, k3)`` differ: ``k1, only_a, only_b``.

    Rows first collapse to per-row membership (one shuffle on the whole
    row), then to one row per id; a hot id reaches the second step as one
    row per distinct value pair, not per copy.
    """
    m = key_membership(tagged_rows(spark, folder).where(F.col("k1").isNotNull()), KEYS)
    per_id = m.groupBy("k1").agg(
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("only_a"),
        F.count_if(F.col("in_b") & ~F.col("in_a")).alias("only_b"),
        F.bool_or("in_a").alias("has_a"),
        F.bool_or("in_b").alias("has_b"),
    )
    changed = per_id.where("has_a AND has_b AND (only_a > 0 OR only_b > 0)")
    return changed.select("k1", "only_a", "only_b")


TUPLE_UPSERT_SQL = _ROWS_SQL + """
SELECT k1, k2, k3, count(*) AS cnt FROM t
WHERE side = 'B' OR k1 IS NULL OR k1 NOT IN (SELECT k1 FROM t WHERE side = 'B' AND k1 IS NOT NULL)
GROUP BY k1, k2, k3
"""


def tuple_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """A brought up to date with B: B's rows replace all A rows of their record id, and new ids are added.

    The updated relation is written to ``output`` with its repeated rows, replacing what is there.
    Returns its distinct rows with their copies: ``k1, k2, k3, cnt``.  A NULL id replaces nothing.
    """
    out = output or fresh_location(spark, "updated-tuples")
    check_output_location(out, [table_path(folder, "tuples")])
    rows = tagged_rows(spark, folder)
    new = rows.where(F.col(SIDE) == "B")
    replaced = new.where("k1 IS NOT NULL").select("k1").distinct()
    kept = rows.where(F.col(SIDE) == "A").join(replaced, "k1", "left_anti")
    new.unionByName(kept).select(*KEYS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("cnt"))
