"""Input hygiene: re-delivered lines, problem rows, and cleaned word lists.

Validation jobs return the flagged rows and also write two tables that
together hold every input row exactly once: the clean rows and a
quarantine with a reason per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.functions.tokens import line_text, strip_delimiters, token_array
from tallyset.operators.quality import first_delivery, mark_redeliveries
from tallyset.operators.setops import union_counts_tagged
from tallyset.operators.tokenize import SIDE, tokenize
from tallyset.plans.inputs import TOKENS_SQL, lines_of
from tallyset.session import fresh_location
from tallyset.sources.tables import token_lists

DEDUP_REDELIVERED_LINES_SQL = """
SELECT line_id, collection, file_path, byte_offset, value, written_at, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY ingested_at, line_id) AS rn FROM text_lines)
WHERE rn = 1
"""


def dedup_redelivered_lines(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """``text_lines`` without re-deliveries (first delivery per file line), written as a table."""
    kept = first_delivery(lines_of(spark, folder))
    table = table or fresh_location(spark, "first-deliveries")
    kept.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


DEDUP_UNION_COUNTS_SQL = (
    TOKENS_SQL.replace("FROM text_lines)", "FROM (" + DEDUP_REDELIVERED_LINES_SQL + "))", 1)
    + "SELECT token, count(*) AS cnt FROM ab GROUP BY token"
)


def dedup_union_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counted union of A and B where each file line counts once, however often it was delivered."""
    kept = first_delivery(lines_of(spark, folder)).where(F.col("collection").isin("A", "B"))
    toks = tokenize(kept, keep=["collection"], byte_offset="byte_offset").withColumnRenamed("collection", SIDE)
    return union_counts_tagged(toks.select("token", SIDE))


VALIDATE_TEXT_LINES_SQL = """
WITH r AS (
  SELECT line_id, value,
         row_number() OVER (PARTITION BY file_path, byte_offset ORDER BY ingested_at, line_id) > 1 AS again,
         CASE WHEN byte_offset = 0 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS text
  FROM text_lines),
s AS (
  SELECT line_id,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN again THEN 'redelivered'
              WHEN NOT regexp_matches(text, '[^ \t\n\r\f]') THEN 'no_tokens'
              WHEN strpos(value, chr(65533)) > 0 THEN 'replacement_char' END AS reason
  FROM r)
SELECT line_id, reason FROM s WHERE reason IS NOT NULL
"""


def line_problems(lines: DataFrame) -> DataFrame:
    """``text_lines`` rows with a ``reason`` column: the first problem found, or NULL for a clean row."""
    text = line_text("value", "byte_offset")
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col("_redelivered"), "redelivered")
        .when(F.size(token_array(text)) == 0, "no_tokens")
        .when(F.col("value").contains("�"), "replacement_char")
    )
    return mark_redeliveries(lines, out="_redelivered").withColumn("reason", reason).drop("_redelivered")


def validate_text_lines(spark: SparkSession, folder: str, clean: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Flag problem rows of ``text_lines`` with one reason each: ``line_id, reason``.

    Reasons, first match wins: ``null_value``, ``redelivered``,
    ``no_tokens``, ``replacement_char``.  Clean rows and flagged rows are
    written to two tables that together hold every input row once.
    """
    checked = line_problems(lines_of(spark, folder))
    clean = clean or fresh_location(spark, "clean-lines")
    quarantine = quarantine or fresh_location(spark, "quarantined-lines")
    # The checked rows are stored once, so both tables come from the same evaluation.
    checked_at = fresh_location(spark, "checked-lines")
    checked.write.mode("overwrite").parquet(checked_at)
    stored = spark.read.parquet(checked_at)
    stored.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean)
    stored.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine).select("line_id", "reason")


# --- word lists -----------------------------------------------------------------------

_CLEAN_LIST_SQL = r"""
WITH lst AS (SELECT list_name, regexp_replace(token, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g') AS token, added_at
             FROM token_lists),
clean AS (SELECT list_name, token, min(added_at) AS first_added_at FROM lst
          WHERE token IS NOT NULL AND token <> '' GROUP BY ALL)
"""
CLEAN_TOKEN_LISTS_SQL = _CLEAN_LIST_SQL + "SELECT list_name, token, first_added_at FROM clean"


def cleaned_entries(lists: DataFrame) -> DataFrame:
    """List entries with delimiters trimmed, plus an ``ok`` flag (false for NULL or empty)."""
    t = strip_delimiters("token")
    return lists.select("list_name", t.alias("token"), "added_at", F.coalesce(t != "", F.lit(False)).alias("ok"))


def clean_lists(lists: DataFrame) -> DataFrame:
    """One row per list and cleaned entry with the earliest time it was added."""
    return (
        cleaned_entries(lists)
        .where("ok")
        .groupBy("list_name", "token")
        .agg(F.min("added_at").alias("first_added_at"))
    )


def clean_token_lists(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Validated word lists: ``list_name, token, first_added_at``; NULL and empty entries are quarantined."""
    lists = token_lists(spark, folder)
    quarantine = quarantine or fresh_location(spark, "list-quarantine")
    empty = F.coalesce(strip_delimiters("token") == "", F.lit(True))
    lists.where(empty).write.mode("overwrite").parquet(quarantine)
    return clean_lists(lists)


BLOCKED_TOKEN_DIFFERENCE_SQL = TOKENS_SQL + _CLEAN_LIST_SQL.replace("WITH lst", ", lst") + """
SELECT token, count(*) AS cnt FROM tokens WHERE collection = 'A'
  AND token NOT IN (SELECT token FROM clean WHERE list_name = 'blocked')
GROUP BY token
"""


def blocked_token_difference(spark: SparkSession, folder: str, collection: str = "A", list_name: str = "blocked") -> DataFrame:
    """Token counts of one collection, minus every cleaned entry of one word list: ``token, cnt``.

    The counts are aggregated first, so the anti join sees one row per
    distinct token; Spark's adaptive planner broadcasts the list only when
    its measured size is under the broadcast threshold.
    """
    toks = tokenize(lines_of(spark, folder, [collection]), byte_offset="byte_offset")
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("cnt"))
    listed = clean_lists(token_lists(spark, folder).where(F.col("list_name") == list_name)).select("token")
    return counts.join(listed, "token", "left_anti")


BLOCKED_TOKEN_HITS_SQL = TOKENS_SQL + _CLEAN_LIST_SQL.replace("WITH lst", ", lst") + """,
counts AS (SELECT collection, token, count(*) AS cnt FROM tokens GROUP BY ALL)
SELECT c.list_name, k.collection, c.token, k.cnt FROM clean c JOIN counts k USING (token)
"""


def blocked_token_hits(spark: SparkSession, folder: str) -> DataFrame:
    """For every word list and collection, the listed words that occur there and how often."""
    from tallyset.plans.token_views import collection_token_counts

    counts = collection_token_counts(spark, folder)
    listed = clean_lists(token_lists(spark, folder)).select("list_name", "token")
    return listed.join(counts, "token").select("list_name", "collection", "token", "cnt")


# --- case- and composition-insensitive comparison ---------------------------------------


def _norm_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``token`` (the norm), ``a_cnt``, ``b_cnt``: exact counts per token first, then folded.

    The pandas UDF behind the norm sees each distinct token once, after the
    exact per-token aggregate has collapsed the occurrence stream.
    """
    from tallyset.functions.casefold import with_norm
    from tallyset.operators.setops import counts_tagged
    from tallyset.plans.inputs import side_tokens

    exact = counts_tagged(side_tokens(spark, folder))
    folded = with_norm(exact, "token", "norm")
    return folded.groupBy(F.col("norm").alias("token")).agg(F.sum("a_cnt").alias("a_cnt"), F.sum("b_cnt").alias("b_cnt"))


def casefolded_token_intersection(spark: SparkSession, folder: str) -> DataFrame:
    """Norms shared by A and B, with the occurrences on each side of tokens that fold to them."""
    return _norm_counts(spark, folder).where("a_cnt > 0 AND b_cnt > 0")


def casefolded_union_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counted union of A and B over folded tokens: ``token`` (the norm), ``cnt``."""
    c = _norm_counts(spark, folder)
    return c.select("token", (F.col("a_cnt") + F.col("b_cnt")).alias("cnt"))


def casefolded_token_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Norms of A that no B token folds to: ``token`` (the norm), ``cnt`` (A occurrences folding to it).

    One spelling in B removes the norm, whatever case or composition A
    uses: ``Straße`` in B removes ``straße`` from A.  ``STRASSE`` has the
    norm ``strasse`` and stays apart, since lower-casing is not full case
    folding.
    """
    c = _norm_counts(spark, folder)
    return c.where("a_cnt > 0 AND b_cnt = 0").select("token", F.col("a_cnt").alias("cnt"))
