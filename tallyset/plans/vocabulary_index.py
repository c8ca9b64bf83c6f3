"""A stored index of monthly vocabularies that answers set expressions without reading the text again.

Each distinct token has a number, and each vocabulary (the tokens of a collection in a month) is a bitmap over
these numbers.  It is stored as 64-bit words, and words without a token are left out.  Union, intersection
and difference work on 64 tokens at a time, and one pass over the words answers any number of expressions.

The index grows by segments: one for the first lines and one for each later extension, which only reads the
lines that arrived since.  New tokens take the next numbers.  A segment counts once its row in the segment
log is written, so what a stopped run left behind is never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.functions.times import wall_clock
from tallyset.operators.expressions import Expression, labels_in
from tallyset.operators.numbering import number_rows
from tallyset.operators.tokenize import tokenize
from tallyset.plans.inputs import TOKENS_SQL, line_input_locations, lines_of
from tallyset.session import fresh_location
from tallyset.sources.text_files import check_output_location

SEGMENTS = "segment INT, location STRING, n_tokens BIGINT, reached TIMESTAMP_NTZ, months ARRAY<DATE>"
TOKENS = "token STRING, id BIGINT"
#: Labels name a collection, and after an ``@`` how many months later (or, below zero, earlier) its vocabulary is taken.
EXPRESSIONS: dict[str, Expression] = {
    "only_a": ("difference", "A", ("union", "B", "C")),
    "shared": ("intersection", "A", "B", "C"),
    "taken_over": ("difference", ("intersection", "B", "A@-1"), "B@-1"),
}

STORED_VOCABULARY_INDEX_SQL = TOKENS_SQL + """,
v AS (SELECT DISTINCT token, collection AS c, CAST(date_trunc('month', written_at) AS DATE) AS m FROM tokens),
months AS (SELECT DISTINCT CAST(date_trunc('month', written_at) AS DATE) AS m FROM text_lines),
n AS (SELECT DISTINCT token, m FROM v UNION SELECT token, CAST(m + INTERVAL 1 MONTH AS DATE) FROM v),
flags AS (
  SELECT n.m, bool_or(v.m = n.m AND c = 'A') AS a, bool_or(v.m = n.m AND c = 'B') AS b, bool_or(v.m = n.m AND c = 'C') AS c,
         bool_or(v.m < n.m AND c = 'A') AS a_before, bool_or(v.m < n.m AND c = 'B') AS b_before
  FROM n JOIN v ON v.token = n.token AND v.m IN (n.m, CAST(n.m - INTERVAL 1 MONTH AS DATE)) GROUP BY n.token, n.m),
counts AS (
  SELECT m, count_if(a AND NOT b AND NOT c) AS only_a, count_if(a AND b AND c) AS shared, count_if(b AND a_before AND NOT b_before) AS taken_over
  FROM flags GROUP BY m)
SELECT e AS expression, months.m AS month,
       coalesce(CASE e WHEN 'only_a' THEN only_a WHEN 'shared' THEN shared ELSE taken_over END, 0) AS tokens
FROM months CROSS JOIN unnest(['only_a', 'shared', 'taken_over']) AS t(e) LEFT JOIN counts USING (m)
"""


def segments(spark: SparkSession, index: str) -> list:
    """The valid segments of an index, in order."""
    try:
        return sorted(spark.read.schema(SEGMENTS).parquet(f"{index}/_segments").collect(), key=lambda s: s.segment)
    except AnalysisException as err:  # nothing is indexed yet
        if err.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _read(spark: SparkSession, locations: list[str], part: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{at}/{part}" for at in locations]) if locations else spark.createDataFrame([], schema)


def extend_index(lines: DataFrame, index: str) -> None:
    """Add the vocabularies of ``lines`` to the index at ``index``, which is made if there is none.

    ``lines`` has ``collection``, ``byte_offset``, ``value``, ``written_at`` and ``ingested_at``.  Lines that
    are indexed already change nothing.
    """
    spark, done = lines.sparkSession, segments(lines.sparkSession, index)
    location = f"{index}/{fresh_location(spark, 'segment').rsplit('/', 1)[-1]}"
    month = F.trunc(F.to_date("written_at"), "month").alias("month")
    reached = lines.agg(F.max("ingested_at").alias("reached"), F.collect_set(month).alias("months")).first()
    if reached.reached is None:
        return
    found = tokenize(lines.withColumn("month", month), keep=["collection", "month"], byte_offset="byte_offset").distinct()
    found.write.parquet(f"{location}/found")
    found = spark.read.parquet(f"{location}/found")
    earlier = [s.location for s in done]
    known = _read(spark, earlier, "tokens", TOKENS)
    first = done[-1].n_tokens if done else 0
    new = number_rows(found.select("token").distinct().join(known, "token", "left_anti"), [], ["token"], "n")
    new.select("token", (F.col("n") - 1 + first).alias("id")).write.parquet(f"{location}/tokens")
    words = found.join(_read(spark, [*earlier, location], "tokens", TOKENS), "token").groupBy("collection", "month", F.shiftright("id", 6).alias("word"))
    bit = F.expr("shiftleft(1L, CAST(id & 63 AS INT))")
    words.agg(F.bit_or(bit).alias("bits")).write.parquet(f"{location}/words")
    n_tokens = first + spark.read.parquet(f"{location}/tokens").count()
    row = (len(done), location, n_tokens, reached.reached, sorted(reached.months))
    spark.createDataFrame([row], SEGMENTS).write.mode("append").parquet(f"{index}/_segments")


def _bits(expression: Expression, words: dict[str, Column]) -> Column:
    """The word of an expression's value from those of its labels."""
    if isinstance(expression, str):
        return words[expression]
    operation, *parts = expression
    first, *rest = [_bits(part, words) for part in parts]
    match operation:
        case "union":
            return reduce(Column.bitwiseOR, rest, first)
        case "intersection":
            return reduce(Column.bitwiseAND, rest, first)
        case "difference":
            return first.bitwiseAND(F.bitwise_not(reduce(Column.bitwiseOR, rest)))
    raise ValueError(f"unknown set operation {operation!r}")


def count_tokens(spark: SparkSession, index: str, expressions: dict[str, Expression]) -> DataFrame:
    """How many tokens each expression has in each month with lines, from the index alone: ``expression, month, tokens``.

    See ``EXPRESSIONS`` for the labels.  A vocabulary without lines is empty.
    """
    done = segments(spark, index)
    if not done:
        raise ValueError(f"there is no index at {index!r}")
    words = _read(spark, [s.location for s in done], "words", "collection STRING, month DATE, word BIGINT, bits BIGINT")
    labels = sorted({label for e in expressions.values() for label in labels_in(e)})
    taken = []
    for label in labels:
        collection, _, months = label.partition("@")
        # A vocabulary of the month before belongs to the answer for the month after it.
        moved = F.add_months("month", -int(months or 0)).alias("month")
        taken.append(F.when(F.col("collection") == collection, F.struct(moved, F.lit(label).alias("label"))))
    each = words.select("word", "bits", F.explode(F.array_compact(F.array(*taken))).alias("of")).select("word", "bits", "of.*")
    side_by_side = each.groupBy("month", "word").agg(
        *[F.coalesce(F.bit_or(F.when(F.col("label") == label, F.col("bits"))), F.lit(0)).alias(f"bits_{i}") for i, label in enumerate(labels)]
    )
    columns = {label: F.col(f"bits_{i}") for i, label in enumerate(labels)}
    sums = side_by_side.groupBy("month").agg(*[F.sum(F.bit_count(_bits(e, columns))).alias(f"n_{i}") for i, e in enumerate(expressions.values())])
    months = spark.createDataFrame([(m,) for m in sorted({m for s in done for m in s.months})], "month DATE")
    answers = F.explode(F.array(*[F.struct(F.lit(name).alias("expression"), F.col(f"n_{i}").alias("tokens")) for i, name in enumerate(expressions)]))
    found = months.join(sums, "month", "left").select("month", answers.alias("one"))
    return found.select("one.expression", "month", F.coalesce("one.tokens", F.lit(0)).cast("long").alias("tokens"))


def stored_vocabulary_index(
    spark: SparkSession, folder: str, index: str | None = None, expressions: dict[str, Expression] = EXPRESSIONS
) -> DataFrame:
    """Bring the index at ``index`` up to date with ``text_lines`` and answer ``expressions`` from it.

    Only lines that arrived after the latest one in the index are read.  Without ``index`` a new one is made.
    """
    index = index or fresh_location(spark, "vocabulary-index")
    check_output_location(index, line_input_locations(spark, folder))
    lines, done = lines_of(spark, folder), segments(spark, index)
    extend_index(lines.where(F.col("ingested_at") > wall_clock(done[-1].reached)) if done else lines, index)
    return count_tokens(spark, index, expressions)
