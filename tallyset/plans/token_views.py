"""Token analyses of ``text_lines`` that return tables rather than text files.

Each job reads the lines once, tokenizes them in the scan stage and runs
keyed aggregates with map-side partial aggregation.  The per-token counts
of A and B (`_ab_counts`) are the common base of most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyset.functions.tokens import line_text, token_array
from tallyset.operators.aggregates import key_membership, exclusion_marker
from tallyset.operators.ranking import top_k, top_k_per_group
from tallyset.operators.setops import (
    counts_tagged,
    except_all_of,
    intersect_all_of,
    multiway_counts,
    multiway_intersection,
    partition_of,
    symmetric_difference_of,
    union_counts_tagged,
)
from tallyset.operators.tokenize import SIDE, tokenize
from tallyset.plans.inputs import TOKENS_SQL, lines_of, side_tokens, tagged_tokens, tasks_for, tokens_per_file
from tallyset.session import fresh_location

KEY = ["token"]


def _ab_counts(spark: SparkSession, folder: str) -> DataFrame:
    return counts_tagged(side_tokens(spark, folder))


# --- occurrence relations -----------------------------------------------------------

TAG_TOKEN_SOURCES_SQL = TOKENS_SQL + "SELECT token, side FROM ab"


def tag_token_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every token occurrence of A and B with the side it came from: ``token, side``."""
    return side_tokens(spark, folder)


TOKENIZE_LINES_SQL = r"""
WITH lines AS (
  SELECT line_id,
         regexp_extract_all(CASE WHEN byte_offset = 0 AND starts_with(value, chr(65279))
                                 THEN substr(value, 2) ELSE value END, '[^ \t\n\r\f]+') AS toks
  FROM text_lines)
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM lines
"""


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences of every line with their 1-based position: ``line_id, pos, token``."""
    return tokenize(lines_of(spark, folder), keep=["line_id"], position="pos", byte_offset="byte_offset")


READ_COLLECTION_LINES_SQL = r"""
SELECT line_id, CASE WHEN byte_offset = 0 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS value
FROM text_lines WHERE collection = 'A'
"""


def read_collection_lines(spark: SparkSession, folder: str, collection: str = "A") -> DataFrame:
    """The delivered lines of one collection as its jobs read them: ``line_id, value``."""
    lines = lines_of(spark, folder, [collection])
    return lines.select("line_id", line_text("value", "byte_offset").alias("value"))


# --- per-key aggregates ---------------------------------------------------------------

COLLECTION_TOKEN_COUNTS_SQL = TOKENS_SQL + "SELECT collection, token, count(*) AS cnt FROM tokens GROUP BY ALL"


def collection_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token within each collection: ``collection, token, cnt``."""
    toks = tagged_tokens(spark, folder, None).withColumnRenamed(SIDE, "collection")
    return toks.groupBy("collection", "token").agg(F.count(F.lit(1)).alias("cnt"))


TOKEN_MEMBERSHIP_SQL = TOKENS_SQL + (
    "SELECT token, bool_or(side = 'A') AS in_a, bool_or(side = 'B') AS in_b FROM ab GROUP BY token"
)


def token_membership(spark: SparkSession, folder: str) -> DataFrame:
    """For every token of A or B, whether it occurs in A and in B: ``token, in_a, in_b``."""
    return key_membership(side_tokens(spark, folder), KEY)


EXCLUSION_MARKERS_SQL = TOKENS_SQL + (
    "SELECT token, CAST(min(CASE side WHEN 'B' THEN -1 ELSE 0 END) AS INTEGER) AS marker FROM ab GROUP BY token"
)


def exclusion_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Marker table: every token of A or B, ``-1`` if it occurs in B, else ``0``."""
    return exclusion_marker(side_tokens(spark, folder), KEY)


_AB_COUNTS_SQL = TOKENS_SQL + """,
counts AS (SELECT token, count(*) FILTER (WHERE side = 'A') AS a_cnt, count(*) FILTER (WHERE side = 'B') AS b_cnt
           FROM ab GROUP BY token)
"""

SYMMETRIC_TOKEN_DIFFERENCE_SQL = _AB_COUNTS_SQL + (
    "SELECT token, CASE WHEN a_cnt > 0 THEN 'A' ELSE 'B' END AS side FROM counts WHERE a_cnt = 0 OR b_cnt = 0"
)


def symmetric_token_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in exactly one of A and B, labelled with it: ``token, side``."""
    return symmetric_difference_of(_ab_counts(spark, folder), KEY)


TOKEN_SET_PARTITION_SQL = _AB_COUNTS_SQL + (
    "SELECT token, a_cnt, b_cnt, CASE WHEN b_cnt = 0 THEN 'A_ONLY' WHEN a_cnt = 0 THEN 'B_ONLY' ELSE 'BOTH' END AS region "
    "FROM counts"
)


def token_set_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Every token with its A and B counts and region ``A_ONLY``/``B_ONLY``/``BOTH``."""
    return partition_of(_ab_counts(spark, folder), KEY)


TOKEN_INTERSECT_ALL_SQL = _AB_COUNTS_SQL + "SELECT token, least(a_cnt, b_cnt) AS cnt FROM counts WHERE least(a_cnt, b_cnt) > 0"


def token_intersect_all(spark: SparkSession, folder: str) -> DataFrame:
    """Bag intersection of the occurrences of A and B: ``token, cnt = min(a, b)``."""
    return intersect_all_of(_ab_counts(spark, folder), KEY)


TOKEN_EXCEPT_ALL_SQL = _AB_COUNTS_SQL + "SELECT token, a_cnt - b_cnt AS cnt FROM counts WHERE a_cnt > b_cnt"


def token_except_all(spark: SparkSession, folder: str) -> DataFrame:
    """Bag difference of the occurrences of A and B: ``token, cnt = a - b`` where positive."""
    return except_all_of(_ab_counts(spark, folder), KEY)


DIFFERENCE_WITH_COUNTS_SQL = _AB_COUNTS_SQL + "SELECT token, a_cnt FROM counts WHERE a_cnt > 0 AND b_cnt = 0"


def difference_with_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of A never in B, with their count in A: ``token, a_cnt``."""
    return _ab_counts(spark, folder).where("a_cnt > 0 AND b_cnt = 0").select("token", "a_cnt")


INTERSECTION_WITH_COUNTS_SQL = _AB_COUNTS_SQL + "SELECT token, a_cnt, b_cnt FROM counts WHERE a_cnt > 0 AND b_cnt > 0"


def intersection_with_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of both A and B with both counts: ``token, a_cnt, b_cnt``."""
    return _ab_counts(spark, folder).where("a_cnt > 0 AND b_cnt > 0")


VOCABULARY_OVERLAP_SUMMARY_SQL = _AB_COUNTS_SQL + """
SELECT coalesce(sum(a_cnt), 0)::BIGINT AS a_tokens, coalesce(sum(b_cnt), 0)::BIGINT AS b_tokens,
       count(*) FILTER (WHERE a_cnt > 0) AS a_distinct, count(*) FILTER (WHERE b_cnt > 0) AS b_distinct,
       count(*) FILTER (WHERE a_cnt > 0 AND b_cnt > 0) AS both_distinct, count(*) AS union_distinct,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE a_cnt > 0 AND b_cnt > 0)) / count(*) END AS jaccard,
       CASE WHEN sum(greatest(a_cnt, b_cnt)) > 0 THEN sum(least(a_cnt, b_cnt)) / sum(greatest(a_cnt, b_cnt)) END
         AS weighted_jaccard
FROM counts
"""


def vocabulary_overlap_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row of vocabulary sizes of A and B, their overlap and (weighted) Jaccard ratios."""
    c = _ab_counts(spark, folder)
    both = F.count_if((F.col("a_cnt") > 0) & (F.col("b_cnt") > 0))
    union = F.count(F.lit(1))
    mins = F.sum(F.least("a_cnt", "b_cnt"))
    maxs = F.sum(F.greatest("a_cnt", "b_cnt"))
    return c.agg(
        F.coalesce(F.sum("a_cnt"), F.lit(0)).cast("bigint").alias("a_tokens"),
        F.coalesce(F.sum("b_cnt"), F.lit(0)).cast("bigint").alias("b_tokens"),
        F.count_if(F.col("a_cnt") > 0).alias("a_distinct"),
        F.count_if(F.col("b_cnt") > 0).alias("b_distinct"),
        both.alias("both_distinct"),
        union.alias("union_distinct"),
        F.when(union > 0, both / union).alias("jaccard"),
        F.when(maxs > 0, mins / maxs).alias("weighted_jaccard"),
    )


MULTIWAY_UNION_COUNTS_SQL = TOKENS_SQL + """
SELECT token, count(*) FILTER (WHERE collection = 'A') AS a_cnt, count(*) FILTER (WHERE collection = 'B') AS b_cnt,
       count(*) FILTER (WHERE collection = 'C') AS c_cnt, count(*) AS cnt
FROM tokens WHERE collection IN ('A', 'B', 'C') GROUP BY token
"""


def multiway_union_counts(spark: SparkSession, folder: str, collections: Sequence[str] = ("A", "B", "C")) -> DataFrame:
    """Counted union of several collections with per-collection counts: ``token, a_cnt, b_cnt, c_cnt, cnt``."""
    return multiway_counts(side_tokens(spark, folder, collections), collections)


MULTIWAY_INTERSECTION_SQL = TOKENS_SQL + """
SELECT token FROM tokens WHERE collection = 'A' INTERSECT SELECT token FROM tokens WHERE collection = 'B'
INTERSECT SELECT token FROM tokens WHERE collection = 'C'
"""


def multiway_intersection_job(spark: SparkSession, folder: str, collections: Sequence[str] = ("A", "B", "C")) -> DataFrame:
    """Distinct tokens occurring in every listed collection."""
    return multiway_intersection(side_tokens(spark, folder, collections), collections)


COLLECTION_OVERLAP_MATRIX_SQL = TOKENS_SQL + """,
v AS (SELECT DISTINCT collection, token FROM tokens),
cs AS (SELECT DISTINCT collection FROM text_lines),
sizes AS (SELECT cs.collection, count(v.token) AS n FROM cs LEFT JOIN v USING (collection) GROUP BY cs.collection),
pairs AS (SELECT l.collection AS left_collection, r.collection AS right_collection, l.n AS ln, r.n AS rn
          FROM sizes l JOIN sizes r ON l.collection < r.collection),
shared AS (SELECT x.collection AS l, y.collection AS r, count(*) AS b FROM v x JOIN v y
           ON x.token = y.token AND x.collection < y.collection GROUP BY ALL)
SELECT left_collection, right_collection, coalesce(b, 0) AS both_distinct, ln + rn - coalesce(b, 0) AS union_distinct,
       CASE WHEN ln + rn - coalesce(b, 0) > 0 THEN coalesce(b, 0) / (ln + rn - coalesce(b, 0)) END AS jaccard
FROM pairs LEFT JOIN shared ON left_collection = l AND right_collection = r
"""


def collection_overlap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise vocabulary overlap of all collections.

    Tokens are grouped by the set of collections that contain them, so
    the pair expansion happens once per distinct collection set, not once
    per token.
    """
    toks = tagged_tokens(spark, folder, None).withColumnRenamed(SIDE, "collection")
    per_token = toks.groupBy("token").agg(F.array_sort(F.collect_set("collection")).alias("cs"))
    combos = per_token.groupBy("cs").agg(F.count(F.lit(1)).alias("n"))
    both = (
        combos.select(F.explode("cs").alias("l"), "cs", "n")
        .select("l", F.explode("cs").alias("r"), "n")
        .where(F.col("l") < F.col("r"))
        .groupBy("l", "r")
        .agg(F.sum("n").alias("both_distinct"))
    )
    sizes = combos.select(F.explode("cs").alias("collection"), "n").groupBy("collection").agg(F.sum("n").alias("size"))
    names = lines_of(spark, folder).select("collection").distinct()
    sized = names.join(sizes, "collection", "left").select("collection", F.coalesce("size", F.lit(0)).alias("size"))
    everyone = sized.agg(F.array_sort(F.collect_list(F.struct("collection", "size"))).alias("all"))
    pairs = (
        everyone.select(F.explode("all").alias("x"), "all")
        .select("x", F.explode("all").alias("y"))
        .where(F.col("x.collection") < F.col("y.collection"))
        .select(
            F.col("x.collection").alias("left_collection"),
            F.col("y.collection").alias("right_collection"),
            F.col("x.size").alias("ln"),
            F.col("y.size").alias("rn"),
        )
    )
    joined = pairs.join(
        both, (pairs.left_collection == both.l) & (pairs.right_collection == both.r), "left"
    ).select("left_collection", "right_collection", "ln", "rn", F.coalesce("both_distinct", F.lit(0)).alias("b"))
    union = F.col("ln") + F.col("rn") - F.col("b")
    return joined.select(
        "left_collection",
        "right_collection",
        F.col("b").cast("bigint").alias("both_distinct"),
        union.cast("bigint").alias("union_distinct"),
        F.when(union > 0, F.col("b") / union).alias("jaccard"),
    )


# --- rankings -------------------------------------------------------------------------

TOP_UNION_TOKENS_SQL = TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, token) AS INTEGER) AS place, token, cnt
FROM (SELECT token, count(*) AS cnt FROM ab GROUP BY token) ORDER BY cnt DESC, token LIMIT 100
"""


def top_union_tokens(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens of the counted union: ``place, token, cnt``."""
    ranked = top_k(union_counts_tagged(side_tokens(spark, folder)), k, [F.col("cnt").desc(), F.col("token").asc()])
    return ranked.select("place", "token", "cnt")


TOP_TOKENS_PER_COLLECTION_SQL = TOKENS_SQL + """
SELECT collection, place, token, cnt FROM (
  SELECT collection, token, cnt,
         CAST(row_number() OVER (PARTITION BY collection ORDER BY cnt DESC, token) AS INTEGER) AS place
  FROM (SELECT collection, token, count(*) AS cnt FROM tokens GROUP BY ALL)) WHERE place <= 20
"""


def top_tokens_per_collection(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of each collection: ``collection, place, token, cnt``."""
    counts = collection_token_counts(spark, folder)
    ranked = top_k_per_group(counts, ["collection"], k, [F.col("cnt").desc(), F.col("token").asc()])
    return ranked.select("collection", "place", "token", "cnt")


TOP_EXCLUSIVE_TOKENS_SQL = _AB_COUNTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY a_cnt DESC, token) AS INTEGER) AS place, token, a_cnt
FROM counts WHERE a_cnt > 0 AND b_cnt = 0 ORDER BY a_cnt DESC, token LIMIT 50
"""


def top_exclusive_tokens(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent tokens of A that never occur in B: ``place, token, a_cnt``."""
    only_a = difference_with_counts(spark, folder)
    ranked = top_k(only_a, k, [F.col("a_cnt").desc(), F.col("token").asc()])
    return ranked.select("place", "token", "a_cnt")


# --- per file, per line, per day --------------------------------------------------------

TOKEN_DOCUMENT_FREQUENCY_SQL = TOKENS_SQL + """
SELECT collection, token, count(DISTINCT file_path) AS files, count(DISTINCT line_id) AS lines, count(*) AS cnt
FROM tokens GROUP BY ALL
"""


def token_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection and token, the files and lines containing it and its occurrences.

    The tokens of a line are sorted within its row, where the first of equal ones stands for the line.  So
    lines are no keys of any aggregate, and what a task holds grows with the vocabulary of its files.
    """
    lines = lines_of(spark, folder).select("collection", "file_path", F.array_sort(token_array(line_text())).alias("tokens"))
    is_first = lambda token, i: (i == 0) | (F.get("tokens", i - 1) != token)
    marked = F.transform("tokens", lambda token, i: F.struct(token.alias("token"), is_first(token, i).alias("is_first")))
    toks = lines.select("collection", "file_path", F.inline(marked))
    per_file = toks.groupBy("collection", "token", "file_path").agg(F.count_if("is_first").alias("lines"), F.count(F.lit(1)).alias("cnt"))
    return per_file.groupBy("collection", "token").agg(
        F.count("file_path").alias("files"), F.sum("lines").alias("lines"), F.sum("cnt").alias("cnt")
    )


FILE_VOCABULARY_STATS_SQL = TOKENS_SQL + """,
files AS (SELECT DISTINCT collection, file_path FROM text_lines),
ft AS (SELECT collection, file_path, token, count(*) AS n FROM tokens GROUP BY ALL),
tc AS (SELECT token, count(DISTINCT collection) AS nc FROM tokens GROUP BY token),
agg AS (SELECT collection, file_path, sum(n) AS tokens, count(*) AS distinct_tokens,
               count(*) FILTER (WHERE nc = 1) AS exclusive_tokens
        FROM ft JOIN tc USING (token) GROUP BY ALL)
SELECT collection, file_path, coalesce(tokens, 0)::BIGINT AS tokens, coalesce(distinct_tokens, 0) AS distinct_tokens,
       coalesce(exclusive_tokens, 0) AS exclusive_tokens
FROM files LEFT JOIN agg USING (collection, file_path)
"""


def file_vocabulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per input file: tokens, distinct tokens, and distinct tokens no other collection has.

    The counts of each file are stored, as they are read for all tokens and again for the exclusive ones.  Only
    exclusive tokens go back to their files, so what is sent grows with the input and not with files times tasks.
    """
    file = ["collection", "file_path"]
    lines = lines_of(spark, folder)
    location = fresh_location(spark, "file-vocabularies")
    tokens_per_file(lines).write.parquet(location)
    counts, tasks = spark.read.parquet(location), tasks_for(lines)
    collections = counts.select("token", "collection").distinct().repartition(tasks, "token").groupBy("token").agg(F.count(F.lit(1)).alias("nc"))
    exclusive = counts.select(*file, "token").repartition(tasks, "token").join(collections.where("nc = 1"), "token", "left_semi")
    exclusive = exclusive.groupBy(*file).agg(F.count(F.lit(1)).alias("exclusive_tokens"))
    totals = counts.groupBy(*file).agg(F.sum("cnt").alias("tokens"), F.count(F.lit(1)).alias("distinct_tokens"))
    out = lines.select(*file).distinct().join(totals, file, "left").join(exclusive, file, "left")
    return out.select(*file, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tokens", "distinct_tokens", "exclusive_tokens")])


COLLECTION_SUMMARY_SQL = TOKENS_SQL + """,
per_line AS (
  SELECT collection, file_path, value,
         len(regexp_extract_all(CASE WHEN byte_offset = 0 AND starts_with(value, chr(65279))
                                     THEN substr(value, 2) ELSE value END, '[^ \t\n\r\f]+')) AS n
  FROM text_lines),
rows_ AS (SELECT collection, count(*) AS row_count, count(*) FILTER (WHERE value IS NULL) AS null_rows,
                 count(*) FILTER (WHERE value IS NOT NULL AND n = 0) AS no_token_rows,
                 coalesce(sum(n), 0)::BIGINT AS tokens, count(DISTINCT file_path) AS files
          FROM per_line GROUP BY collection),
d AS (SELECT collection, count(DISTINCT token) AS distinct_tokens FROM tokens GROUP BY collection)
SELECT collection, row_count, null_rows, no_token_rows, tokens, coalesce(distinct_tokens, 0) AS distinct_tokens, files
FROM rows_ LEFT JOIN d USING (collection)
"""


def collection_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection: rows, NULL rows, rows without tokens, tokens, distinct tokens, files."""
    from tallyset.functions.tokens import token_array

    lines = lines_of(spark, folder)
    n = F.coalesce(F.array_size(token_array(line_text("value", "byte_offset"))), F.lit(0))
    per_line = lines.select("collection", "file_path", F.col("value").isNull().alias("is_null"), n.alias("n"))
    rows = per_line.groupBy("collection").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("is_null").alias("null_rows"),
        F.count_if(~F.col("is_null") & (F.col("n") == 0)).alias("no_token_rows"),
        F.sum("n").cast("bigint").alias("tokens"),
        F.count_distinct("file_path").alias("files"),
    )
    toks = tagged_tokens(spark, folder, None).withColumnRenamed(SIDE, "collection")
    distinct = toks.distinct().groupBy("collection").agg(F.count(F.lit(1)).alias("distinct_tokens"))
    out = rows.join(distinct, "collection", "left")
    return out.select(
        "collection",
        "row_count",
        "null_rows",
        "no_token_rows",
        "tokens",
        F.coalesce("distinct_tokens", F.lit(0)).alias("distinct_tokens"),
        "files",
    )


DAILY_NEW_TOKENS_SQL = TOKENS_SQL + """,
firsts AS (SELECT collection, token, min(CAST(written_at AS DATE)) AS d FROM tokens GROUP BY ALL),
days AS (SELECT DISTINCT collection, CAST(written_at AS DATE) AS written_day FROM text_lines),
news AS (SELECT collection, d AS written_day, count(*) AS n FROM firsts GROUP BY ALL)
SELECT collection, written_day, coalesce(n, 0) AS new_tokens,
       sum(coalesce(n, 0)) OVER (PARTITION BY collection ORDER BY written_day)::BIGINT AS cumulative_distinct
FROM days LEFT JOIN news USING (collection, written_day)
"""


def daily_new_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection and writing day: first-seen tokens and the running vocabulary size.

    The running sum is a window per collection over its days only (one
    row per day), never over tokens.
    """
    toks = tagged_tokens(spark, folder, None, keep=["written_at"]).withColumnRenamed(SIDE, "collection")
    firsts = toks.groupBy("collection", "token").agg(F.min(F.to_date("written_at")).alias("written_day"))
    news = firsts.groupBy("collection", "written_day").agg(F.count(F.lit(1)).alias("n"))
    days = lines_of(spark, folder).select("collection", F.to_date("written_at").alias("written_day")).distinct()
    joined = days.join(news, ["collection", "written_day"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    running = Window.partitionBy("collection").orderBy("written_day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "collection",
        "written_day",
        F.col("n").cast("bigint").alias("new_tokens"),
        F.sum("n").over(running).cast("bigint").alias("cumulative_distinct"),
    )


DAILY_TOKEN_OVERLAP_SQL = TOKENS_SQL + """,
days AS (SELECT DISTINCT CAST(written_at AS DATE) AS written_day FROM text_lines WHERE collection IN ('A', 'B')),
m AS (SELECT CAST(written_at AS DATE) AS written_day, token, bool_or(collection = 'A') AS ia, bool_or(collection = 'B') AS ib
      FROM tokens WHERE collection IN ('A', 'B') GROUP BY ALL),
s AS (SELECT written_day, count(*) FILTER (WHERE ia) AS a_distinct, count(*) FILTER (WHERE ib) AS b_distinct,
             count(*) FILTER (WHERE ia AND ib) AS both_distinct, count(*) AS union_distinct FROM m GROUP BY ALL)
SELECT written_day, coalesce(a_distinct, 0) AS a_distinct, coalesce(b_distinct, 0) AS b_distinct,
       coalesce(both_distinct, 0) AS both_distinct, coalesce(union_distinct, 0) AS union_distinct,
       CASE WHEN union_distinct > 0 THEN both_distinct / union_distinct END AS jaccard
FROM days LEFT JOIN s USING (written_day)
"""


def daily_token_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per writing day, the distinct tokens of A, of B, of both and of either, and their Jaccard ratio."""
    toks = tagged_tokens(spark, folder, ("A", "B"), keep=["written_at"])
    day = toks.withColumn("written_day", F.to_date("written_at")).drop("written_at")
    m = key_membership(day, ["written_day", "token"])
    s = m.groupBy("written_day").agg(
        F.count_if("in_a").alias("a_distinct"),
        F.count_if("in_b").alias("b_distinct"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("both_distinct"),
        F.count(F.lit(1)).alias("union_distinct"),
    )
    days = lines_of(spark, folder, ("A", "B")).select(F.to_date("written_at").alias("written_day")).distinct()
    out = days.join(s, "written_day", "left")
    cols = ["a_distinct", "b_distinct", "both_distinct", "union_distinct"]
    out = out.select("written_day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return out.withColumn(
        "jaccard", F.when(F.col("union_distinct") > 0, F.col("both_distinct") / F.col("union_distinct"))
    )


# --- whole lines ------------------------------------------------------------------------

_LINE_SQL = r"""
WITH l AS (
  SELECT collection,
         array_to_string(regexp_extract_all(CASE WHEN byte_offset = 0 AND starts_with(value, chr(65279))
                                                  THEN substr(value, 2) ELSE value END, '[^ \t\n\r\f]+'), ' ') AS line
  FROM text_lines WHERE collection IN ('A', 'B')),
c AS (SELECT line, count(*) FILTER (WHERE collection = 'A') AS a_cnt, count(*) FILTER (WHERE collection = 'B') AS b_cnt
      FROM l WHERE line <> '' GROUP BY line)
"""
SHARED_LINES_SQL = _LINE_SQL + "SELECT line, a_cnt, b_cnt FROM c WHERE a_cnt > 0 AND b_cnt > 0"
LINE_DIFFERENCE_SQL = _LINE_SQL + "SELECT line, a_cnt FROM c WHERE a_cnt > 0 AND b_cnt = 0"


def _line_counts(spark: SparkSession, folder: str) -> DataFrame:
    from tallyset.functions.tokens import joined_tokens
    from tallyset.operators.aggregates import side_counts

    lines = lines_of(spark, folder, ("A", "B"))
    keyed = lines.select(joined_tokens(line_text("value", "byte_offset")).alias("line"), F.col("collection").alias(SIDE))
    return side_counts(keyed.where(F.col("line").isNotNull()), ["line"])


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized line texts (tokens joined by single spaces) found in both A and B, with row counts."""
    return _line_counts(spark, folder).where("a_cnt > 0 AND b_cnt > 0")


def line_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized line texts of A that are the line of no B row, with their A row count."""
    return _line_counts(spark, folder).where("a_cnt > 0 AND b_cnt = 0").select("line", "a_cnt")
