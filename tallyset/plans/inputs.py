"""Token relations built from the ``text_lines`` table, shared by the jobs.

One scan of ``text_lines`` serves both sides of a set operation: the
collection column is the side label, so A and B are tokenized together
and meet in a single keyed aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.operators.tokenize import SIDE, tokenize
from tallyset.sources.tables import table_path, text_lines

# DuckDB statement prefix that states the same tokenization over ``text_lines``:
# a leading U+FEFF is dropped on the first line of a file, then tokens are the
# maximal runs of characters other than space, tab, LF, CR and form feed.
TOKENS_SQL = r"""
WITH lines AS (
  SELECT line_id, collection, file_path, byte_offset, written_at, ingested_at,
         CASE WHEN byte_offset = 0 AND starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS text
  FROM text_lines),
tokens AS (
  SELECT line_id, collection, file_path, written_at, ingested_at,
         unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS token
  FROM lines),
ab AS (SELECT token, collection AS side FROM tokens WHERE collection IN ('A', 'B'))
"""

#: Bytes from which on the lines of a file are not brought together in one task.
LONG_FILE = 4 << 20
#: Lines that one task is dealt, about, however many there are.
LINES_PER_TASK = 50_000


def lines_of(spark: SparkSession, folder: str, collections: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``text_lines`` (optionally some collections)."""
    return text_lines(spark, folder, collections)


def tagged_tokens(
    spark: SparkSession,
    folder: str,
    collections: Sequence[str] | None = ("A", "B"),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Token occurrences labelled with their collection: ``*keep, side, token``."""
    lines = lines_of(spark, folder, collections)
    toks = tokenize(lines, keep=[*keep, "collection"], byte_offset="byte_offset")
    return toks.withColumnRenamed("collection", SIDE)


def side_tokens(spark: SparkSession, folder: str, collections: Sequence[str] = ("A", "B")) -> DataFrame:
    """``token, side`` for the listed collections (the key-first shape the set operators expect)."""
    return tagged_tokens(spark, folder, collections).select("token", SIDE)


def tasks_for(lines: DataFrame) -> int:
    """Tasks among which ``lines`` are dealt: those of a shuffle, and more for a large input, so that none grows with it."""
    return max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // LINES_PER_TASK))


def tokens_per_file(lines: DataFrame) -> DataFrame:
    """How often each token occurs in each file of ``lines``: ``collection, file_path, token, cnt``.

    The lines of a file are brought together before they are tokenized: text takes less room in a shuffle than
    its tokens, each with the name of the file, and the counts of a file then lie side by side.  Only files
    longer than `LONG_FILE` are tokenized where their lines are, as one file may hold much of the input.
    """
    file = ["collection", "file_path"]
    tasks, lines = tasks_for(lines), lines.select(*file, "byte_offset", "value")
    long_files = F.broadcast(lines.where(F.col("byte_offset") >= LONG_FILE).select(*file).distinct())
    parts = lines.join(long_files, file, "left_anti").repartition(tasks, *file), lines.join(long_files, file, "left_semi")
    counts = [tokenize(part, keep=file, byte_offset="byte_offset").groupBy(*file, "token").agg(F.count(F.lit(1)).alias("cnt")) for part in parts]
    return counts[0].unionAll(counts[1])


def line_input_locations(spark: SparkSession, folder: str) -> list[str]:
    """Where ``text_lines`` lies: a result location must not overlap it."""
    return [table_path(folder, "text_lines")]
