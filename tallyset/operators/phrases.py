"""Phrases of several words found in lines of text.

The words of a phrase must follow one another directly.  Every run of words as long as some phrase is looked
up among the phrases, all in one pass over a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyset.functions.tokens import token_array


def phrase_hits(lines: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each phrase occurs in each collection, and in how many lines.

    ``lines`` has ``line_id`` (unique), ``collection`` and ``text``; ``phrases`` has ``list_name`` and
    ``phrase``.  Both are split into tokens, so white space between words does not matter; phrases of a list
    with the same tokens are one, and phrases without tokens are left out.  Overlapping occurrences all
    count.  Returns ``list_name, collection, phrase, cnt, line_cnt`` for phrases that occur, with the tokens of
    ``phrase`` joined by blanks.
    """
    words = token_array("phrase")
    wanted = phrases.where(F.size(words) > 0).select("list_name", F.array_join(words, " ").alias("phrase"), F.size(words).alias("n")).distinct()
    # The lengths of phrases are few, whatever the number of phrases.
    sizes = sorted(r.n for r in wanted.select("n").distinct().collect())
    split = lines.select("line_id", "collection", token_array("text").alias("words"))

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - n + 1)
        return F.when(F.size("words") >= n, F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.lit(n)), " ")))

    found = split.select("line_id", "collection", F.explode(F.flatten(F.array_compact(F.array(F.array().cast("array<string>"), *map(runs, sizes))))).alias("phrase"))
    per_line = found.join(wanted.drop("n"), "phrase").groupBy("list_name", "collection", "phrase", "line_id").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("list_name", "collection", "phrase").agg(F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("line_cnt"))
