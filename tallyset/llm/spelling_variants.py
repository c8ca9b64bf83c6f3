"""Groups the spellings of a corpus's words: a rare word one edit away from a far more frequent one is its variant.

Neighbours are found without comparing words.  All words are put in a trie, read forwards, and in a second
one, read backwards, and the nodes of both are numbered.  A node stands for a beginning, or for an ending, so
a pair of numbers (beginning, ending) spells a word with or without a letter in between:

- two words that differ in one replaced letter share the pair around that letter;
- a word with one letter more has, around that letter, a pair that the shorter word has at a cut.

A pair holds as many words as there are letters to put in its gap, so no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tallyset.llm.common import stored

#: A run of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]"
#: Words below this length have too many chance neighbours.
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent the form of a word has to be.
TIMES = 5
#: Beginnings of up to this many letters are numbered by their own code points, three of which fit a long.
HEAD = 3


def words_of(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """``doc_id`` and ``word`` for each run of ``least`` letters or more, A to Z in lower case; null texts have none."""
    upper = "".join(map(chr, range(65, 91)))
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def number_beginnings(words: DataFrame, spelled: Column, name: str) -> DataFrame:
    """``words`` with ``name``: the trie nodes that each string ``spelled`` passes, from the root to its end.

    ``spelled`` must be distinct.  Strings with a common head meet in one task in order, which walks the
    trie along them and only remembers the way to the latest.  Stored, since a node's number depends on
    the task that gave it.
    """
    columns, schema = words.columns, StructType([*words.schema.fields, StructField(name, ArrayType(LongType()))])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers below zero, counted up in each task; those of heads are above.
        next_number = -((TaskContext.get().partitionId() + 1) << 40)
        last, path = "", [0]
        for batch in batches:
            paths = []
            for word in batch.column("_spelled").to_pylist():
                shared = 0
                for old, new in zip(last, word):
                    if old != new:
                        break
                    shared += 1
                path = path[: shared + 1]
                for depth in range(shared, len(word)):
                    if depth < HEAD:
                        path.append((path[-1] << 21) + ord(word[depth]) + 1)
                    else:
                        path.append(next_number)
                        next_number += 1
                last = word
                paths.append(path)
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(paths, pa.list_(pa.int64()))], [*columns, name])

    ordered = words.withColumn("_spelled", spelled).repartition(F.left("_spelled", F.lit(HEAD))).sortWithinPartitions("_spelled")
    return stored(ordered.mapInArrow(number, schema), name)


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``less``, ``word``) of every word with others one edit away.

    ``vocabulary`` has distinct ``word`` and their frequency ``n``.  ``best`` is the most frequent
    neighbour, ``less`` its negative frequency, and the first in code-point order of several.
    """
    numbered = number_beginnings(vocabulary.select("word", "n"), F.col("word"), "beginnings")
    numbered = number_beginnings(numbered, F.reverse("word"), "endings")
    size = F.length("word")
    letter = lambda place: F.substring("word", place, F.lit(1))

    def pair(before: Column, after: Column, gap: bool, first: Column) -> Column:
        ends = F.get("beginnings", before).alias("beginning"), F.get("endings", after).alias("ending")
        return F.struct(*ends, F.lit(gap).alias("gap"), first.alias("first"))

    # Leaving out either of two equal letters in a row gives the same word: only the first one counts there.
    gaps = F.transform(F.sequence(F.lit(1), size), lambda i: pair(i - 1, size - i, True, (i == 1) | (letter(i) != letter(i - 1))))
    cuts = F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, size - i, False, F.lit(False)))
    pairs = numbered.where(size > 0).select(F.struct((-F.col("n")).alias("less"), "word").alias("own"), F.explode(F.concat(gaps, cuts)).alias("pair"))
    pairs = pairs.select("own", "pair.*")

    group = Window.partitionBy("beginning", "ending").orderBy("gap", "own")
    everyone = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    alike = Window.partitionBy("beginning", "ending", "gap").orderBy("own")
    all_alike = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = pairs.select(
        "*",
        F.first(F.when(~F.col("gap"), F.col("own")), ignorenulls=True).over(everyone).alias("shorter"),
        F.first(F.when(F.col("first"), F.col("own")), ignorenulls=True).over(everyone).alias("longer"),
        F.count_if("first").over(everyone).alias("n_longer"),
        F.count(F.lit(1)).over(all_alike).alias("n_alike"),
        F.first("own").over(all_alike).alias("top"),
        F.lead("own").over(alike).alias("next"),
    )
    replaced = F.when(F.col("top") == F.col("own"), F.col("next")).otherwise(F.col("top"))
    found = seen.select(
        "own.word",
        F.when(F.col("gap"), F.col("n_alike") - 1 + (F.col("first") & F.col("shorter").isNotNull()).cast("long"))
        .otherwise(F.col("n_longer"))
        .alias("n_near"),
        F.when(F.col("gap"), F.least(replaced, F.when(F.col("first"), F.col("shorter")))).otherwise(F.col("longer")).alias("best"),
    )
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that each ``word`` leads to by its ``form``.

    Forms must not lead in a circle.  Each pass doubles the steps taken, so chains end soon.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        taken = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = taken.select("word", "root")
        if taken.where("moved").isEmpty():
            return roots


def spelling_forms(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """Each frequent word of ``words`` (a row per occurrence) with the form that it is a variant of.

    Only words of ``least_letters`` and ``least_count`` occurrences or more take part, also as neighbours.
    A word's ``form`` is the most frequent word one edit away (of several, the first in code-point order)
    if that is at least ``times`` as frequent; else it is null.  ``root`` follows forms to the last.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (words one edit away) and ``form_n``.
    Null words are ignored; no words give no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could lead in a circle")
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    is_form = -F.col("best.less") >= times * F.col("n")
    found = vocabulary.join(neighbours(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
