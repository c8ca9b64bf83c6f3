"""Removes passages of ``WINDOW`` words that an earlier document holds, by relative Lempel-Ziv parsing.

Documents are factored against reference blocks, each as far as it agrees with the block:

1. **Index.**  Of the grams in a window of ``WINDOW`` words, the one with the smallest hash is its anchor, so
   equal windows have equal anchors.  The first document with an anchor gives the reference block for it:
   the words that windows around the anchor reach.
2. **Factors.**  Wherever a later document has the anchor, the longest factor around it is taken from the
   block.  A factor of ``WINDOW`` words or more is a duplicate span.
3. **Boundaries.**  A window across the end of a factor can still occur in a document between the two.  Only
   such windows are looked up among each other, by a hash of all their words.

A block belongs to one anchor and windows across boundaries to one content, whose first document is found by
a partial minimum in every task.  No task has to hold all documents that share a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.llm.common import slices, stored
from tallyset.sources.tables import read_table

WINDOW = 50
GRAM = 10
#: Words of a long text that are looked at together; places among them fit ``PLACE_BITS``.
PART = 1_000_000
PLACE_BITS = 24
FACTORS = np.random.default_rng(11).integers(0, 2**63, WINDOW, np.uint64) * 2 + 1
#: What identifies a row: its id, and a hash of its text where ids repeat.
ROW = ["id", "text_hash"]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words from their own hashes; none if there are fewer words."""
    n = max(len(words) - size + 1, 0)
    sums = np.zeros(n, np.uint64)
    for k in range(size):
        sums += words[k : k + n] * FACTORS[k]
    return (sums ^ sums >> np.uint64(31)) * FACTORS[0]


def anchors(words: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Key and place of each anchor, and the first and the number of the windows around it, for a part of the text at a time."""
    for at in range(0, max(len(words) - WINDOW + 1, 0), PART):
        grams = run_hashes(words[at : at + PART + WINDOW - 1], GRAM)
        # The place in the low bits makes the first of equal grams the smallest.
        low = np.uint64((1 << PLACE_BITS) - 1)
        least = grams & ~low | np.arange(len(grams), dtype=np.uint64)
        width, span = WINDOW - GRAM + 1, 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        n = len(grams) - width + 1
        place = (np.minimum(least[:n], least[width - span :][:n]) & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        place = place[first]
        yield grams[place].view(np.int64), place + at, first + at, np.diff(np.append(first, n))


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], [*columns])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of all texts."""
    for batch in slices(batches, "text"):
        rows, found = [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            for part in anchors(word_hashes(text.encode().split())):
                rows.append(np.full(len(part[0]), i))
                found.append(part)
        if found:
            rows = np.concatenate(rows)
            columns = dict(zip(("key", "place", "start", "n"), map(np.concatenate, zip(*found, strict=True)), strict=True))
            yield _batch({**{c: batch.column(c).to_numpy()[rows] for c in ROW}, **columns})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each listed anchor the hashes of the windows around it, and how far the first one starts before it."""
    for batch in slices(batches, "text"):
        rows, found, blocks, is_first = [], [], [], []
        for i, (text, places) in enumerate(zip(batch.column("text").to_pylist(), batch.column("anchors").to_pylist(), strict=True)):
            windows = run_hashes(word_hashes(text.encode().split()), WINDOW)
            for a in places:
                rows.append(i)
                found.append((a["key"], a["start"], a["place"] - a["start"]))
                blocks.append(windows[a["start"] : a["start"] + a["n"]].tobytes())
                is_first.append(a["is_first"])
        for at in range(0, len(rows), 50_000):
            some = slice(at, at + 50_000)
            key, start, before = np.array(found[some], np.int64).T
            ids = {c: batch.column(c).to_numpy()[rows[some]] for c in ROW}
            yield _batch({"key": key, **ids, "start": start, "before": before, "windows": pa.array(blocks[some], pa.binary()), "is_first": pa.array(is_first[some], pa.bool_())})


def longest_factor(own: np.ndarray, own_before: int, block: np.ndarray, block_before: int) -> tuple[int, int]:
    """First and last (exclusive) of the windows ``own`` that ``block`` has at the same distance from the anchor.

    ``before`` says how far the first window starts before the anchor.  A factor covers windows next to each other.
    """
    shift = own_before - block_before
    low, high = max(shift, 0), min(len(own), len(block) + shift)
    same = np.flatnonzero(own[low:high] == block[low - shift : high - shift]) if high > low else []
    return (low + int(same[0]), low + int(same[-1]) + 1) if len(same) else (0, 0)


def _factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Duplicate spans (``n`` windows from ``start``), and windows across boundaries with their hash ``window``."""
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("start", "before", "windows", "block_before", "block", "is_first")]
        rows, starts, sizes, across = [], [], [], []
        for i, (start, before, windows, block_before, block, is_first) in enumerate(zip(*columns, strict=True)):
            own = np.frombuffer(windows, np.int64)
            a, z = longest_factor(own, before, np.frombuffer(block, np.int64), block_before)
            if a < z and not is_first:
                rows.append(i)
                starts.append(start + a)
                sizes.append(z - a)
                across.append(None)
            for k in (*range(a), *range(z, len(own))):
                rows.append(i)
                starts.append(start + k)
                sizes.append(1)
                across.append(int(own[k]))
        ids = {c: batch.column(c).to_numpy()[rows] for c in ROW}
        yield _batch({**ids, "start": pa.array(starts, pa.int64()), "n": pa.array(sizes, pa.int64()), "window": pa.array(across, pa.int64())})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        kept, sizes, removed = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            words = text.encode().split()
            sizes.append(len(words))
            if spans:
                change = np.zeros(len(words) + 1, np.int64)
                starts, counts = np.array([(s["start"], s["n"]) for s in spans]).T
                np.add.at(change, starts, 1)
                np.add.at(change, starts + counts + WINDOW - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield _batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})


def cut_shared_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by blanks, of every row of ``docs``.

    A word goes if a window of ``WINDOW`` words that covers it also stands in a row with a smaller id.
    Words are separated by ASCII white space and compared as they are.  A null text has no words, a null id
    comes first, and rows that share an id do not remove each other's words.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    found = rows.select(*ROW, "text").mapInArrow(_find, "id long, text_hash long, key long, place long, start long, n long")
    found = stored(found, "anchors")
    # What is joined to all rows of a key is stored before: only then can Spark split the rows of a hot key.
    index = found.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    known = found.join(stored(index.select("key", "first"), "index"), "key").withColumn("is_first", F.col("id") == F.col("first"))
    listed = known.groupBy(*ROW).agg(F.collect_list(F.struct("key", "place", "start", "n", "is_first")).alias("anchors"))
    windows = "key long, id long, text_hash long, start long, before long, windows binary, is_first boolean"
    taken = stored(rows.select(*ROW, "text").join(listed, ROW).mapInArrow(_blocks, windows), "windows")
    block = F.min(F.struct("text_hash", "start", F.col("before").alias("block_before"), F.col("windows").alias("block"))).alias("first")
    blocks = stored(taken.where("is_first").groupBy("key").agg(block).select("key", "first.block_before", "first.block"), "blocks")
    factors = stored(taken.join(blocks, "key").mapInArrow(_factor, "id long, text_hash long, start long, n long, window long"), "factors")
    across = factors.where("window IS NOT NULL")
    repeated = across.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    late = across.join(stored(repeated.select("window", "first"), "repeated"), "window").where("first < id")
    spans = factors.where("window IS NULL").select(*ROW, "start", "n").unionByName(late.select(*ROW, "start", "n"))
    spans = spans.groupBy(*ROW).agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return rows.join(spans, ROW, "left").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as a digest."""
    cut = cut_shared_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
