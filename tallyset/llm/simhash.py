"""Near-duplicate texts by SimHash fingerprints, found with a covering family of bit masks.

Each of the 64 bits gets a vector of ``radius + 1`` bits.  Every non-zero vector ``v`` makes one mask:
the bits whose vector has an odd number of ones in common with ``v``.  Two fingerprints that differ in
at most ``radius`` places agree under some mask, because that few vectors cannot span the space: some
``v`` is orthogonal to all of them, and its mask skips every place that differs.  So each close pair
meets in a table for certain, unlike with random masks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.llm.common import connected_components, stored
from tallyset.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
BITS = 64
SEED = 42


def fingerprint_of(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles: each bit is set if over half of their hashes set it."""
    parts = text.encode().lower().split()  # bytes: A-Z only, and ASCII white space
    if not parts:
        return 0
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    joined, last = b" ".join(parts), min(words, len(parts)) - 1
    digest = xxhash.xxh64_digest
    ones = np.zeros(BITS, np.int64)
    n = len(parts) - last
    for a in range(0, n, 100_000):
        spans = zip(starts[a : min(a + 100_000, n)].tolist(), ends[last + a : last + a + 100_000].tolist(), strict=True)
        hashes = np.frombuffer(b"".join([digest(joined[s:e], SEED) for s, e in spans]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint_of`` each text as a signed 64-bit column; null counts as empty."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return compute(F.coalesce(text, F.lit("")))


def covering_masks(radius: int) -> list[int]:
    """The masks under which any two fingerprints within ``radius`` bits agree at least once, as signed numbers."""
    vectors = [1 + place % (2 ** (radius + 1) - 1) for place in range(BITS)]
    masks = []
    for v in range(1, 2 ** (radius + 1)):
        mask = sum(1 << place for place, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        masks.append(mask - (mask >> 63 << 64))
    return masks


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits that differ; unsigned, as numpy counts those of a signed number's absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect the same values as all pairs within ``radius`` bits do, one per value at most.

    Grows a group from one value: whatever lies close to a member joins and is not looked at again.
    """
    left = values
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            value = queue.pop()
            near = _apart(left, value) <= radius
            for other in left[near]:
                yield int(value), int(other)
                queue.append(other)
            left = left[~near]


def close_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) between distinct values of ``fingerprint`` within ``radius`` bits.

    Within a table, values that agree under the mask are compared where they meet, and only links that
    keep them connected leave the task: a group of n close values gives n - 1 links, not all pairs.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in _with_end(batches):
            if batch is not None:
                rest = [np.concatenate([r, batch.column(k).to_numpy()]) for k, r in enumerate(rest)]
            table, key, value = rest
            if not len(key):
                continue
            new = np.flatnonzero((table[1:] != table[:-1]) | (key[1:] != key[:-1])) + 1
            cuts = np.concatenate([[0], new, [len(key)] if batch is None else []]).astype(np.int64)
            size = np.diff(cuts)
            pairs = cuts[:-1][size == 2]
            pairs = pairs[_apart(value[pairs], value[pairs + 1]) <= radius]
            found = [np.stack([value[pairs], value[pairs + 1]], 1)]
            for k in np.flatnonzero(size > 2):
                found.append(np.array([*_spanning_links(value[cuts[k] : cuts[k + 1]], radius)], np.int64).reshape(-1, 2))
            rest = [r[cuts[-1] :] for r in rest]
            found = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    masked = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(radius)]))
    tables = fingerprints.select("fingerprint", masked.alias("table", "key"))
    met = tables.select(F.col("table").cast("long").alias("table"), "key", "fingerprint")
    return met.repartition("table", "key").sortWithinPartitions("table", "key").mapInArrow(links, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicate_groups(rows: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprint``, ``component_id`` and ``keep`` for every distinct fingerprint of ``rows``.

    ``rows`` has ``doc_id`` and ``fingerprint``.  ``component_id`` is the smallest id among all rows
    that links within ``radius`` bits reach; ``keep`` is the smallest fingerprint that this id has there.
    """
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    linked = connected_components(close_links(distinct, radius)).select(F.col("node").alias("fingerprint"), "component")
    grouped = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")).alias("first")
    named = grouped.groupBy("component").agg(first)
    return grouped.join(named, "component").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.fingerprint").alias("keep")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document; texts without words share fingerprint zero."""
    docs = read_table(spark, folder, "documents")
    rows = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")), "simhash")
    groups = near_duplicate_groups(rows).select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, columns as given.

    The row with the smallest id stays; of rows that share this id, one with the smallest fingerprint.
    """
    # The given columns travel in one, so that no name of theirs can clash.
    marked = stored(docs.select(F.struct("*").alias("row"), fingerprint(F.col("text")).alias("fingerprint")), "marked")
    groups = near_duplicate_groups(marked.select("row.doc_id", "fingerprint"))
    kept = groups.where("fingerprint = keep").select("fingerprint", F.col("component_id").alias("first"))
    found = marked.join(kept, "fingerprint").where(F.col("row.doc_id").eqNullSafe(F.col("first")))
    return found.dropDuplicates(["fingerprint"]).select("row.*")
