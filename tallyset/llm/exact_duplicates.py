"""Exact duplicates by a sharded index of live text digests behind cuckoo filters.

The index answers "is this text already live?" for a stream of changes.  A cuckoo filter holds a short
fingerprint of every live digest and, unlike a Bloom filter, can forget one again.  A miss proves the
text is new; a hit is checked against the full digests kept in the same bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.llm.common import stored
from tallyset.sources.tables import read_table

SLOTS = 4
KICKS = 200
#: Distinct digests that one shard is meant for.
SHARD_DIGESTS = 200_000
WHITE_SPACE = "\t\n\x0b\x0c\r "


class CuckooIndex:
    """Live digests with a payload each: insert, look up, delete.

    A digest's fingerprint lies in one of two buckets of four slots; the second bucket is the first
    one changed by the fingerprint's hash, so an entry can move without knowing its digest.  The full
    digest moves with it and settles every hit.  When an entry finds no room, the table doubles and
    is filled anew from the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self.size = 0
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks = bytearray(2 * SLOTS * buckets)  # 16-bit fingerprints; 0 is an empty slot
        self.entries: list[tuple[bytes, object] | None] = [None] * (SLOTS * buckets)

    def _homes(self, digest: bytes) -> tuple[bytes, int, int]:
        mark = digest[:2] if digest[:2] != b"\0\0" else b"\0\1"
        home = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, home, self._other(home, mark)

    def _other(self, home: int, mark: bytes) -> int:
        return home ^ (int.from_bytes(mark, "little") * 0x5BD1E995 >> 7 & self.mask)

    def _slot(self, digest: bytes) -> int:
        mark, one, two = self._homes(digest)
        for home in (one, two):
            for slot in range(home * SLOTS, home * SLOTS + SLOTS):
                if self.marks[2 * slot : 2 * slot + 2] == mark and self.entries[slot][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes):
        """The payload of a live digest, else None."""
        slot = self._slot(digest)
        return None if slot < 0 else self.entries[slot][1]

    def put(self, digest: bytes, payload: object) -> None:
        """Insert a digest, or replace the payload of a live one."""
        slot = self._slot(digest)
        if slot >= 0:
            self.entries[slot] = (digest, payload)
            return
        self.size += 1
        left = self._place((digest, payload))
        if left is not None:
            self._grow([*(e for e in self.entries if e is not None), left])

    def _grow(self, held: list[tuple[bytes, object]]) -> None:
        """Fill a table of twice the size, or as large as it takes, from the stored digests."""
        buckets = self.mask + 1
        fits = False
        while not fits:
            buckets *= 2
            self._clear(buckets)
            fits = all(self._place(entry) is None for entry in held)

    def _place(self, entry: tuple[bytes, object]) -> tuple[bytes, object] | None:
        """Put an entry in a free slot, moving others on; returns the one that is left over, if any."""
        mark, home, other = self._homes(entry[0])
        for turn in range(KICKS):
            for bucket in (home, other):
                for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                    if self.entries[slot] is None:
                        self.marks[2 * slot : 2 * slot + 2] = mark
                        self.entries[slot] = entry
                        return None
            slot = other * SLOTS + turn % SLOTS
            moved, moved_mark = self.entries[slot], bytes(self.marks[2 * slot : 2 * slot + 2])
            self.entries[slot], self.marks[2 * slot : 2 * slot + 2] = entry, mark
            entry, mark, home = moved, moved_mark, other
            other = self._other(home, mark)
        return entry

    def remove(self, digest: bytes) -> bool:
        """Delete a live digest; False if it was not live."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.marks[2 * slot : 2 * slot + 2] = b"\0\0"
        self.entries[slot] = None
        self.size -= 1
        return True

    def items(self) -> Iterator[tuple[bytes, object]]:
        return (e for e in self.entries if e is not None)


LIVE = "digest string, copies long, n_chars long, keep_id long"


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def apply_changes(live: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """The live digests after ``changes``.

    ``live`` has the columns of ``LIVE`` (None: nothing is live yet), ``changes`` the same and
    ``change``: 1 adds copies of a text, -1 takes them away.  A digest whose copies are used up is
    deleted.  Of the rows added, the one with the most characters, then the smallest id, is the one
    to keep; a deletion leaves that choice as it is.  Additions come before deletions.
    """
    rows = changes.select("digest", "copies", "n_chars", "keep_id", "change")
    if live is not None:
        rows = live.select("digest", "copies", "n_chars", "keep_id", F.lit(1).alias("change")).unionByName(rows)

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        table = CuckooIndex()
        rows = rows.sort_values("change", ascending=False, kind="stable")
        for digest, copies, size, keep, change in zip(
            rows.digest, rows.copies, rows.n_chars, rows.keep_id.astype(object), rows.change, strict=True
        ):
            key, keep = bytes.fromhex(digest), None if pd.isna(keep) else int(keep)
            held = table.get(key)
            if change > 0:
                best = (-size, keep is None, keep or 0)
                table.put(key, (copies, best) if held is None else (held[0] + copies, min(held[1], best)))
            elif held is not None and held[0] > copies:
                table.put(key, (held[0] - copies, held[1]))
            elif held is not None:
                table.remove(key)
        found = [(k.hex(), n, -best[0], None if best[1] else best[2]) for k, (n, best) in table.items()]
        return pd.DataFrame(found, columns=["digest", "copies", "n_chars", "keep_id"]).astype({"keep_id": "Int64"})

    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    return rows.groupBy(shard).applyInPandas(index, LIVE)


def duplicate_groups(rows: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per distinct text of ``rows`` (``doc_id``, ``digest``, ``n_chars``), as in ``LIVE``.

    Copies are first counted within each task, so a text that a third of all rows share reaches the
    index as one row per task.
    """
    if shards is None:
        shards = 1 + rows.select(F.approx_count_distinct("digest")).first()[0] // SHARD_DIGESTS
    task = F.spark_partition_id().alias("task")
    best = F.max_by(F.struct("n_chars", "doc_id"), F.struct("n_chars", F.col("doc_id").isNotNull(), -F.col("doc_id")))
    partial = rows.groupBy("digest", task).agg(F.count(F.lit(1)).alias("copies"), best.alias("best"))
    return apply_changes(
        None,
        partial.select("digest", "copies", "best.n_chars", F.col("best.doc_id").alias("keep_id"), F.lit(1).alias("change")),
        shards,
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays in its place, among texts equal but for white space."""
    docs = read_table(spark, folder, "documents")
    rows = stored_digests(docs)
    groups = duplicate_groups(rows).select("digest", "keep_id", F.col("copies").alias("group_size"))
    found = rows.join(groups, "digest")
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def stored_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``n_chars`` of every row, written once so that texts are read once."""
    return stored(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")),
        "digests",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns as given.

    Rows that share id and text are one row.
    """
    groups = duplicate_groups(stored_digests(docs)).select("digest", "keep_id", "n_chars")
    # The given columns travel in one, so that no name of theirs can clash.
    marked = docs.select(F.struct("*").alias("row"), text_digest(F.col("text")).alias("digest")).join(groups, "digest")
    best = F.col("row.doc_id").eqNullSafe(F.col("keep_id")) & (F.coalesce(F.length("row.text"), F.lit(0)) == F.col("n_chars"))
    return marked.where(best).dropDuplicates(["digest"]).select("row.*")
