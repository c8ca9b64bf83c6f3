"""Removes passages that occur earlier in a corpus, found by merging Burrows-Wheeler transforms.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a document with a
smaller id, or further up in the same one.

Sorting every suffix of a corpus in one place does not scale, so its windows of ``LENGTH`` bytes are first
dealt out by content.  Each window belongs to the smallest hash among its grams; neighbours with the
same one make a **stretch**, and equal windows always carry the same hash.  Only stretches whose hash
comes up again go further.  Copies of a whole stretch are settled there and then.  Stretches that differ
meet in one task, which sorts the suffixes of small shards and merges the shards' transforms.

A passage in very many documents with other text around it gives as many different stretches of one hash.
These are merged first where they are read, and only windows not seen there before go on, each dealt by a
hash of all its bytes: no task gets more of one window than there were such merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.llm.common import slices, stored
from tallyset.sources.tables import read_table

LENGTH = 100
GRAM = 32
#: Windows merged at a time at least, and bytes sorted in one shard.
MERGED = 12_000
SHARD = 12_000
#: Bytes in a letter of the transforms.  A merge doubles its letters ``JOINS`` times; the result divides ``LENGTH``.
LETTER = 5
JOINS = 2
#: Different stretches of one hash that meet in one task at most.
CROWD = 1_000
#: Bytes of a long text that are looked at together.
PART = 4_000_000
FACTORS = [np.uint64(f) for f in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]


def window_hashes(data: bytes) -> np.ndarray:
    """For each window of ``LENGTH`` bytes the smallest hash among its grams of ``GRAM`` bytes."""
    padded = data + bytes(8)
    words = np.empty(len(data), np.uint64)
    for k in range(8):
        words[k::8] = np.frombuffer(padded, "<u8", (len(data) - k + 7) // 8, k)
    n = len(data) - GRAM + 1
    grams = sum(words[8 * k : 8 * k + n] * FACTORS[k] for k in range(GRAM // 8))
    grams = (grams ^ grams >> np.uint64(32)) * FACTORS[4]
    grams ^= grams >> np.uint64(29)
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        grams = np.minimum(grams[:-span], grams[span:])
        span *= 2
    return np.minimum(grams[: n - width + 1], grams[width - span :][: n - width + 1])


def stretches(texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """Text, first window, number of windows, hash, content digest, and whether windows may repeat inside, of each stretch.

    The bytes that all windows of a stretch share come up again in it if any two of them are equal.
    """
    for i, text in enumerate(texts):
        for at in range(0, max(len(text) - LENGTH + 1, 0), PART):
            data = text[at : at + PART + LENGTH - 1]
            hashes = window_hashes(data)
            cuts = np.concatenate([[0], np.flatnonzero(hashes[1:] != hashes[:-1]) + 1, [len(hashes)]])
            for a, z, key in zip(cuts[:-1].tolist(), cuts[1:].tolist(), hashes[cuts[:-1]].view(np.int64).tolist(), strict=True):
                n, piece = z - a, data[a : z + LENGTH - 1]
                loops = n > LENGTH - GRAM + 1 or piece.find(piece[n - 1 : LENGTH], n) >= 0
                yield i, at + a, n, key, xxhash.xxh3_64_intdigest(piece) - 2**63, loops


def sort_suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` (bytes), read in a circle, in order of the ``depth`` codes from there on or more."""
    circle = np.resize(codes, len(codes) + 7).astype(np.uint64)
    rank, width = np.zeros(len(codes), np.uint64), 8
    for k in range(8):
        rank = rank << np.uint64(8) | circle[k : k + len(codes)]
    while True:
        order = np.argsort(rank)
        new = np.zeros(len(codes), np.int64)
        ranked = rank[order]
        new[1:] = ranked[1:] != ranked[:-1]
        rank = np.empty_like(new)
        rank[order] = np.cumsum(new)
        if width >= depth or rank.max(initial=0) == len(codes) - 1:
            return order
        rank = rank * len(codes) + np.roll(rank, -width)
        width *= 2


def transform(codes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The letter of ``LETTER`` codes before each suffix, in the order of the suffixes."""
    letters = np.zeros(len(codes), np.uint64)
    for k in range(LETTER, 0, -1):
        letters = letters << np.uint64(8) | np.roll(codes, k)
    return letters[order]


def _stable_order(numbers: np.ndarray) -> np.ndarray:
    """``argsort`` by radix, which numpy has for 16 bits at a time."""
    order = np.argsort(numbers.astype(np.uint16), kind="stable")
    if numbers.max(initial=0) >> 16:
        order = order[np.argsort((numbers[order] >> 16).astype(np.uint16), kind="stable")]
    return order


def merge_transforms(orders: list[np.ndarray], transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the sorted suffixes of several texts by the letter before each suffix, their transform.

    Starts with the shards one after the other.  A stable sort of the interleave by the preceding letters
    puts the suffixes that start one letter earlier in order, so after enough passes all stand in order
    of their first ``depth`` codes; none is compared or sorted again.  Returns where each place of the
    interleave comes from, counted over all shards, and the length of the prefix it shares with the place
    before it, in whole joined letters (``depth`` where that is at least as long).
    """
    before = np.unique(np.concatenate(transforms), return_inverse=True)[1].astype(np.int32)
    earlier, start = [], 0
    for order in orders:
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(start, start + len(order), dtype=np.int32)
        earlier.append(rank[order - LETTER])
        start += len(order)
    earlier = np.concatenate(earlier)
    # Every pass moves all suffixes, so it pays to join neighbouring letters first and make fewer passes.
    for _ in range(JOINS):
        before = np.unique(before[earlier] * np.int64(len(before)) + before, return_inverse=True)[1].astype(np.int32)
        earlier = earlier[earlier]
    letter = LETTER << JOINS
    source = np.arange(len(before), dtype=np.int32)
    group = np.zeros(len(before), np.int32)
    # A border between two groups stays where it first shows up.
    common = np.zeros(len(before), np.uint8)
    for _ in range(depth // letter):
        code = before[source]
        order = _stable_order(code)
        source, group, code = earlier[source[order]], group[order], code[order]
        same = (code[1:] == code[:-1]) & (group[1:] == group[:-1])
        common[1:] += same * np.uint8(letter)
        group[0] = 0
        np.cumsum(~same, out=group[1:])
    return source, common


def earlier_windows(texts: list[bytes], position: np.ndarray) -> list[np.ndarray]:
    """For each text its windows of ``LENGTH`` bytes that another text or place has at a smaller position.

    ``position`` is that of a text's first window; later windows count up from it.
    """
    shards, size = [[]], 0
    for i, text in enumerate(texts):
        if size > SHARD:
            shards.append([])
            size = 0
        shards[-1].append(i)
        size += len(text)
    orders, transforms, places = [], [], []
    for members in shards:
        codes = np.frombuffer(b"".join(texts[i] for i in members), np.uint8)
        order = sort_suffixes(codes, LENGTH)
        orders.append(order)
        transforms.append(transform(codes, order))
        sizes = np.array([len(texts[i]) for i in members])
        owner = np.repeat(members, sizes)
        offset = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        offset[offset > np.repeat(sizes, sizes) - LENGTH] = -1
        places.append(np.stack([owner[order], offset[order]]).astype(np.int32))
    source, common = merge_transforms(orders, transforms, LENGTH)
    merged = np.concatenate(places, axis=1)[:, source]
    interval = np.cumsum(common < LENGTH)
    whole = merged[1] >= 0
    (owner, offset), interval = merged[:, whole], interval[whole]
    at = position[owner] + offset
    first = np.full(int(interval.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, interval, at)
    late = at > first[interval]
    owner, offset = owner[late], offset[late]
    order = np.lexsort((offset, owner))
    return np.split(offset[order], np.searchsorted(owner[order], np.arange(1, len(texts))))


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Ascending numbers as (first, count) of each unbroken run."""
    cuts = np.flatnonzero(np.diff(values) != 1) + 1
    return [(int(p[0]), len(p)) for p in np.split(values, cuts) if len(p)]


def _complete(batches: Iterator[pa.RecordBatch], least: int = 0, size: str = "n") -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key`` in frames that never part a key, of at least ``least`` by the sum of ``size``."""
    held, total = [], 0
    for batch in batches:
        frame = batch.to_pandas()
        if not len(frame):
            continue
        held.append(frame)
        total += int(frame[size].sum())
        if total >= least:
            frame = pd.concat(held)
            last = int(np.searchsorted(frame.key.to_numpy(), frame.key.iloc[-1]))
            if last:
                yield frame.iloc[:last]
            held = [frame.iloc[last:]]
            total = int(held[0][size].sum())
    if held:
        yield pd.concat(held)


ID, HASH = "id", "text_hash"
FOUND = "key long, id long, text_hash long, start long, n long, open boolean"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        rows = np.array([*stretches(texts)], np.int64).reshape(-1, 6)
        ids, hashes = (batch.column(c).to_numpy()[rows[:, 0]] for c in (ID, HASH))
        # Later copies within the batch are settled here: they get a negative length and a key that spreads them.
        order = np.lexsort((rows[:, 1], hashes, ids, rows[:, 4], rows[:, 3]))
        kind, place = rows[order][:, 3:5], np.stack([ids, hashes, rows[:, 1]], axis=1)[order]
        first = np.concatenate([[True], (kind[1:] != kind[:-1]).any(axis=1)])[: len(rows)]
        late = order[(place != place[np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))]).any(axis=1)]
        rows[late, 2] *= -1
        rows[late, 3] = hashes[late] ^ rows[late, 1]
        columns = [rows[:, 3], ids, hashes, rows[:, 1], rows[:, 2], rows[:, 4], rows[:, 5] > 0]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["key", ID, HASH, "start", "n", "digest", "loops"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches sorted by hash, digest and position: the later copies, and the first ones that others may overlap.

    Only the latest first one is held from batch to batch, however many stretches share its hash.
    """
    held, others = None, False
    for batch in batches:
        rows = batch.to_pandas()
        # Copies that were settled where they were found.
        late = rows[rows.n < 0]
        yield _settled(late.assign(n=-late.n), False)
        rows = rows[rows.n > 0]
        if not len(rows):
            continue
        rows = rows if held is None else pd.concat([held, rows])
        key, digest = rows.key.to_numpy(), rows.digest.to_numpy()
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        first = new_key | np.concatenate([[True], digest[1:] != digest[:-1]])
        group = np.cumsum(new_key) - 1
        kinds = np.bincount(group, first)
        kinds[0] += others
        same = rows[[ID, HASH, "start"]].to_numpy()
        leader = same[np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))]
        # Rows that share id and text are one document.
        yield _settled(rows[(same != leader).any(axis=1)], False)
        last = int(np.flatnonzero(first)[-1])
        held, others = rows.iloc[last : last + 1], bool(kinds[-1] > 1)
        first[last] = False
        yield _settled(rows[first & ((kinds[group] > 1) | rows.loops.to_numpy(bool))], True)
    if held is not None and (others or held.loops.iloc[0]):
        yield _settled(held, True)


def _settled(rows: pd.DataFrame, is_open: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(rows[["key", ID, HASH, "start", "n"]].assign(open=is_open), preserve_index=False)


def _late_windows(rows: pd.DataFrame) -> list[np.ndarray]:
    """For each stretch its windows that another of ``rows`` has at an earlier place of the corpus."""
    document = rows.groupby([ID, HASH]).ngroup().to_numpy().astype(np.int64)
    return earlier_windows(rows["bytes"].tolist(), (document << 40) + rows.start.to_numpy())


def _part(crowded: pd.DataFrame) -> Iterator[tuple[int, int, int, int, int, bytes]]:
    """Stretches of crowded hashes as single windows dealt by all their bytes, and as runs without bytes that are known to be late."""
    for (_, doc_id, text_hash, start, n, data), late in zip(crowded.itertuples(index=False), _late_windows(crowded), strict=True):
        for a, count in _runs(late):
            yield text_hash ^ (start + a), doc_id, text_hash, start + a, count, b""
        for a in np.setdiff1d(np.arange(n), late).tolist():
            window = data[a : a + LENGTH]
            yield xxhash.xxh3_64_intdigest(window) - 2**63, doc_id, text_hash, start + a, 1, window


def _take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("key", pa.int64()), (ID, pa.int64()), (HASH, pa.int64()), ("start", pa.int64()), ("n", pa.int64()), ("bytes", pa.binary())])
    for batch in slices(batches, "text"):
        rows, crowded = [], []
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        nested = batch.column("stretches")
        owner = pc.list_parent_indices(nested)
        columns = [nested.flatten().field(c) for c in ("key", "start", "n", "crowded")] + [batch.column(c).take(owner) for c in (ID, HASH)] + [owner]
        for key, start, n, is_crowded, doc_id, text_hash, i in zip(*(c.to_pylist() for c in columns), strict=True):
            row = (key, doc_id, text_hash, start, n, texts[i][start : start + n + LENGTH - 1])
            (crowded if is_crowded else rows).append(row)
        if crowded:
            rows.extend(_part(pd.DataFrame(crowded, columns=schema.names)))
        for at in range(0, len(rows), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at : at + 50_000], strict=True), schema, strict=True)], schema=schema)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _complete(batches, MERGED):
        known = rows["bytes"].map(len).to_numpy() == 0
        found = [*rows.loc[known, [ID, HASH, "start", "n"]].itertuples(index=False, name=None)]
        # A single window that no other shares its hash with occurs once.
        rows = rows[~known & (rows.key.duplicated(keep=False) | (rows.n > 1)).to_numpy()]
        if len(rows):
            found += [(i, h, s + a, n) for i, h, s, w in zip(rows[ID], rows[HASH], rows.start, _late_windows(rows), strict=True) for a, n in _runs(w)]
        columns = [*zip(*found, strict=True)] or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [ID, HASH, "start", "n"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, late in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "late")), strict=True):
            data, kept, at, removed, spans = text.encode(), [], 0, 0, 0
            end = -1
            for start, n in sorted((r["start"], r["n"]) for r in late or []):
                if start > end:
                    spans += 1
                    kept.append(data[at:start])
                    removed, end = removed + n + LENGTH - 1, start + n + LENGTH - 1
                elif start + n + LENGTH - 1 > end:
                    removed, end = removed + start + n + LENGTH - 1 - end, start + n + LENGTH - 1
                at = end
            rest = b"".join([*kept, data[at:]])
            out.append((doc_id, len(data), removed, spans, rest))
        columns = [*zip(*out, strict=True)] or [[]] * 5
        types = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of every row of ``docs``.

    A null text is empty.  A null id comes first.  Rows that share an id come in order of a hash of their
    text, and rows that share both are one document with one result.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias(ID), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).withColumn(HASH, F.xxhash64("text"))
    found = rows.select(ID, HASH, "text").mapInArrow(_find, "key long, id long, text_hash long, start long, n long, digest long, loops boolean")
    order = ["key", "digest", ID, HASH, "start"]
    settled = stored(found.repartition("key").sortWithinPartitions(*order).mapInArrow(_settle, FOUND), "stretches")
    texts = rows.select(ID, HASH, "doc_id", "text")
    crowded = settled.where("open").groupBy("key").count().where(F.col("count") > CROWD).select("key", F.lit(True).alias("crowded"))
    open_ = settled.where("open").join(F.broadcast(crowded), "key", "left")
    open_ = open_.groupBy(ID, HASH).agg(F.collect_list(F.struct("key", "start", "n", "crowded")).alias("stretches"))
    taken = texts.join(open_, [ID, HASH]).mapInArrow(_take, "key long, id long, text_hash long, start long, n long, bytes binary")
    merged = taken.repartition("key").sortWithinPartitions("key").mapInArrow(_merge, "id long, text_hash long, start long, n long")
    late = settled.where("not open").select(ID, HASH, "start", "n").unionByName(merged)
    late = late.groupBy(ID, HASH).agg(F.collect_list(F.struct("start", "n")).alias("late"))
    joined = texts.join(late, [ID, HASH], "left").select("doc_id", "text", "late")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as a digest."""
    cut = cut_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
