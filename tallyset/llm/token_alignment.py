"""Aligns the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at the same byte, the text is
cut, and the tokens between two cuts make a group: together they cover the same bytes, and no smaller group
does.  Every pair of tokens in a group is a link.  How many documents link a pair of ids tells which tokens
of one vocabulary stand for which of the other.

The counts need all documents, the links of each document need the counts.  Documents therefore pass in parts:
each part lists its different pairs once, and gets the counts for them back.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.llm.common import slices, stored
from tallyset.llm.pretokens import BatchBpe, BatchEncoder, tokenizer_spec
from tallyset.llm.sentence_pieces import MARK, UnigramEncoder
from tallyset.sources.tables import read_table

#: Bytes of text in a part.
PART_BYTES = 1_500_000
#: An id of the second vocabulary takes so many bits in the number of a pair.
ID_BITS = 24


class TokenBytes:
    """The bytes that each id of a vocabulary stands for, and their ``sizes``."""

    def __init__(self, raw: list[bytes]):
        self.sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        self.first = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(raw), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ``ids``, one after the other."""
        sizes = self.sizes[ids]
        places = np.repeat(self.first[ids] - np.cumsum(sizes) + sizes, sizes)
        places += np.arange(len(places))
        return self.pool[places]


class PlainBpe(BatchBpe):
    """Byte-level BPE that reads special strings in a text as plain text; ``raw`` has the bytes of each id."""

    def __init__(self, spec: str):
        super().__init__(spec)
        self.marks = []
        byte = {letter: b for b, letter in self.letters.items()}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        raw = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            if all(c in byte for c in piece):
                raw[i] = bytes(byte[c] for c in piece)
        self.raw = TokenBytes(raw)


class PieceEncoder(BatchEncoder):
    """Encodes batches as the SentencePiece library does with a model (its bytes) whose pieces never reach across words.

    Every text but the empty one starts with a blank.  ``raw`` has the bytes of each id.
    """

    _cut = UnigramEncoder._cut

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("a piece reaches across words")
        self.raw = TokenBytes([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)])

    def _ids(self, words: list[str]) -> list[list[int]]:
        # The library puts the first blank there itself, but not in an empty text.
        blank = [self.model.piece_to_id(MARK)]
        return [ids or blank for ids in self.model.encode([w[1:] for w in words], num_threads=1)]


@functools.lru_cache(maxsize=2)
def _encoders(spec: str, model: bytes) -> tuple[PlainBpe, PieceEncoder]:
    return PlainBpe(spec), PieceEncoder(model)


def shared_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ascending numbers ``a`` and ``b`` have one in common: its places in both.

    Divide and conquer: from the middle of ``a`` on, the first common number is found by bisection, and the
    numbers before the middle and after that place are searched in the same way, all intervals of a level
    side by side.  An interval without a common number ends there.
    """
    found = [np.zeros((2, 0), np.int64)]
    # First and last (exclusive) place of each interval in a, then in b.
    todo = np.array([[0], [len(a)], [0], [len(b)]])
    while True:
        todo = todo[:, (todo[0] < todo[1]) & (todo[2] < todo[3])]
        if not todo.shape[1]:
            found = np.concatenate(found, axis=1)
            return tuple(found[:, np.argsort(found[0])])
        low_a, high_a, low_b, high_b = todo
        middle = (low_a + high_a) // 2
        split = np.searchsorted(b, a[middle])
        i, j = middle.copy(), split.copy()
        open_ = np.flatnonzero(j < high_b)
        while len(open_ := open_[a[i[open_]] != b[j[open_]]]):
            # Each side in turn skips to the other's number.
            i[open_] = np.searchsorted(a, b[j[open_]])
            open_ = open_[i[open_] < high_a[open_]]
            j[open_] = np.searchsorted(b, a[i[open_]])
            open_ = open_[j[open_] < high_b[open_]]
        hit = (i < high_a) & (j < high_b)
        found.append(np.stack([i[hit], j[hit]]))
        right = np.stack([i + 1, high_a, j + 1, high_b]) * hit
        # In the order of the numbers, which bisection is quicker with.
        todo = np.stack([np.stack([low_a, middle, low_b, np.minimum(split, high_b)]), right], axis=2).reshape(4, -1)


class Tokens(NamedTuple):
    ids: np.ndarray  #: of all texts, one after the other
    sizes: np.ndarray  #: how many each text has


def _is_whole(tokens: Tokens, raw: TokenBytes, texts: Sequence[bytes]) -> np.ndarray:
    """Whether the tokens of each text give its bytes again."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    whole = np.bincount(np.repeat(np.arange(len(texts)), tokens.sizes), raw.sizes[tokens.ids], len(texts)) == sizes
    places, sizes = np.flatnonzero(whole), sizes[whole]
    found = raw.joined(tokens.ids[np.repeat(whole, tokens.sizes)])
    wrong = np.flatnonzero(found != np.frombuffer(b"".join(t for t, w in zip(texts, whole) if w), np.uint8))
    whole[places[np.searchsorted(np.cumsum(sizes), wrong, side="right")]] = False
    return whole


def _counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different ``keys`` in order, and how often each occurs, or the sum of its ``weights``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    if weights is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights


@functools.lru_cache(maxsize=2)
def _signs(n_a: int, n_b: int) -> list[str]:
    """Each id with the sign after it: within a group and at its end, for the first vocabulary and then for the second."""
    return [f"{i}{sign}" for signs, n in ((",|", n_a), (",;", n_b)) for sign in signs for i in range(n)]


class Alignment(NamedTuple):
    n_groups: np.ndarray
    groups: list[str]  #: ids of each group as ``a1,a2|b1``, with ``;`` between groups
    text: np.ndarray  #: text of each different pair in it, ascending
    pair: np.ndarray  #: the pair: id of a, then of b in the lowest ``ID_BITS``
    times: np.ndarray  #: links of this pair in the text


def align(a: Tokens, b: Tokens, sizes_a: np.ndarray, sizes_b: np.ndarray) -> Alignment:
    """Group and link the tokens of texts whose bytes ``a`` and ``b`` both cover in full, one token at least.

    ``sizes_a`` and ``sizes_b`` have the number of bytes of every id.
    """
    # The ends of texts are cuts as well, so all texts can be cut as one.
    cut_a, cut_b = shared_ends(np.cumsum(sizes_a[a.ids]), np.cumsum(sizes_b[b.ids]))
    n_a, n_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    group_a, group_b = np.repeat(np.arange(len(n_a)), n_a), np.repeat(np.arange(len(n_b)), n_b)
    last_group = np.searchsorted(cut_a, np.cumsum(a.sizes) - 1)
    n_groups = np.diff(last_group, prepend=-1)

    # Each token with the sign after it, in the order of the groups.
    signs = _signs(len(sizes_a), len(sizes_b))
    written = np.zeros(len(a.ids) + len(b.ids), np.int64)
    is_last = np.zeros(len(a.ids), np.int64)
    is_last[cut_a] = len(sizes_a)
    written[np.arange(len(a.ids)) + (cut_b + 1 - n_b)[group_a]] = a.ids + is_last
    is_last = np.zeros(len(b.ids), np.int64)
    is_last[cut_b] = len(sizes_b)
    written[np.arange(len(b.ids)) + (cut_a + 1)[group_b]] = b.ids + is_last + 2 * len(sizes_a)
    stops = np.cumsum(a.sizes + b.sizes).tolist()
    groups = ["".join([signs[i] for i in written[start:stop].tolist()])[:-1] for start, stop in zip([0, *stops], stops)]

    # Equal tokens of a group are taken together first: a group without cuts can be long.
    key_a, times_a = _counted(group_a << ID_BITS | a.ids)
    key_b, times_b = _counted(group_b << ID_BITS | b.ids)
    count_a, count_b = (np.bincount(key >> ID_BITS, minlength=len(n_a)) for key in (key_a, key_b))
    partners = count_b[key_a >> ID_BITS]
    left = np.repeat(np.arange(len(key_a)), partners)
    first_b = np.cumsum(count_b) - count_b
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first_b[key_a[left] >> ID_BITS]
    low = (1 << ID_BITS) - 1
    pair = (key_a[left] & low) << ID_BITS | key_b[right] & low
    text = np.repeat(np.arange(len(n_groups)), n_groups)[key_a[left] >> ID_BITS]
    distinct, place = np.unique(pair, return_inverse=True)
    key, times = _counted(text << 32 | place, times_a[left] * times_b[right])
    return Alignment(n_groups, groups, key >> 32, distinct[key & 0xFFFFFFFF], times)


COUNTS = "n_a long, n_b long, n_groups long, n_links long"
PAIRS = "part long, places binary, times binary, pairs array<long>, pair_docs array<long>"


def align_tokens(docs: DataFrame, spec: str | None = None, model: bytes | None = None) -> DataFrame:
    """How the byte-level BPE of ``spec`` and the SentencePiece BPE of ``model`` cut each text of ``docs``.

    The defaults are files in the folder that the environment variable TOKENIZER_DIR names.  A blank is put
    before each text.  Returns a row for each of ``docs``: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``, the numbers of tokens, groups and links; and ``groups``, the ids of each group as
    ``a1,a2|b1``, with ``;`` between groups.  A text that is null, empty or not given back by the tokens of
    either tokenizer has none of them.

    The other columns are for ``with_pair_counts``.  Each part of the documents lists its different ``pairs``
    and the number of documents with each in its first row; ``places`` in that list, and ``times``, are the
    links of a document.
    """
    spec = spec or tokenizer_spec()
    model = model or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(spec, model)
        part = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", PART_BYTES):
            texts = [" " + t if t else "" for t in batch.column("text").to_pylist()]
            both, whole = [], np.array([bool(t) for t in texts])
            for encoder in encoders:
                # The second encoder starts texts with a blank itself, which its parts already have here.
                tokens = Tokens(*encoder.encode(texts))
                whole &= _is_whole(tokens, encoder.raw, [t.encode() for t in texts])
                both.append(tokens)
            a, b = (Tokens(t.ids[np.repeat(whole, t.sizes)].astype(np.int64), t.sizes[whole]) for t in both)
            found = align(a, b, encoders[0].raw.sizes, encoders[1].raw.sizes)
            spread = np.zeros((4, len(texts)), np.int64)
            n_links = np.bincount(found.text, found.times, minlength=len(a.sizes))
            spread[:, whole] = [a.sizes, b.sizes, found.n_groups, n_links]
            groups = np.full(len(texts), "", object)
            groups[whole] = found.groups
            pairs, places = np.unique(found.pair, return_inverse=True)
            stops = np.cumsum(np.bincount(np.flatnonzero(whole)[found.text], minlength=len(texts))).tolist()
            lists = [[x[i:z].astype(np.int32).tobytes() for i, z in zip([0, *stops], stops)] for x in (places, found.times)]
            first = lambda values: pa.array([values, *[None] * (len(texts) - 1)], pa.list_(pa.int64()))
            columns = [batch.column("doc_id"), *map(pa.array, spread), pa.array(groups, pa.string()), pa.array(np.full(len(texts), part))]
            columns += [pa.array(x, pa.binary()) for x in lists]
            columns += [first(pairs), first(np.bincount(places, minlength=len(pairs)))]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in f"doc_id,{COUNTS},groups,{PAIRS}".replace(", ", ",").split(",")])
            part += 1

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, {COUNTS}, groups string, {PAIRS}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, its ids ``a`` and ``b``, and ``count``, the number of documents that link them; ``is_best`` for the highest of ``a``."""
    listed = aligned.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("one"))
    counted = listed.groupBy(F.col("one.pairs").alias("pair")).agg(F.sum("one.pair_docs").alias("count"))
    counted = counted.withColumns({"a": F.shiftright("pair", ID_BITS), "b": F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))})
    best = counted.groupBy("a").agg(F.max("count").alias("best"))
    return counted.join(best, "a").select("pair", "a", "b", "count", (F.col("count") == F.col("best")).alias("is_best"))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """The rows of ``align_tokens`` with ``n_best``, the links whose pair is the most common one of its first id, and ``count_sum``.

    ``count_sum`` adds up, over the links of a document, how many documents link the pair.  Any other
    columns of ``aligned`` are kept.
    """
    aligned = stored(aligned, "aligned")
    listed = aligned.where("pairs IS NOT NULL").select("part", F.posexplode("pairs").alias("place", "pair"))
    counts = listed.join(pair_counts(aligned), "pair").select(F.col("part").alias("of_part"), "place", "count", "is_best")
    kept = aligned.drop("pairs", "pair_docs")
    columns = [c for c in kept.columns if c not in ("part", "places", "times")]

    def look_up(docs: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts.column("place").to_numpy())
        count, is_best = (counts.column(c).to_numpy()[order] for c in ("count", "is_best"))
        sums = []
        for places, times in zip(docs.column("places").to_pylist(), docs.column("times").to_pylist(), strict=True):
            places, times = np.frombuffer(places, np.int32), np.frombuffer(times, np.int32).astype(np.int64)
            sums.append((int(times[is_best[places]].sum()), int((times * count[places]).sum())))
        best, total = zip(*sums) if sums else ((), ())
        return docs.select(columns).append_column("n_best", pa.array(best, pa.int64())).append_column("count_sum", pa.array(total, pa.int64()))

    schema = ", ".join(f"`{c}` {kind}" for c, kind in kept.dtypes if c in columns)
    return kept.groupBy("part").cogroup(counts.groupBy("of_part")).applyInArrow(look_up, f"{schema}, n_best long, count_sum long")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of two public tokenizers over all documents, the groups as a digest."""
    aligned = align_tokens(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
