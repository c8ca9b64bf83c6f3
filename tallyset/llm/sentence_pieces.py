"""SentencePiece ids by the unigram model: the segmentation with the highest sum of log scores.

The pieces lie in a double-array trie, where one addition and one comparison lead from a node to its
child.  A word is any text between white-space marks; each distinct word of a batch is segmented
once, all of them side by side, as no piece reaches from a word into the mark after it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyset.llm.common import slices
from tallyset.llm.pretokens import END_MARK, BatchEncoder, Pretokens
from tallyset.sources.tables import read_table

MARK = "▁"
#: How much worse than the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class DoubleArray:
    """``base[node] + letter`` is the child of ``node`` if ``check`` names ``node`` there; ``value`` is a piece id or -1."""

    letters: dict[str, int]
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def double_array(pieces: dict[str, int]) -> DoubleArray:
    letters = {c: i + 1 for i, c in enumerate(sorted({c for p in pieces for c in p}))}
    root: dict = {}
    for piece, value in pieces.items():
        node = root
        for char in piece:
            node = node.setdefault(letters[char], {})
        node[0] = value
    size = 8 * sum(map(len, pieces)) + 2 * len(letters) + 2
    base, check, value = np.zeros(size, np.int64), np.full(size, -1), np.full(size, -1)
    check[0], low, todo = 0, 1, [(root, 0)]
    while todo:
        node, place = todo.pop()
        value[place] = node.get(0, -1)
        children = np.array(sorted(k for k in node if k), np.int64)
        if len(children):
            while check[low] >= 0:
                low += 1
            start = max(low - int(children[0]), 0)
            while (check[start + children] >= 0).any():
                start += 1
            base[place] = start
            check[start + children] = place
            todo += [(node[int(k)], start + int(k)) for k in children]
    used = int(np.flatnonzero(check >= 0)[-1]) + len(letters) + 2
    return DoubleArray(letters, base[:used], check[:used], value[:used])


@dataclass(frozen=True)
class PieceModel:
    """Pieces by id, their log scores, the ids of the 256 byte pieces, and the trie of the ordinary pieces."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: list[int]
    trie: DoubleArray


def piece_model(path: str | Path, ranked: bool = False) -> PieceModel:
    """Read a ``.model`` file with byte pieces.

    ``ranked``: its scores are negative merge ranks, not log probabilities.  They become such by Zipf's
    law, by which the piece of rank r has a probability in proportion to 1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(i) for i in ids]
    scores = np.array([model.get_score(i) for i in ids], np.float64)
    byte_ids = [i for i in ids if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("the model has no byte pieces to fall back on")
    plain = {pieces[i]: i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    if any(MARK in p.lstrip(MARK) for p in plain):
        raise ValueError("a piece reaches across words")
    scores = -np.log1p(np.maximum(-scores, 0)) if ranked else scores
    return PieceModel(pieces, scores.astype(np.float32), byte_ids, double_array(plain))


class UnigramEncoder(BatchEncoder):
    """Encodes batches with a ``PieceModel``: blanks become marks, and every text but the empty one starts with one."""

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.longest = max(map(len, model.pieces))
        plain = model.trie.value[model.trie.value >= 0]
        self.unknown = np.float32(model.scores[plain].min() - UNKNOWN_PENALTY)
        known = np.zeros(0x110000, np.int64)
        known[[ord(c) for c in model.trie.letters]] = list(model.trie.letters.values())
        self.letter = known
        raw = [p.replace(MARK, " ").encode() for p in model.pieces]
        for byte, i in enumerate(model.byte_ids):
            raw[i] = bytes([byte])
        self.raw = raw

    def pretokens(self, texts: Sequence[str]) -> Pretokens:
        return super().pretokens([" " + t if t else t for t in texts])

    def _cut(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        end = chr(END_MARK)
        joined = (end.join(texts) + end).replace(" ", MARK)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        ends, marks = codes == END_MARK, codes == ord(MARK)
        starts = marks.copy()
        starts[1:] &= ~marks[:-1]
        starts[1:] |= ends[:-1]
        starts |= ends
        starts[0] = True
        begin = np.flatnonzero(starts)
        stop = np.append(begin[1:], len(codes))
        ends = ends[begin]
        return codes, begin[~ends], stop[~ends], np.cumsum(ends)[~ends]

    def _ids(self, words: list[str]) -> list[list[int]]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order, found = np.argsort(sizes, kind="stable"), [[]] * len(words)
        start = 0
        while start < len(order):
            # Words of about the same length, as many as fit a table of bounded size.
            stop = start + 1
            while stop < len(order) and stop - start < 20_000 and sizes[order[stop]] <= sizes[order[start]] + 4:
                stop += 1
            part = order[start:stop]
            for k, ids in zip(part.tolist(), self._segment([words[i] for i in part.tolist()]), strict=True):
                found[k] = ids
            start = stop
        return found

    def _segment(self, words: list[str]) -> list[list[int]]:
        """Viterbi over all words at once; ``words`` ascend in length."""
        trie, scores = self.model.trie, self.model.scores
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        n, width = len(words), int(sizes[-1])
        codes = np.zeros((n, width + 1), np.int64)
        codes[np.arange(width + 1) < sizes[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        letters = self.letter[codes]
        best = np.full((n, width + 1), -np.inf, np.float32)
        best[:, 0] = 0
        piece, back = np.full((n, width + 1), -1), np.zeros((n, width + 1), np.int64)
        for i in range(width):
            row = np.arange(np.searchsorted(sizes, i, "right"), n)
            node, single = np.zeros(len(row), np.int64), np.zeros(n, bool)
            for j in range(i, min(i + self.longest, width)):
                letter = letters[row, j]
                child = trie.base[node] + letter
                alive = (letter > 0) & (trie.check[child] == node)
                row, node = row[alive], child[alive]
                if not len(row):
                    break
                value = trie.value[node]
                hit = row[value >= 0]
                value = value[value >= 0]
                if j == i:
                    single[hit] = True
                score = best[hit, i] + scores[value]
                better = score > best[hit, j + 1]
                hit, value = hit[better], value[better]
                best[hit, j + 1], piece[hit, j + 1], back[hit, j + 1] = score[better], value, i
            lost = np.flatnonzero(~single & (sizes > i))
            score = best[lost, i] + self.unknown
            better = score > best[lost, i + 1]
            lost = lost[better]
            best[lost, i + 1], piece[lost, i + 1], back[lost, i + 1] = score[better], -1, i
        found = []
        for word, pieces, froms, at in zip(words, piece.tolist(), back.tolist(), sizes.tolist(), strict=True):
            ids: list[int] = []
            while at:
                start = froms[at]
                if pieces[at] >= 0:
                    ids.append(pieces[at])
                else:
                    ids += [self.model.byte_ids[b] for b in reversed(word[start:at].encode())]
                at = start
            found.append(ids[::-1])
        return found

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``: marks become blanks, byte pieces are put together, and the leading blank goes."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id``, the ``ids`` of the text, and whether decoding them gives the text back.

    A null text is empty.  A text that holds the white-space mark itself reads as a blank there afterwards.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnigramEncoder(model)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            ids, sizes = encoder.encode(texts)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            flat = ids.tolist()
            same = [encoder.decode(flat[a:z]) == t for t, a, z in zip(texts, ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(same)], ["doc_id", "ids", "round_trip"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of all documents; ``model_file`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    path = model_file or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, folder, "documents"), piece_model(path, ranked=True))
