"""Byte-level BPE over whole batches of text, one look at each distinct pre-token.

A byte-level BPE tokenizer first cuts a text into pre-tokens (words with their leading space,
numbers, punctuation, white space) and merges bytes only inside them.  Here a batch is cut with array
operations on its code points, every distinct pre-token goes through the tokenizer's own model once,
and occurrences look the answer up.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from tokenizers import Tokenizer

LETTER, NUMBER, OTHER, SPACE, END, SPECIAL, UNKNOWN = 1, 2, 3, 4, 5, 6, 0
#: Marks the end of a text; no valid text holds a surrogate.  The special strings take the next ones.
END_MARK = 0xD800
#: Pre-tokens beyond this many characters are hashed whole.
HASHED = 64
#: Distinct pre-tokens that a worker remembers between batches.
REMEMBERED = 400_000
#: A blank between two other characters always starts a pre-token, so a long text can be cut there.
CUT = re.compile(r"(?<=\S) (?=\S)")
LONG_TEXT = 1_000_000


class Pretokens(NamedTuple):
    text: np.ndarray  #: index of the text that each pre-token stands in, ascending
    entry: np.ndarray  #: its entry in the vocabulary


class BatchEncoder:
    """Encodes batches of texts whose tokens never cross the parts that ``_cut`` finds.

    ``_cut`` gives the code points of all texts, the first and last position of each part and its
    text; ``_ids`` gives the ids of new parts.  Parts are told apart by 64-bit keys.
    """

    def __init__(self):
        rng = np.random.default_rng(7)
        self.by_char = rng.integers(0, 2**63, 0x110000, np.uint64) * 2 + 1
        self.by_place = rng.integers(0, 2**63, HASHED, np.uint64) * 2 + 1
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.n_ids = np.zeros(0, np.int64)
        self.first = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _keys(self, codes: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """64-bit keys of the pre-tokens: random weights by character and place, summed."""
        size = stop - begin
        place = np.ones(len(codes), np.int64)
        place[0] = 0
        place[begin[1:]] = 1 - (begin[1:] - begin[:-1])
        place[: begin[0]] = 0
        place[begin[0]] = 0
        place = np.cumsum(place)
        sums = np.add.reduceat(self.by_char[codes] * self.by_place[np.minimum(place, HASHED - 1)], np.stack([begin, stop], 1).ravel()[:-1])[::2]
        for i in np.flatnonzero(size > HASHED):
            sums[i] = xxhash.xxh64_intdigest(codes[begin[i] : stop[i]].tobytes())
        return sums

    def _learn(self, words: list[str]) -> None:
        ids = self._ids(words)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.first = np.append(self.first, len(self.pool) + np.cumsum(sizes) - sizes)
        self.n_ids = np.append(self.n_ids, sizes)
        self.pool = np.append(self.pool, np.fromiter((i for w in ids for i in w), np.uint32, int(sizes.sum())))

    def pretokens(self, texts: Sequence[str]) -> Pretokens:
        """The pre-tokens of all texts as entries of the vocabulary (``n_ids`` has their piece counts)."""
        owner, parts = [], []
        for i, text in enumerate(texts):
            while len(text) > LONG_TEXT and (cut := CUT.search(text, LONG_TEXT)):
                owner.append(i)
                parts.append(text[: cut.start()])
                text = text[cut.start() :]
            owner.append(i)
            parts.append(text)
        if len(self.known) > REMEMBERED:
            self._forget()
        found, batch, size = [], [], 0
        for i, part in enumerate(parts):
            batch.append(part)
            size += len(part)
            if size > LONG_TEXT or i == len(parts) - 1:
                text, entry = self._look_up(batch)
                found.append((text + i + 1 - len(batch), entry))
                batch, size = [], 0
        if not found:
            return Pretokens(np.zeros(0, np.int64), np.zeros(0, np.int64))
        return Pretokens(np.array(owner)[np.concatenate([t for t, _ in found])], np.concatenate([e for _, e in found]))

    def _look_up(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        codes, begin, stop, text = self._cut(texts)
        if not len(begin):
            return text, np.zeros(0, np.int64)
        place, distinct = pd.factorize(self._keys(codes, begin, stop))
        entries = np.fromiter((self.known.get(k, -1) for k in distinct.tolist()), np.int64, len(distinct))
        new = np.flatnonzero(entries < 0)
        if len(new):
            at = np.zeros(len(distinct), np.int64)
            at[place] = np.arange(len(place))
            raw, where = codes.tobytes(), at[new]
            self._learn([raw[4 * b : 4 * e].decode("utf-32-le", "surrogatepass") for b, e in zip(begin[where].tolist(), stop[where].tolist(), strict=True)])
            entries[new] = np.arange(len(self.n_ids) - len(new), len(self.n_ids))
            self.known.update(zip(distinct[new].tolist(), entries[new].tolist(), strict=True))
        return text, entries[place]

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Tokens of each text: piece counts times the frequency of each distinct pre-token in the text."""
        totals, start, size = [], 0, 0
        for stop, text in enumerate(texts, 1):
            size += len(text)
            if size > LONG_TEXT or stop == len(texts):
                owner, entry = self.pretokens(texts[start:stop])
                pairs, frequency = np.unique(owner << 32 | entry, return_counts=True)
                totals.append(np.bincount(pairs >> 32, frequency * self.n_ids[pairs & 0xFFFFFFFF], minlength=stop - start))
                start, size = stop, 0
        return np.concatenate([np.zeros(0), *totals]).astype(np.int64)

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        text, entry = self.pretokens(texts)
        sizes = self.n_ids[entry]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.first[entry] - ends + sizes, sizes)
        ids = self.pool[shift + np.arange(len(shift))]
        return ids, np.bincount(text, sizes, minlength=len(texts)).astype(np.int64)

class BatchBpe(BatchEncoder):
    """Cuts and encodes batches exactly as the byte-level BPE tokenizer of ``spec`` (its JSON) does.

    Special strings inside a text count as their one id, the library's default.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        added = self.tokenizer.get_added_tokens_decoder()
        if any(t.lstrip or t.rstrip or t.single_word for t in added.values()):
            raise ValueError("special strings that take in their surroundings are not supported")
        self.marks = [(t.content, chr(END_MARK + 1 + k), i) for k, (i, t) in enumerate(sorted(added.items()))]
        self.kinds = np.zeros(0x110000, np.uint8)
        self.kinds[END_MARK] = END
        self.kinds[END_MARK + 1 : END_MARK + 1 + len(self.marks)] = SPECIAL
        self.letters = {b: chr(c) for b, c in _byte_letters().items()}

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        """What each character is to the tokenizer, asked of its own pre-tokenizer once per character."""
        kinds = self.kinds[codes]
        if not kinds.all():
            cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for code in np.unique(codes[kinds == UNKNOWN]).tolist():
                joined = [k for k, before in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(cut(before + chr(code))) == 1]
                self.kinds[code] = joined[0] if joined else SPACE
            kinds = self.kinds[codes]
        return kinds

    def _cut(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code points of all texts, first and last position of each pre-token, and its text."""
        end = chr(END_MARK)
        joined = end.join(texts) + end * 3
        for content, mark, _ in self.marks:
            joined = joined.replace(content, mark)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = self._kinds_of(codes)
        starts = np.ones(len(codes), bool)
        np.not_equal(kinds[1:], kinds[:-1], out=starts[1:])
        starts |= kinds >= END
        # The last of several white-space characters stands apart, and joins the word after it if it is a blank.
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] < SPACE))
        starts[last] = True
        starts[last[codes[last] == 32] + 1] = False
        # English contractions: 's 't 'm 'd and 're 've 'll.
        marks = np.flatnonzero((codes[:-2] == 39) & starts[:-2])
        one, two = codes[marks + 1], codes[marks + 2]
        is_pair = ((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)
        for taken, hit in ((1, np.isin(one, [115, 116, 109, 100])), (2, is_pair)):
            at = marks[hit]
            starts[at + 1] = False
            after = at + taken + 1
            starts[after[kinds[after] == LETTER]] = True
        begin = np.flatnonzero(starts)
        stop = np.append(begin[1:], len(codes))
        ends = kinds[begin] == END
        text = np.cumsum(ends)[~ends]
        return codes, begin[~ends], stop[~ends], text

    def _ids(self, words: list[str]) -> list[list[int]]:
        """Run the tokenizer's merges over new pre-tokens."""
        special = {mark: [i] for _, mark, i in self.marks}
        merge, letters = self.tokenizer.model.tokenize, self.letters
        return [
            special.get(w) or [t.id for t in merge(w.encode().decode("latin-1").translate(letters))] for w in words
        ]


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte: itself if it prints, else the next one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in prints]
    return {b: b if b in prints else 256 + rest.index(b) for b in range(256)}


@functools.lru_cache(maxsize=2)
def batch_bpe(spec: str) -> BatchBpe:
    """One per worker process, so that its vocabulary serves all tasks of the worker."""
    return BatchBpe(spec)


def tokenizer_spec(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The JSON of a tokenizer; ``folder`` defaults to the environment variable TOKENIZER_DIR.

    Read once where the job starts and sent along with the work, so executors need no such folder.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
