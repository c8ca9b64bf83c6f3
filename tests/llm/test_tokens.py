"""Token counts, token files, packing and pieces against the tokenizer libraries and brute force."""

import itertools
import os
import random
import struct
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyset.llm.packing import best_boundaries, pack_batches
from tallyset.llm.pretokens import BatchBpe, tokenizer_spec
from tallyset.llm.sentence_pieces import UnigramEncoder, encode_pieces, piece_model
from tallyset.llm.token_counts import token_count
from tallyset.llm.token_files import pack, read_documents, read_token_range, unpack, write_token_ids

# Made-up texts with white space, contractions, special strings and characters of many kinds.
ODD = [
    "", "a", "  a  b\n\n c  ", " ' 's 'still we'll they're I'd'x ''s 'l 'r", "<|endoftext|>x <|endoftext|><|endoftext|>\n",
    "日本語 text １２３ ½ Ᲊ é 😀😀  x\x1c\x1d y\u0085 z　", "a" * 3000, " " * 500, "\n" * 90 + "x", "don't'S 'T 'll\u0085'm\r\n\t'd ",
]


def _texts(n=400):
    pick = random.Random(3)
    return ODD + ["".join(pick.choice(" \n\t'aslt1é!日 d<v e r") for _ in range(pick.randint(0, 60))) for _ in range(n)]


def test_ids_equal_those_of_the_library():
    texts, own, library = _texts(), BatchBpe(tokenizer_spec()), Tokenizer.from_str(tokenizer_spec())
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    ids, sizes = own.encode(texts)
    assert ids.tolist() == list(itertools.chain(*expected))
    assert sizes.tolist() == own.count(texts).tolist() == [len(e) for e in expected]


def test_long_text_is_cut_without_changing_tokens():
    text = "some words, 12 and don't " * 60_000
    own, library = BatchBpe(tokenizer_spec()), Tokenizer.from_str(tokenizer_spec())
    assert own.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_count_of_null_and_no_rows(spark):
    rows = spark.createDataFrame([(None,), ("two words",)], "text string")
    assert [r[0] for r in rows.select(token_count(F.col("text"), tokenizer_spec())).collect()] == [0, 2]
    assert rows.limit(0).select(token_count(F.col("text"), tokenizer_spec())).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 31, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype(np.uint32)
    packed = pack(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    assert (unpack(packed, bits, 0, 1001) == ids).all() and (unpack(packed, bits, 333, 700) == ids[333:700]).all()


def test_token_files_round_trip(spark, workdir):
    rows = [(i, t) for i, t in enumerate(_texts(60))] + [(None, "no id"), (5, None), (5, "again")]
    path = os.path.join(workdir, "ids")
    write_token_ids(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), path, tokenizer_spec())
    library, start, expected, stream = Tokenizer.from_str(tokenizer_spec()), 0, [], []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        stream += ids
        start += len(ids)
    assert sorted(map(tuple, read_documents(spark, path).collect()), key=lambda r: r[1]) == expected
    part = sorted(map(tuple, read_token_range(spark, path, 100, 140).collect()))
    assert part == [*zip(range(100, 140), stream[100:140], strict=True)]


def test_boundaries_waste_the_least_padding():
    pick = random.Random(1)
    for _ in range(40):
        lengths = np.array(sorted(pick.sample(range(1, 60), pick.randint(1, 9))))
        counts = np.array([pick.randint(1, 9) for _ in lengths])
        padding = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts, strict=True))
        best = min(padding([*some, lengths[-1]]) for k in range(3) for some in itertools.combinations(lengths, k))
        ends = best_boundaries(lengths, counts, 3)
        assert len(ends) <= 3 and padding(ends) == best


def test_batches_hold_every_token_within_the_budget(spark):
    sizes = {i: i * 7 % 90 for i in range(200)}
    docs = spark.createDataFrame([*sizes.items(), (None, 5), (3, 21)], "doc_id long, size long")
    rows = pack_batches(docs, F.col("size"), max_length=40, buckets=4, token_budget=100).collect()
    assert sum(r.n_tokens for r in rows) == sum(sizes.values()) + 26
    assert all(0 < r.n_tokens <= r.bucket_length <= 40 for r in rows) and len({r.bucket_length for r in rows}) <= 4
    batches = {}
    for r in rows:
        batches.setdefault(r.batch_id, []).append(r.bucket_length)
    assert all(len({*b}) == 1 and sum(b) <= 100 for b in batches.values())
    assert pack_batches(docs.limit(0), F.col("size")).count() == 0


@pytest.fixture(scope="module")
def model():
    return piece_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ranked=True)


def _unigram_file(model):
    """The pieces and scores of ``model`` as a unigram model that the library can load."""

    def number(n):
        return bytes([n & 127 | 128]) + number(n >> 7) if n > 127 else bytes([n])

    def field(key, data):
        return number(key << 3 | 2) + number(len(data)) + data

    kinds = {0: 2, 1: 3, 2: 3} | dict.fromkeys(model.byte_ids, 6)
    pieces = b"".join(
        field(1, field(1, p.encode()) + number(2 << 3 | 5) + struct.pack("<f", s) + number(3 << 3) + number(kinds.get(i, 1)))
        for i, (p, s) in enumerate(zip(model.pieces, model.scores, strict=True))
    )
    trainer = number(3 << 3) + number(1) + number(35 << 3) + number(1)
    normalizer = field(1, b"identity") + bytes([3 << 3, 1, 4 << 3, 0, 5 << 3, 1])
    return pieces + field(2, trainer) + field(3, normalizer)


def test_pieces_equal_those_of_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=_unigram_file(model))
    pick = random.Random(1)
    texts = ["", "a", " a  b   c ", "hello world 🜁🜂 x", "日本語 text", "\n\t a", "   "]
    texts += ["".join(pick.choice("ab cde  fthéñ🜁日\n") for _ in range(pick.randint(0, 40))) for _ in range(300)]
    encoder = UnigramEncoder(model)
    ids, sizes = encoder.encode(texts)
    ends = np.cumsum(sizes)
    for text, start, end in zip(texts, ends - sizes, ends, strict=True):
        own = ids[start:end].tolist()
        assert own == library.encode(text) and encoder.decode(own) == text


def test_pieces_of_null_and_no_rows(spark, model):
    rows = spark.createDataFrame([(1, None), (None, "a ▁ b"), (2, "x" * 500)], "doc_id long, text string")
    got = {r.doc_id: r for r in encode_pieces(rows, model).collect()}
    assert got[1].ids == [] and got[1].round_trip and got[2].round_trip and not got[None].round_trip
    assert encode_pieces(rows.limit(0), model).count() == 0
