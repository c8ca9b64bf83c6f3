"""Token alignment against the tokenizer libraries and a plain merge of token ends."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tallyset.llm.token_alignment import align_tokens, pair_counts, shared_ends, with_pair_counts

# Made-up texts with special strings, marks, control characters and scripts that the vocabularies cut differently.
ODD = [
    None, "", " ", "  ", "a", "a ", " a  b ", "<|endoftext|>", "x <|endoftext|> y</s><s><unk>", "a▁b", "▁", "naïve café Ünïcödé",
    "日本語のテキスト", "Привет, мир 12345", "😀😀 👩‍👩‍👧 é", "tab\tline\n\n\nend\r\n", "\x00\x01 \x7f", "don't we'll I'D", "=" * 700, " " * 90 + "x", "ab" * 4000, "<0x41>",
]


def _libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in shown)}
    bytes_a = lambda i: bytes(byte[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    return (lambda t: a.encode(t, add_special_tokens=False).ids), b.encode, bytes_a, bytes_b


def _expected(texts):
    encode_a, encode_b, bytes_a, bytes_b = _libraries()
    found = []
    for text in texts:
        a, b = (encode_a(" " + text), encode_b(text)) if text else ([], [])
        whole = (" " + text).encode() if text else b""
        if b"".join(map(bytes_a, a)) != whole or b"".join(map(bytes_b, b)) != whole:
            a = b = []
        ends_a = [*itertools.accumulate(len(bytes_a(i)) for i in a)]
        ends_b = [*itertools.accumulate(len(bytes_b(i)) for i in b)]
        groups, last = [], (0, 0)
        for end in sorted(set(ends_a) & set(ends_b)):
            here = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[last[0] : here[0]], b[last[1] : here[1]]))
            last = here
        found.append((len(a), len(b), groups, Counter((x, y) for g, h in groups for x in g for y in h)))
    counts = Counter(p for *_, links in found for p in links)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return counts, [
        (n_a, n_b, len(groups), links.total(), ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups),
         sum(n for p, n in links.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in links.items()))
        for n_a, n_b, groups, links in found
    ]


def test_equals_libraries_and_plain_merge(spark):
    pick = random.Random(2)
    texts = ODD + ["".join(pick.choice(" \n'aslté!日 d<v er▁0") for _ in range(pick.randint(0, 60))) for _ in range(150)]
    counts, expected = _expected(texts)
    docs = spark.createDataFrame([*enumerate(texts), (None, "a")], "doc_id long, text string").repartition(3)
    docs = docs.where("doc_id IS NOT NULL").withColumn("part", docs.text)
    aligned = align_tokens(docs)
    rows = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in with_pair_counts(aligned).collect()}
    assert [rows[i] for i in range(len(texts))] == expected
    assert {(r.a, r.b): r["count"] for r in pair_counts(aligned).collect()} == dict(counts)


def test_no_documents_and_no_tokens(spark):
    docs = spark.createDataFrame([(None, None), (7, None), (7, "")], "doc_id long, text string")
    assert with_pair_counts(align_tokens(docs.limit(0))).count() == 0
    found = with_pair_counts(align_tokens(docs)).select("doc_id", "n_a", "n_links", "groups", "n_best", "count_sum").collect()
    assert sorted(map(tuple, found), key=repr) == [(7, 0, 0, "", 0, 0)] * 2 + [(None, 0, 0, "", 0, 0)]


def test_shared_ends_equal_an_intersection():
    rng = np.random.default_rng(1)
    for size_a, size_b, top in [(0, 5, 9), (1, 1, 2), (40, 300, 400), (3000, 3000, 200_000), (2000, 1900, 2100)]:
        for _ in range(20):
            a, b = (np.sort(rng.choice(top, min(size, top), replace=False)) for size in (size_a, size_b))
            both, in_a, in_b = np.intersect1d(a, b, return_indices=True)
            found = shared_ends(a, b)
            assert found[0].tolist() == in_a.tolist() and found[1].tolist() == in_b.tolist()
