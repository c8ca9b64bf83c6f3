"""Duplicate searches against brute force on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyset.llm import repeated_passages
from tallyset.llm.common import connected_components
from tallyset.llm.exact_duplicates import CuckooIndex, apply_changes, drop_duplicates, duplicate_groups, stored_digests
from tallyset.llm.repeated_passages import cut_repeats
from tallyset.llm.simhash import close_links, covering_masks, drop_near_duplicates, fingerprint_of, near_duplicate_groups
from tallyset.llm.vector_links import near_vectors


def _components(nodes, linked):
    """Smallest node that each node reaches."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            low = min(label[b] for b in nodes if b == a or linked(a, b))
            changed |= low < label[a]
            label[a] = min(low, label[a])
    return label


def test_components_of_a_random_graph(spark):
    pick = random.Random(2)
    edges = {(pick.randrange(200), pick.randrange(200)) for _ in range(110)} | {(i, i + 1) for i in range(300, 340)}
    both = edges | {(b, a) for a, b in edges}
    expected = _components(sorted({n for e in edges for n in e}), lambda a, b: (a, b) in both)
    loners = {a for a, b in edges if a == b} - {n for a, b in edges if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([*edges], "a long, b long")).collect()}
    roots = {n: n for n in expected if n not in got and n not in loners}
    assert got | roots == {n: c for n, c in expected.items() if n not in loners}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_cuckoo_index_behaves_like_a_dictionary():
    pick, index, expected = random.Random(4), CuckooIndex(buckets=2), {}
    keys = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(900)]
    for _ in range(6000):
        key = pick.choice(keys)
        if pick.random() < 0.35:
            assert index.remove(key) == (expected.pop(key, None) is not None)
        else:
            index.put(key, expected.setdefault(key, len(expected)))
        assert index.get(key) == expected.get(key)
    assert dict(index.items()) == expected and index.size == len(expected)


def test_live_digests_are_inserted_and_deleted(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, "ab "), (3, "c"), (None, None), (4, " \t")], "doc_id long, text string")
    live = duplicate_groups(stored_digests(rows))
    found = {r.keep_id: (r.copies, r.n_chars) for r in live.collect()}
    assert found == {1: (2, 3), 3: (1, 1), 4: (2, 2)}
    gone = live.where("keep_id in (1, 3)").selectExpr("digest", "1L AS copies", "n_chars", "keep_id", "-1 AS change")
    assert {r.keep_id: r.copies for r in apply_changes(live, gone, 3).collect()} == {1: 1, 4: 2}


ROWS = [(1, "one two three four five", "x"), (1, "one two three four five", "x"), (2, None, None), (3, "", "y"), (None, "alone", "z"), (4, "one  two three four five", None)]


@pytest.mark.parametrize("drop, left", [(drop_duplicates, 3), (drop_near_duplicates, 3)])
def test_one_row_of_each_group_stays_with_its_columns(spark, drop, left):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, digest string")
    kept = drop(docs)
    assert kept.columns == docs.columns and kept.count() == left
    assert drop(docs.limit(0)).count() == 0


def test_fingerprint_by_its_definition():
    pick = random.Random(5)
    for words in [0, 1, 3, 4, 5, 40]:
        text = " \n".join("".join(pick.choice("aBcÉ") for _ in range(3)) for _ in range(words))
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(parts[i : i + 4]) for i in range(max(len(parts) - 3, 1))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint_of(text) % 2**64 == expected


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_masks_cover_every_small_difference(radius):
    masks, pick = covering_masks(radius), random.Random(radius)
    for _ in range(3000):
        difference = sum(1 << b for b in pick.sample(range(64), radius))
        assert any(mask & difference == 0 for mask in masks)


def test_groups_of_close_fingerprints(spark):
    pick = random.Random(6)
    centres = [pick.getrandbits(64) for _ in range(12)]
    values = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for c in centres for _ in range(12)} | {0}
    rows = [(i, v - (v >> 63 << 64)) for i, v in enumerate(sorted(values))]
    expected = _components(range(len(rows)), lambda a, b: ((rows[a][1] ^ rows[b][1]) % 2**64).bit_count() <= 4)
    frame = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    by_value = {r.fingerprint: r.component_id for r in near_duplicate_groups(frame).collect()}
    assert {i: by_value[v] for i, v in rows} == expected
    assert close_links(frame.limit(0)).count() == 0


def test_vector_links_and_odd_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 8))
    vectors = np.concatenate([centres + rng.normal(size=(20, 8)) * s for s in (0, 0, 0.1, 0.3, 0.5, 1)])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = _components(range(len(vectors)), lambda a, b: linked[a, b])
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [float("inf")] * 8)]
    frame = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame).collect()}
    expected = {i: (int(linked[i].sum()) - 1, group[i], group[i] == i) for i in range(len(vectors))}
    assert got == expected | {i: (0, i, True) for i, _ in odd}
    assert near_vectors(frame.limit(0)).count() == 0


def _without_repeats(rows):
    first = {}
    for i, data in sorted(rows.items()):
        for k in range(len(data) - 99):
            first.setdefault(data[k : k + 100], (i, k))
    for i, data in rows.items():
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if first[data[k : k + 100]] < (i, k):
                gone[k : k + 100] = b"\1" * 100
        spans = len(re.findall(b"\1+", gone))
        yield i, (len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone, strict=True) if not g))


def test_passages_that_start_earlier_are_cut(spark):
    pick = random.Random(9)
    words = lambda n: " ".join("".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7))) for _ in range(n))
    passages = [words(40) for _ in range(5)]
    texts = ["".join(pick.choice([words(30), pick.choice(passages), pick.choice(passages)[30:]]) for _ in range(pick.randint(0, 6))) for _ in range(80)]
    texts += [None, "", "a" * 1000, "ab" * 400, "a" * 99, "a" * 100, texts[3], "x" + texts[3]]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeats(frame).collect()}
    assert got == dict(_without_repeats({i: (t or "").encode() for i, t in enumerate(texts)}))
    assert cut_repeats(frame.limit(0)).count() == 0


def test_a_passage_in_very_many_documents_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 10)
    pick = random.Random(4)
    noise = lambda n: "".join(pick.choice("abcdefgh ") for _ in range(n))
    passage = noise(300)
    rows = {i: noise(pick.randint(0, 90)) + passage[pick.randint(0, 9) :] + noise(80) for i in range(150)}
    frame = spark.createDataFrame([*rows.items()], "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut_repeats(frame).collect()}
    assert got == dict(_without_repeats({i: t.encode() for i, t in rows.items()}))
    # What goes on from one place holds each window once.
    wanted = [{"key": 1, "start": 0, "n": len(t) - 99, "crowded": True} for t in rows.values()]
    batch = pa.RecordBatch.from_pylist([{"id": i, "text_hash": i, "text": t, "stretches": [w]} for (i, t), w in zip(rows.items(), wanted, strict=True)])
    windows = [r["bytes"] for out in repeated_passages._take(iter([batch])) for r in out.to_pylist() if r["bytes"]]
    assert len(windows) == len({*windows}) == len({t[k : k + 100] for t in rows.values() for k in range(len(t) - 99)})


def test_stretches_of_one_hash_are_settled_as_they_come():
    def batches():
        for i in range(20):
            taken.append(i)
            yield pa.RecordBatch.from_pylist([{"key": 5, "id": 10 * i + j, "text_hash": 0, "start": 0, "n": 3, "digest": i // 2, "loops": False} for j in range(10)])

    taken, settled = [], []
    for out in repeated_passages._settle(batches()):
        settled += [(r["id"], r["open"], len(taken)) for r in out.to_pylist()]
    assert sorted(r[:2] for r in settled) == [(i, i % 20 == 0) for i in range(200)]
    assert all(seen <= i // 10 + 3 for i, _, seen in settled)


def test_a_merge_joins_letters_to_make_few_passes(monkeypatch):
    passes, sort = [], repeated_passages._stable_order
    monkeypatch.setattr(repeated_passages, "_stable_order", lambda numbers: passes.append(len(numbers)) or sort(numbers))
    monkeypatch.setattr(repeated_passages, "SHARD", 400)
    pick = random.Random(2)
    noise = lambda n: bytes(pick.choices(b"ab\x00\xff", k=n))
    passage = noise(180)
    texts = [noise(pick.randint(0, 60)) + passage[pick.randint(0, 70) :] + noise(40) for _ in range(12)] + [b"a" * 230, passage, passage]
    position = np.arange(len(texts)) * 1000
    found, seen = repeated_passages.earlier_windows(texts, position), set()
    for text, late in zip(texts, found, strict=True):
        windows = [text[k : k + 100] for k in range(len(text) - 99)]
        again = [k for k, window in enumerate(windows) if window in seen or window in windows[:k]]
        assert late.tolist() == again
        seen.update(windows)
    assert len(passes) == 5
