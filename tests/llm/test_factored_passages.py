"""Cut passages against a search of every window of words, on made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyset.llm import factored_passages
from tallyset.llm.factored_passages import WINDOW, anchors, cut_shared_passages, longest_factor, word_hashes


def _expected(docs):
    """The kept words of each row, by looking up each window in the rows with a smaller id."""
    key = lambda i: -(2**63) if i is None else i
    first = {}
    for doc_id, text in docs:
        words = (text or "").split(" ")
        for k in range(len(words) - WINDOW + 1):
            window = tuple(words[k : k + WINDOW])
            first[window] = min(first.get(window, key(doc_id)), key(doc_id))
    rows = []
    for doc_id, text in docs:
        words = [w for w in (text or "").split(" ") if w]
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            if first[tuple(words[k : k + WINDOW])] < key(doc_id):
                gone.update(range(k, k + WINDOW))
        rows.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return rows


def _documents():
    pick = random.Random(5)
    make = lambda n: [f"w{pick.randint(0, 400)}" for _ in range(n)]
    hot, passages = make(70), [make(pick.randint(49, 130)) for _ in range(12)]
    texts = []
    for _ in range(160):
        parts = []
        for _ in range(pick.randint(0, 5)):
            passage = hot if pick.random() < 0.3 else pick.choice(passages)
            # Passages are cut short or changed in one place, so that windows reach across the ends of factors.
            a, z = sorted(pick.sample(range(len(passage) + 1), 2)) if pick.random() < 0.4 else (0, len(passage))
            part = passage[a:z]
            if part and pick.random() < 0.3:
                part[pick.randrange(len(part))] = "changed"
            parts += part + make(pick.randint(0, 30))
        texts.append(" ".join(parts))
    return texts


@pytest.mark.parametrize("tasks", [1, 7])
def test_equals_search_of_all_windows(spark, tasks):
    docs = [*enumerate(_documents())]
    docs += [(3, docs[3][1]), (3, docs[8][1]), (None, docs[20][1]), (900, None), (901, ""), (902, "one"), (903, "same " * 300 + "same"), (904, "same " * 80 + "same")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(tasks)
    found = cut_shared_passages(frame.withColumn("id", F.lit("other")).withColumn("key", F.lit(None)))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(_expected(docs), key=repr)
    assert any(r[2] for r in _expected(docs))


def test_no_documents(spark):
    assert cut_shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_white_space_and_long_text(spark):
    passage = [f"p{i}" for i in range(60)]
    docs = [(1, "\t\n".join(passage)), (2, "a\x0b" + "\r ".join(passage) + "\x0cz y"), (3, " ".join(map(str, range(200_000))))]
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in cut_shared_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[1] == (60, 0, " ".join(passage)) and found[2] == (62, 60, "a z y") and found[3][:2] == (200_000, 0)


def test_parts_of_a_long_text_have_the_same_anchors(monkeypatch):
    words = word_hashes([str(i % 700).encode() for i in range(3000)])
    spread = lambda: [(k, p, s + i) for part in anchors(words) for k, p, s, n in zip(*part, strict=True) for i in range(n)]
    whole = spread()
    monkeypatch.setattr(factored_passages, "PART", 777)
    assert spread() == whole and [s for *_, s in whole] == [*range(3000 - WINDOW + 1)]


def test_factor_is_aligned_at_the_anchor():
    block = np.arange(10)
    assert longest_factor(np.array([7, 3, 4, 5, 9]), 6, block, 8) == (1, 4)
    assert longest_factor(np.array([70, 71]), 1, block, 8) == (0, 0)
    assert longest_factor(np.array([0, 1]), 1, block, 30) == (0, 0)
