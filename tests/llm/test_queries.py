"""The queries over a folder of tables, and the pipeline of several of them, against plain Python."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyset.llm import exact_duplicates, factored_passages, packing, repeated_passages, sentence_pieces, simhash, surrogates, token_alignment, token_counts
from tallyset.llm import token_files, toxicity, vector_links

BLANKS = dict.fromkeys(map(ord, " \t\n\x0b\f\r"))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return {r["doc_id"]: r["text"] or "" for r in sorted(table.to_pylist(), key=lambda r: r["doc_id"])}


def _rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def _components(nodes, is_linked):
    """The smallest node that links lead to from each."""
    lowest, todo = {}, []
    for start in sorted(nodes):
        if start not in lowest:
            lowest[start], todo = start, [start]
            while todo:
                node = todo.pop()
                new = [n for n in nodes if n not in lowest and is_linked(node, n)]
                lowest.update(dict.fromkeys(new, start))
                todo += new
    return lowest


def test_token_counts_and_files(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    counts = _rows(token_counts.document_token_counts(spark, folder))
    assert {i: r[:3] for i, r in counts.items()} == {i: (len(t.encode()), len(ids[i]), len(ids[i]) > 1024) for i, t in texts.items()}
    start, expected = 0, {}
    for i in texts:
        expected[i] = start, len(ids[i]) + 1, zlib.crc32(np.array([*ids[i], 0], "<u4").tobytes())
        start += len(ids[i]) + 1
    assert {i: r[:3] for i, r in _rows(token_files.document_token_files(spark, folder)).items()} == expected


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text.translate(BLANKS)].append(i)
    expected = {}
    for text, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i]), i))
        expected |= {i: (keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in members}
    assert _rows(exact_duplicates.document_duplicates(spark, folder)) == expected


def test_near_duplicates(spark, folder, texts):
    marks = {i: simhash.fingerprint_of(t) & (1 << 64) - 1 for i, t in texts.items()}
    lowest = _components(marks, lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    assert _rows(simhash.document_near_duplicates(spark, folder)) == {i: (f"{marks[i]:016x}", lowest[i]) for i in texts}


def _kept(units, size, same_document):
    """What is left of each document without windows that also start earlier."""
    first, found = {}, {}
    for i, items in units.items():
        for k in range(len(items) - size + 1):
            first.setdefault(tuple(items[k : k + size]) if isinstance(items, list) else items[k : k + size], (i, k))
    for i, items in units.items():
        gone = np.zeros(len(items), bool)
        for k in range(len(items) - size + 1):
            at = first[tuple(items[k : k + size]) if isinstance(items, list) else items[k : k + size]]
            if at[0] < i or same_document and at != (i, k):
                gone[k : k + size] = True
        found[i] = gone
    return found


def test_passages(spark, folder, texts):
    data = {i: t.encode() for i, t in texts.items()}
    gone, expected = _kept(data, 100, True), {}
    for i, raw in data.items():
        kept = np.frombuffer(raw, np.uint8)[~gone[i]].tobytes()
        spans = int(np.count_nonzero(np.diff(gone[i].astype(int), prepend=0) == 1))
        expected[i] = len(raw), int(gone[i].sum()), spans, hashlib.sha256(kept).hexdigest()
    assert _rows(repeated_passages.documents_without_repeats(spark, folder)) == expected
    words = {i: raw.split() for i, raw in data.items()}
    gone = _kept(words, 50, False)
    kept = {i: b" ".join(w for w, g in zip(words[i], gone[i]) if not g) for i in words}
    assert _rows(factored_passages.documents_without_shared_passages(spark, folder)) == {
        i: (len(words[i]), int(gone[i].sum()), hashlib.sha256(kept[i]).hexdigest()) for i in words
    }


def test_other_queries_return_every_document(spark, folder, texts):
    for query in (surrogates.documents_without_personal_data, sentence_pieces.document_pieces, toxicity.document_toxicity, token_alignment.document_token_alignment):
        assert sorted(r.doc_id for r in query(spark, folder).select("doc_id").collect()) == sorted(texts), query
    assert packing.document_batches(spark, folder).count() > 0
    vectors = pq.read_table(f"{folder}/embeddings.parquet").num_rows
    assert vector_links.embedding_near_duplicates(spark, folder).count() == vectors


def test_pipeline_keeps_clean_documents(spark, folder, texts):
    batches = corpus_pipeline.run(spark, folder)
    left = {r.doc_id for r in batches.select("doc_id").distinct().collect()}
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    assert left <= set(texts) and len(left) > 0.7 * len(texts)
    assert len(left & {r["doc_id"] for r in labels if r["toxic"]}) <= 2
