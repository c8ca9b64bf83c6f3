"""The stages of a corpus pipeline leave columns that they do not know as they are."""

import random

import pytest
from pyspark.sql import functions as F

from tallyset.llm.exact_duplicates import drop_duplicates
from tallyset.llm.simhash import drop_near_duplicates
from tallyset.llm.surrogates import FOUND, replace_personal_data
from tallyset.llm.toxicity import drop_toxic

#: Names that the stages use themselves, now or before.
NAMES = ["_id", "_fingerprint", "_digest", "_keep", "_size", "_new", "_found", "_list", "_pattern", "_people", "row", "id", "first", "digest",
         "keep_id", "n_chars", "fingerprint", "component", "keep", "found", "list", "pattern", "new", "people", "place", "toxic", "score", "severity", "a.b"]


@pytest.mark.parametrize("stage", ["toxic", "exact", "near", "personal"])
def test_extra_columns_come_back_unchanged(spark, stage):
    # Made-up texts, some with personal data.
    docs = [(i, f"text {i} about " + " ".join(f"w{i}x{k}" for k in range(30)) + (f" call 030 12345{i:02} or a{i}@b.org" if i % 3 else "")) for i in range(40)]
    frame = spark.createDataFrame(docs + [(None, None)], "doc_id long, text string")
    frame = frame.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in NAMES])
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, toxic int")
    kept = {"toxic": lambda: drop_toxic(frame, labels), "exact": lambda: drop_duplicates(frame), "near": lambda: drop_near_duplicates(frame), "personal": lambda: replace_personal_data(frame)}[stage]()
    assert kept.columns == frame.columns
    rows = kept.collect()
    assert rows and all(r[2 + k] == (None if r.doc_id is None else f"{name}{r.doc_id}") for r in rows for k, name in enumerate(NAMES))


def test_every_number_that_is_found_is_replaced(spark):
    # Made-up strings of digits and the signs around them.
    pick = random.Random(8)
    signs = [""] * 14 + [" ", " ", "-", "/", ".", "(", ")"]
    texts = ["030 123/4567-89", "0171 123/45678"] + ["0" * pick.randint(0, 1) + "".join(pick.choice("0123456789") + pick.choice(signs) for _ in range(pick.randint(7, 22))) for _ in range(12000)]
    docs = spark.createDataFrame([*enumerate(f"see {t} now" for t in texts)], "doc_id long, text string")
    new = {r.doc_id: r.text for r in replace_personal_data(docs).collect()}
    found = {r.doc_id: r.hits for r in docs.select("doc_id", F.regexp_extract_all("text", F.lit(FOUND), F.lit(0)).alias("hits")).collect()}
    assert len(new) == len(texts) and sum(map(bool, found.values())) > 1000
    assert all((new[i] == f"see {t} now") == (not found[i]) for i, t in enumerate(texts))
    assert found[0] == [texts[0]] and found[1] == [texts[1]]
