"""Stage handling: resuming, chained steps, merges and approximate answers on the shared tables."""

import datetime as dt
import os
import re
import time
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyset.functions.stage_fields import is_count_text
from tallyset.functions.times import wall_clock
from tallyset.functions.tokens import strip_delimiters
from tallyset.plans import quality_jobs, set_jobs


def _tokens(folder, colls=("A", "B")):
    for r in pq.read_table(f"{folder}/text_lines.parquet").to_pylist():
        if r["collection"] in colls and r["value"] is not None:
            v = r["value"]
            if r["byte_offset"] == 0 and v.startswith("﻿"):
                v = v[1:]
            for t in re.findall(r"[^ \t\n\r\f]+", v):
                yield r["collection"], t


def test_chained_difference_resumes_after_a_stop(spark, sf001, workdir):
    chain = os.path.join(workdir, "chain")
    set_jobs.chained_difference(spark, sf001, ("A", "B"), chain=chain)
    assert sorted(os.listdir(chain))[0].startswith("_steps") or "_steps" in os.listdir(chain)
    # A step folder without a log entry, as a stopped step would leave, must be ignored.
    os.makedirs(os.path.join(chain, "step-1-stopped"))
    open(os.path.join(chain, "step-1-stopped", "part-00000.txt"), "w").write("bogus\t\n")
    resumed = {r.token for r in set_jobs.chained_difference(spark, sf001, chain=chain).collect()}
    whole = {r.token for r in set_jobs.chained_difference(spark, sf001, collections=("A", "C", "B")).collect()}
    toks = list(_tokens(sf001, ("A", "B", "C")))
    exact = {t for c, t in toks if c == "A"} - {t for c, t in toks if c != "A"}
    assert resumed == whole == exact
    with pytest.raises(ValueError):
        set_jobs.chained_difference(spark, sf001, ("C", "A"), chain=chain)


def test_values_with_line_breaks_are_no_counts(spark):
    # Deliberately malformed stage values.
    rows = spark.createDataFrame([("12", True), ("12\r", False), ("12\n", False), ("012", False), ("0", True)], "val string, good boolean")
    assert rows.where(is_count_text("val") != F.col("good")).count() == 0


def test_only_outer_delimiters_are_stripped(spark):
    rows = spark.createDataFrame([(" foo \u0085",), ("\tfoo bar \r\n",)], "text string")
    assert [r[0] for r in rows.select(strip_delimiters("text")).collect()] == ["foo \u0085", "foo bar"]


def test_time_literals_ignore_the_process_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        noon = spark.range(1).select(wall_clock(dt.datetime(2026, 3, 1, 12)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert noon == "2026-03-01 12:00:00"


def test_casefolded_counts_against_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    a, b = Counter(), Counter()
    for c, t in _tokens(folder):
        (a if c == "A" else b)[unicodedata.normalize("NFC", t.lower())] += 1
    got_u = {r.token: r.cnt for r in quality_jobs.casefolded_union_counts(spark, folder).collect()}
    got_i = {r.token: (r.a_cnt, r.b_cnt) for r in quality_jobs.casefolded_token_intersection(spark, folder).collect()}
    got_d = {r.token: r.cnt for r in quality_jobs.casefolded_token_difference(spark, folder).collect()}
    assert got_u == dict(a + b)
    assert got_i == {k: (a[k], b[k]) for k in set(a) & set(b)}
    assert got_d == {k: a[k] for k in set(a) - set(b)}


def test_final_sigma_and_composition(spark):
    from tallyset.functions.casefold import with_norm

    # Made-up words: a capital final sigma, a decomposed e-acute, a dotted capital I.
    words = ["ΟΔΟΣ", "ΟΔΟΣ.", "école", "école", "İ", "ASCII"]
    df = spark.createDataFrame([(w,) for w in words], "token STRING")
    got = {r.token: r.norm for r in with_norm(df).collect()}
    assert got["ΟΔΟΣ"] == "οδος" and got["ΟΔΟΣ."] == "οδος."
    assert got["école"] == got["école"] == "école"
    assert got["İ"] == "i̇" and got["ASCII"] == "ascii"
