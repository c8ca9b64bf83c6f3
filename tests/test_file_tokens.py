"""Token counts per file: right for files of any length, and kept together for all but the longest."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tallyset.plans import inputs
from tallyset.plans.inputs import LONG_FILE, tokens_per_file
from tallyset.plans.token_views import file_vocabulary_stats
from tallyset.streaming.common import LINE_SCHEMA


def test_counts_of_a_file_lie_together_unless_it_is_long(spark):
    short = [("A", f"f{i}", 10 * k, f"w{k} w{k % 7} same same") for i in range(12) for k in range(40)]
    # Delivered twice, without text, and a mark at the start of a file.
    short += [short[0], ("A", "f0", 500, None), ("B", "f0", 0, "﻿same w1")]
    long = [("A", "long", k * LONG_FILE // 20, f"same w{k}") for k in range(40)]
    lines = spark.createDataFrame(short + long, "collection string, file_path string, byte_offset long, value string").repartition(8)
    rows = tokens_per_file(lines).withColumn("part", F.spark_partition_id()).collect()
    want = Counter((c, f, t) for c, f, _, v in short + long for t in (v or "").lstrip("﻿").split())
    assert {(r.collection, r.file_path, r.token): r.cnt for r in rows} == want and len(rows) == len(want)
    places = {(r.collection, r.file_path, r.part) for r in rows if r.file_path != "long"}
    assert len(places) == 13


def test_more_lines_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "LINES_PER_TASK", 10)
    at = dt.datetime(2026, 3, 1)
    texts = [("AB"[i % 2], f"f{i % 80}", i, f"same w{i} w{i % 2}") for i in range(400)]
    texts += [("A", "long", k * LONG_FILE // 2, "same long") for k in range(6)] + [("C", "empty", 0, None)]
    rows = [(i, *text, at, at) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{tmp_path}/text_lines.parquet")
    counts = tokens_per_file(inputs.lines_of(spark, str(tmp_path)).where("file_path <> 'long'"))
    parts = counts.select(F.spark_partition_id()).distinct().count()
    assert parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = {(r.collection, r.file_path): tuple(r)[2:] for r in file_vocabulary_stats(spark, str(tmp_path)).collect()}
    # Each of the 80 files has five lines: a shared token, five of their own, and one that only its collection has.
    want = {("AB"[i % 2], f"f{i}"): (15, 7, 6) for i in range(80)}
    # w0 and w1 are also the own tokens of the first lines.
    want |= {("A", "f0"): (15, 6, 5), ("B", "f1"): (15, 6, 5)}
    assert found == want | {("A", "long"): (12, 2, 1), ("C", "empty"): (0, 0, 0)}
