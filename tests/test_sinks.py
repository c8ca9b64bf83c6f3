"""Layout and safety of the text sinks."""

import os

import pytest

from tallyset.operators.setops import union_counts
from tallyset.operators.sketches import heavy_hitters
from tallyset.operators.tokenize import tokenize
from tallyset.plans.set_jobs import run_union, staged_difference
from tallyset.sources.text_files import read_key_values, read_lines, write_key_values, write_keys

from conftest import read_output_lines, write_bytes


def _words(n):
    # Made-up vocabulary with non-ASCII words so byte order differs from code-unit order.
    base = ["alpha", "Beta", "gamma", "ä", "z", "éclair", "日本", "ωmega", "0", "-1", "a\"b", "c,d"]
    return " ".join(f"{base[i % len(base)]}{i % 37}" for i in range(n)).encode()


def test_each_shard_sorted_and_keys_disjoint(spark, workdir):
    src = write_bytes(workdir, "w.txt", _words(3000) + b"\n")
    out = os.path.join(workdir, "out")
    write_key_values(union_counts(tokenize(read_lines(spark, src)), tokenize(read_lines(spark, src))), out, "cnt", 5)
    _, per_file = read_output_lines(out)
    assert 1 < len(per_file) <= 5
    seen = set()
    for lines in per_file.values():
        keys = [line.split("\t")[0] for line in lines]
        assert [k.encode() for k in keys] == sorted(k.encode() for k in keys)
        assert not seen & set(keys)
        seen |= set(keys)


def test_rewrite_replaces_old_files(spark, workdir):
    src = write_bytes(workdir, "w.txt", _words(500) + b"\n")
    out = os.path.join(workdir, "out")
    toks = tokenize(read_lines(spark, src))
    write_keys(toks, out, 8)
    first = set(os.listdir(out))
    write_keys(toks.where("token LIKE 'z%'"), out, 1)
    lines, per_file = read_output_lines(out)
    assert len(per_file) == 1 and not (set(per_file) & first)
    assert all(line.startswith("z") for line in lines)


@pytest.mark.parametrize("target", ["same", "under", "parent"])
def test_overlapping_output_is_rejected_and_input_kept(spark, workdir, target):
    folder = os.path.join(workdir, "in")
    os.makedirs(folder)
    a = write_bytes(folder, "a.txt", b"x y\n")
    b = write_bytes(workdir, "b.txt", b"y z\n")
    out = {"same": folder, "under": os.path.join(folder, "out"), "parent": workdir}[target]
    with pytest.raises(ValueError):
        run_union(spark, folder, b, out)
    assert open(a, "rb").read() == b"x y\n"
    assert open(b, "rb").read() == b"y z\n"


def test_text_sink_refuses_keys_it_cannot_write(spark, workdir):
    df = spark.createDataFrame([("a\tb",)], "token STRING")
    with pytest.raises(Exception):
        write_keys(df, os.path.join(workdir, "out"))


def test_writing_over_the_own_input_is_refused_without_naming_it(spark, workdir):
    folder = os.path.join(workdir, "with space")
    os.makedirs(folder)
    source = write_bytes(folder, "a.txt", b"x y\n")
    for target in (folder, f"file:{folder}"):
        with pytest.raises(ValueError):
            write_keys(tokenize(read_lines(spark, folder)), target)
    assert open(source, "rb").read() == b"x y\n"


def test_keys_with_carriage_return_come_back(spark, workdir):
    out = os.path.join(workdir, "out")
    write_keys(spark.createDataFrame([("a\rb",), ("c\r",)], "token STRING"), out, 1)
    assert [r.token for r in read_key_values(spark, out).collect()] == ["a\rb", "c\r"]


def test_heavy_tokens_just_above_the_share(spark):
    rows = spark.range(250_000).selectExpr("concat('w', id) AS token").union(spark.range(251).selectExpr("'often' AS token"))
    assert [tuple(r) for r in heavy_hitters(rows, 0.001).collect()] == [("often", 251.0)]


@pytest.mark.parametrize("shards", [1, 3])
def test_keys_that_start_with_a_byte_order_mark_come_back(spark, workdir, shards):
    # Made-up keys; the second one starts with two marks.
    keys = ["﻿x", "﻿﻿y", "﻿", "｡", "x", "y", "𝒳"]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "token string, cnt long")
    for some in (keys[:1], keys[1:2], keys[2:3], keys[:3], keys):
        chosen = rows.where(rows.token.isin(some))
        write_keys(chosen, os.path.join(workdir, "keys"), shards)
        write_key_values(chosen, os.path.join(workdir, "counts"), "cnt", shards)
        assert sorted(r.token for r in read_key_values(spark, os.path.join(workdir, "keys")).collect()) == sorted(some)
        back = read_key_values(spark, os.path.join(workdir, "counts"))
        assert {(r.token, int(r.val)) for r in back.collect()} == {(k, keys.index(k)) for k in some}


def test_staged_difference_keeps_a_byte_order_mark(spark, workdir):
    tagged = spark.createDataFrame([("﻿x", "A"), ("﻿y", "B"), ("z", "A"), ("x", "B")], "token string, side string")
    found = staged_difference(tagged, os.path.join(workdir, "stage"), os.path.join(workdir, "out"), 1)
    assert sorted(r.token for r in found.collect()) == ["z", "﻿x"]
