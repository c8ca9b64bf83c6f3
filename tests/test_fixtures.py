"""Hand-made inputs, from text files to text files, for the set programs and their steps."""

import os

import pytest

from tallyset.plans.set_jobs import run_difference, run_intersection, run_staged_difference, run_union
from tallyset.sources.text_files import keys_where_value, read_key_values, read_lines, write_keys
from tallyset.operators.tokenize import tokenize
from tallyset.operators.setops import difference, intersection, union_counts

from conftest import read_output_lines, write_bytes

R = "�"

# (A bytes, B bytes, union counts, intersection, A minus B)
CASES = {
    "golden": (
        b"aaa bbb ccc ddd www fff yyy \n",
        b"zzz yyy xxx www vvv uuu\n",
        {"www": 2, "yyy": 2, **{t: 1 for t in "aaa bbb ccc ddd fff uuu vvv xxx zzz".split()}},
        ["www", "yyy"],
        ["aaa", "bbb", "ccc", "ddd", "fff"],
    ),
    "repeats": (b"x x x y y\n", b"x z z\n", {"x": 4, "y": 2, "z": 2}, ["x"], ["y"]),
    "empty_b": (b"x y\n", b"", {"x": 1, "y": 1}, [], ["x", "y"]),
    "empty_a": (b"", b"x y\n", {"x": 1, "y": 1}, [], []),
    "delimiters": (
        b"  p\tq\x0cr\r\n\ns \n",
        b"p\x0bq r\xc2\xa0s s\n",
        {"p": 1, "q": 1, "r": 1, "s": 2, "p\x0bq": 1, "r\xa0s": 1},
        ["s"],
        ["p", "q", "r"],
    ),
    "no_normalization": (
        b"Cat cat cat, 1\n",
        b"cat 01\n",
        {"Cat": 1, "cat": 2, "cat,": 1, "1": 1, "01": 1},
        ["cat"],
        ["1", "Cat", "cat,"],
    ),
    "tag_lookalikes": (b"A B 0 -1\n", b"B 0\n", {"A": 1, "B": 2, "0": 2, "-1": 1}, ["0", "B"], ["-1", "A"]),
    "bom_and_invalid_utf8": (b"\xef\xbb\xbfk m\xff\n", b"k m\xfe\n", {"k": 2, "m" + R: 2}, ["k", "m" + R], []),
}


def _inputs(workdir, a, b):
    return write_bytes(workdir, "a.txt", a), write_bytes(workdir, "b.txt", b)


@pytest.mark.parametrize("case", sorted(CASES))
def test_union_program(spark, workdir, case):
    a, b, union, _, _ = CASES[case]
    pa, pb = _inputs(workdir, a, b)
    out = os.path.join(workdir, "out")
    run_union(spark, pa, pb, out)
    lines, _ = read_output_lines(out)
    got = dict(line.split("\t") for line in lines)
    assert {k: int(v) for k, v in got.items()} == union
    assert len(lines) == len(union)


@pytest.mark.parametrize("case", sorted(CASES))
def test_intersection_and_difference_programs(spark, workdir, case):
    a, b, _, inter, diff = CASES[case]
    pa, pb = _inputs(workdir, a, b)
    run_intersection(spark, pa, pb, os.path.join(workdir, "i"))
    run_difference(spark, pa, pb, os.path.join(workdir, "d"))
    got_i, _ = read_output_lines(os.path.join(workdir, "i"))
    got_d, _ = read_output_lines(os.path.join(workdir, "d"))
    assert sorted(got_i) == sorted(t + "\t" for t in inter)
    assert sorted(got_d) == sorted(t + "\t" for t in diff)


@pytest.mark.parametrize("case", ["golden", "repeats", "tag_lookalikes", "empty_a"])
def test_staged_difference_keeps_its_stage(spark, workdir, case):
    a, b, union, inter, diff = CASES[case]
    pa, pb = _inputs(workdir, a, b)
    stage, out = os.path.join(workdir, "stage"), os.path.join(workdir, "out")
    result = run_staged_difference(spark, pa, pb, stage, out)
    assert sorted(r.token for r in result.collect()) == sorted(diff)
    markers, _ = read_output_lines(stage)
    got = dict(line.split("\t") for line in markers)
    expected = {t: ("0" if t in diff else "-1") for t in union}
    assert got == expected


def test_golden_markers(spark, workdir):
    a, b, *_ = CASES["golden"]
    pa, pb = _inputs(workdir, a, b)
    stage = os.path.join(workdir, "stage")
    run_staged_difference(spark, pa, pb, stage, os.path.join(workdir, "out"))
    lines, _ = read_output_lines(stage)
    marks = dict(line.split("\t") for line in lines)
    assert sorted(t for t, m in marks.items() if m == "0") == ["aaa", "bbb", "ccc", "ddd", "fff"]
    assert sorted(t for t, m in marks.items() if m == "-1") == ["uuu", "vvv", "www", "xxx", "yyy", "zzz"]


def test_b_minus_a(spark, workdir):
    a, b, *_ = CASES["golden"]
    pa, pb = _inputs(workdir, a, b)
    out = os.path.join(workdir, "out")
    run_difference(spark, pb, pa, out)
    lines, _ = read_output_lines(out)
    assert sorted(lines) == ["uuu\t", "vvv\t", "xxx\t", "zzz\t"]


def test_sink_does_not_quote(spark, workdir):
    src = write_bytes(workdir, "q.txt", b'a"b c,d e\\f\n')
    out = os.path.join(workdir, "out")
    write_keys(tokenize(read_lines(spark, src)), out, num_shards=1)
    (name,) = [n for n in os.listdir(out) if n.startswith("part-")]
    with open(os.path.join(out, name), "rb") as fh:
        assert fh.read() == b'a"b\t\nc,d\t\ne\\f\t\n'


def test_key_value_lines(spark, workdir):
    src = write_bytes(workdir, "kv.txt", b"a\t0\nb\t-1\nc\t00\nd\t0\textra\ne\t\nf\n")
    kv = read_key_values(spark, src)
    assert sorted(map(tuple, kv.collect()), key=str) == sorted(
        [("a", "0"), ("b", "-1"), ("c", "00"), ("d", "0"), ("e", ""), ("f", None)], key=str
    )
    assert sorted(r.token for r in keys_where_value(kv).collect()) == ["a", "d"]


def test_composite_and_null_keys(spark):
    schema = "k1 INT, k2 STRING"
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (None, None), (3, "y")], schema)
    b = spark.createDataFrame([(1, "x"), (2, None), (4, "z")], schema)
    key = lambda r: (r[0] is None, r[0] or 0, str(r[1]))
    assert sorted(map(tuple, union_counts(a, b).collect()), key=key) == sorted(
        [(1, "x", 3), (2, None, 2), (3, "y", 1), (4, "z", 1), (None, None, 1)], key=key
    )
    assert sorted(map(tuple, intersection(a, b).collect()), key=key) == [(1, "x"), (2, None)]
    assert sorted(map(tuple, difference(a, b).collect()), key=key) == sorted([(3, "y"), (None, None)], key=key)


def test_mismatched_inputs_are_rejected(spark):
    a = spark.createDataFrame([(1,)], "k INT")
    b = spark.createDataFrame([("1",)], "k STRING")
    with pytest.raises(ValueError):
        union_counts(a, b)
    with pytest.raises(ValueError):
        union_counts(spark.createDataFrame([("x", "A")], "token STRING, side STRING"), spark.createDataFrame([("x", "A")], "token STRING, side STRING"))
