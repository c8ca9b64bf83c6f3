"""Changes between versions against all ways to choose the lines that stayed."""

import itertools
import random

from pyspark.sql import functions as F

from tallyset.operators.line_changes import line_changes, staying
from tallyset.operators.numbering import number_rows


def _stayed(matches):
    """The largest set of (a_no, b_no) that ascends in both, and of several the one with the smallest a_no."""
    for size in range(len(matches), -1, -1):
        fits = [some for some in itertools.combinations(sorted(matches), size) if all(x[1] < y[1] for x, y in itertools.pairwise(some))]
        if fits:
            return set(min(fits, key=lambda some: [a for a, _ in some]))


def _expected(a, b):
    copies = lambda version: {(line, version[:i].count(line) + 1): i + 1 for i, line in enumerate(version)}
    a, b = copies(a), copies(b)
    stayed = _stayed([(a[k], b[k]) for k in a.keys() & b.keys()])
    change = lambda k: "added" if k not in a else "dropped" if k not in b else "moved"
    return {(*k, change(k), a.get(k), b.get(k)) for k in a.keys() | b.keys() if (a.get(k), b.get(k)) not in stayed}


def test_changes_equal_the_best_of_all_choices(spark):
    pick = random.Random(4)
    versions = [([], ["x"]), (list("abcabc"), list("cbaabc")), (list("aaaa"), list("aa")), (list("abc"), list("abc"))]
    for _ in range(40):
        a = [pick.choice("abcdefgh") for _ in range(pick.randint(0, 9))]
        b = [line for line in a if pick.random() < 0.8]
        for _ in range(pick.randint(0, 3)):
            b.insert(pick.randint(0, len(b)), b.pop(pick.randrange(len(b))) if b and pick.random() < 0.6 else "new")
        versions.append((a, b))
    rows = [(side, f"{side}{i}", line, n) for i, pair in enumerate(versions) for side, version in zip("AB", pair) for n, line in enumerate(version, 1)]
    lines = spark.createDataFrame(rows, "side string, group string, line string, no long")
    pairs = spark.createDataFrame([(f"A{i}", f"B{i}") for i in range(len(versions))], "a_group string, b_group string")
    found = {}
    for r in line_changes(pairs, lines).collect():
        found.setdefault(int(r.a_group[1:]), set()).add((r.line, r.nth, r.change, r.a_no, r.b_no))
    assert [found.get(i, set()) for i in range(len(versions))] == [_expected(a, b) for a, b in versions]


def test_staying_prefers_size_then_the_earliest():
    assert staying([], []) == [] and staying([5], [1]) == [0]
    assert staying([3, 1, 2], [1, 1, 1]) == [1, 2]
    assert staying([3, 1, 2], [3, 1, 1]) == [0]
    assert staying([2, 1], [1, 1]) == [0]


def test_rows_are_numbered_across_partitions(spark):
    # One group has most of the rows, so it spans several partitions.
    rows = spark.range(3000).select(F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 < 9, None).otherwise(F.col("id").cast("string")).alias("g"), (-F.col("id")).alias("o"))
    found = number_rows(rows, ["g"], ["o"], "n").collect()
    groups = {}
    for r in sorted(found, key=lambda r: r.o):
        groups.setdefault(r.g, []).append(r.n)
    assert len(found) == 3000 and all(n == [*range(1, len(n) + 1)] for n in groups.values())
