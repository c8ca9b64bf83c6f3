"""Corrected set results against results computed afresh."""

import os

import pytest

from tallyset.plans import corrections
from tallyset.plans.corrections import changes_between, correct, publish, read_version, versions

from conftest import read_output_lines

# Made-up lines: (collection, file, byte_offset, value).
OLD = [
    ("A", "a1", 0, "﻿x y y"), ("A", "a1", 9, "only gone"), ("A", "a2", 0, "x z"), ("B", "b1", 0, "y q"),
    ("B", "b1", 5, "y q"), ("B", "b2", 0, None), ("B", "b2", 4, "z"), ("C", "c1", 0, "c only"),
]
# File a1 is withdrawn, b1 and b2 are replaced.
NEW = [("A", "a2", 0, "x z"), ("B", "b1", 0, "q fresh"), ("B", "b2", 0, "x"), ("C", "c1", 0, "c only")]


@pytest.fixture()
def case(spark, workdir):
    frame = lambda rows: spark.createDataFrame(rows, "collection string, file_path string, byte_offset long, value string")
    changed = lambda rows: frame([r for r in rows if r[1] in ("a1", "b1", "b2")])
    outputs = {name: os.path.join(workdir, name) for name in ("union", "intersection", "difference")}
    return frame, changed, os.path.join(workdir, "store"), outputs


def _results(outputs):
    return {name: sorted(read_output_lines(path)[0]) for name, path in outputs.items()}


def test_corrected_results_equal_fresh_ones(case, workdir):
    frame, changed, store, outputs = case
    publish(frame(OLD), store, outputs)
    assert _results(outputs)["difference"] == ["gone\t", "only\t", "x\t"]
    correct(store, "june", changed(OLD), changed(NEW), outputs)
    fresh = {name: os.path.join(workdir, f"fresh-{name}") for name in outputs}
    publish(frame(NEW), os.path.join(workdir, "fresh-store"), fresh)
    assert _results(outputs) == _results(fresh) and _results(fresh)["intersection"] == ["x\t"]
    found = changes_between(read_version(frame([]).sparkSession, store, "first"), read_version(frame([]).sparkSession, store))
    assert sorted(map(tuple, found.collect())) == [
        ("gone", 0, 0, True, False), ("only", 0, 0, True, False), ("q", 0, 1, False, False),
        ("x", 1, 1, True, False), ("y", 0, 0, False, False), ("z", 1, 0, False, True),
    ]


def test_a_stopped_change_is_applied_once(spark, case, monkeypatch):
    frame, changed, store, outputs = case
    publish(frame(OLD), store, outputs)
    write = corrections.write_results
    monkeypatch.setattr(corrections, "write_results", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        correct(store, "june", changed(OLD), changed(NEW), outputs)
    monkeypatch.setattr(corrections, "write_results", write)
    for _ in range(2):
        correct(store, "june", changed(OLD), changed(NEW), outputs)
    publish(frame(OLD), store, {})
    assert [v.change for v in versions(spark, store)] == ["first", "june"]
    assert _results(outputs)["union"] == ["fresh\t1", "q\t1", "x\t2", "z\t1"]


def test_lines_that_were_never_counted_are_refused(spark, case):
    frame, changed, store, outputs = case
    with pytest.raises(ValueError):
        correct(store, "june", changed(OLD), changed(NEW), outputs)
    publish(frame(NEW), store, outputs)
    with pytest.raises(Exception, match="not counted"):
        correct(store, "june", changed(OLD), changed(NEW), outputs)
    assert len(versions(spark, store)) == 1
