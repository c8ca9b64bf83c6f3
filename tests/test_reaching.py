"""Tokens of A lines that reach B, over lines made up for this test."""

import datetime as dt

from tallyset.streaming.common import LINE_SCHEMA
from tallyset.streaming.reaching import first_after, line_vocabulary


def test_a_line_delivered_twice_counts_once_and_moves_no_rows(spark, capsys):
    at = lambda minute: dt.datetime(2026, 3, 1, 8, minute)
    rows = [(1, "A", "a", 8, "x y x", at(5), at(6)), (1, "A", "a", 8, "x y x", at(5), at(7)), (2, "B", "b", 8, "x x", at(9), at(9)), (3, "C", "c", 8, "y", at(9), at(9))]
    tokens = line_vocabulary(spark.createDataFrame(rows, LINE_SCHEMA))
    assert sorted(tuple(r)[:3] for r in tokens.where("side = 'B'").collect()) == [("B", None, "x")]
    assert [tuple(r) for r in first_after(tokens).collect()] == [(1, "x", at(9))]
    tokens.explain()
    assert "Exchange" not in capsys.readouterr().out
