"""An index that grows against one built at once, and against sets of tokens."""

import datetime as dt
import os
import random

import pytest

from tallyset.plans import vocabulary_index
from tallyset.plans.vocabulary_index import EXPRESSIONS, count_tokens, extend_index, segments
from tallyset.streaming.common import LINE_SCHEMA


def _lines():
    """Made-up lines of three months (the second without B), in order of arrival."""
    pick, rows = random.Random(3), []
    for i in range(300):
        month = pick.choice([3, 5, 6])
        side = pick.choice("AC" if month == 5 else "ABC")
        value = " ".join(f"t{pick.randint(0, 400)}" for _ in range(pick.randint(0, 6))) or None
        rows.append((i, side, "f", 8, value, dt.datetime(2026, month, pick.randint(1, 28)), dt.datetime(2026, 7, 1) + i * dt.timedelta(minutes=1)))
    return rows


def _expected(rows):
    months = sorted({r[5].month for r in rows})
    v = lambda c, m: {t for r in rows if r[1] == c and r[5].month == m for t in (r[4] or "").split()}
    found = set()
    for m in months:
        day = dt.date(2026, m, 1)
        found.add(("only_a", day, len(v("A", m) - v("B", m) - v("C", m))))
        found.add(("shared", day, len(v("A", m) & v("B", m) & v("C", m))))
        found.add(("taken_over", day, len((v("B", m) & v("A", m - 1)) - v("B", m - 1))))
    return found


def test_extended_index_answers_like_one_built_at_once(spark, workdir, monkeypatch):
    rows, index = _lines(), os.path.join(workdir, "index")
    frame = lambda some: spark.createDataFrame(some, LINE_SCHEMA)
    answers = lambda at: {tuple(r) for r in count_tokens(spark, at, EXPRESSIONS).collect()}
    with pytest.raises(ValueError):
        answers(index)
    extend_index(frame(rows[:0]), index)
    extend_index(frame(rows[:120]), index)
    assert answers(index) == _expected(rows[:120])
    # A stopped extension leaves files behind that nobody reads.
    number = vocabulary_index.number_rows
    monkeypatch.setattr(vocabulary_index, "number_rows", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        extend_index(frame(rows[120:]), index)
    monkeypatch.setattr(vocabulary_index, "number_rows", number)
    assert answers(index) == _expected(rows[:120])
    # Lines that are delivered again change nothing.
    extend_index(frame(rows[100:]), index)
    assert answers(index) == _expected(rows) and len(segments(spark, index)) == 2
    ids = [r.id for s in segments(spark, index) for r in spark.read.parquet(f"{s.location}/tokens").collect()]
    assert sorted(ids) == [*range(len(ids))]


def test_only_new_lines_are_read(spark, workdir):
    rows, folder, index = _lines(), os.path.join(workdir, "tables"), os.path.join(workdir, "index")
    ask = lambda: {tuple(r) for r in vocabulary_index.stored_vocabulary_index(spark, folder, index).collect()}
    spark.createDataFrame(rows[:200], LINE_SCHEMA).write.parquet(f"{folder}/text_lines.parquet")
    assert ask() == ask() == _expected(rows[:200]) and len(segments(spark, index)) == 1
    # The lines of the second delivery take the place of the first ones, which are not needed any more.
    spark.createDataFrame(rows[200:], LINE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/text_lines.parquet")
    assert ask() == _expected(rows)
