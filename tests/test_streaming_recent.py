"""Streaming jobs that look back a limited time, on made-up arrivals, with a stop in the middle of a batch."""

import datetime as dt
import os
import random

import pytest

from tallyset.streaming import reaching, recent_difference
from tallyset.streaming.common import LINE_SCHEMA, line_stream, run_until_drained

T0 = dt.datetime(2026, 3, 1, 10)
MINUTE = dt.timedelta(minutes=1)


def _arrivals():
    """Lines in four files, ascending in arrival time; a tenth of them arrives too late to take part in everything."""
    pick, files, at = random.Random(9), [], 0
    for _ in range(4):
        rows = []
        for _ in range(90):
            at += pick.choice([0, 1, 1, 4, 30])
            words = " ".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(0, 3)))
            written = at - pick.choice([0, 0, 1, 5, 60, 120, 121 if rows else 0])
            rows.append((len(files) * 100 + len(rows), pick.choice("AAABBC"), "f", 8, words or None, T0 + written * MINUTE, T0 + at * MINUTE))
        files.append(rows)
        at += 1
    # The last line of A still waits when the arrivals end.
    files[-1] += [(998 + k, side, "f", 8, "a", T0 + at * MINUTE, T0 + at * MINUTE) for k, side in enumerate("AB")]
    return files


def _run_with_a_stop(spark, workdir, monkeypatch, module, start):
    """Run over the first three files, stopping once after a batch has stored part of its rows, then over all."""
    landing, table, checkpoint = (os.path.join(workdir, name) for name in ("landing", "table", "checkpoint"))
    files, write = _arrivals(), module.write_batch
    for rows in files[:3]:
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def stop_in_second_batch(df, path, batch_id):
        if batch_id == 1 and path.endswith("progress"):
            raise RuntimeError("stopped")
        write(df, path, batch_id)

    monkeypatch.setattr(module, "write_batch", stop_in_second_batch)
    with pytest.raises(Exception, match="stopped"):
        run_until_drained(start(line_stream(spark, landing, 1), table, checkpoint))
    monkeypatch.setattr(module, "write_batch", write)
    run_until_drained(start(line_stream(spark, landing, 1), table, checkpoint))
    spark.createDataFrame(files[3], LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run_until_drained(start(line_stream(spark, landing, 1), table, checkpoint))
    return table, [row for rows in files for row in rows]


def test_recent_difference_enters_and_leaves_in_time(spark, workdir, monkeypatch):
    start = lambda lines, table, checkpoint: recent_difference.start_recent_difference(lines, table, checkpoint, "90 minutes")
    table, rows = _run_with_a_stop(spark, workdir, monkeypatch, recent_difference, start)
    end, expected = max(r[6] for r in rows), set()
    for token in "abcdefghijklmnop":
        seen = {side: [r[6] for r in rows if r[1] == side and token in (r[4] or "").split()] for side in "AB"}
        is_recent = lambda side, t: any(t - 90 * MINUTE < at <= t for at in seen[side])
        entered, t = None, T0 - MINUTE
        while t <= end:
            inside = is_recent("A", t) and not is_recent("B", t)
            if inside and entered is None:
                entered = t
            elif not inside and entered is not None:
                expected.add((token, entered, t))
                entered = None
            t += MINUTE
        if entered is not None:
            expected.add((token, entered, None))
    assert {tuple(r) for r in recent_difference.read_recent_difference(spark, table).collect()} == expected and len(expected) > 20
    changes = recent_difference.read_recent_changes(spark, table).collect()
    assert len({(r.token, r.at) for r in changes}) == len(changes)
    last = spark.read.parquet(f"{table}/arrivals").where("batch_id = 3")
    assert last.count() and min(r["at"] for r in last.collect()) > end - 90 * MINUTE


def test_tokens_reaching_b_are_emitted_once(spark, workdir, monkeypatch):
    table, rows = _run_with_a_stop(spark, workdir, monkeypatch, reaching, reaching.start_tokens_reaching_b)
    timely = [r for r in rows if r[5] <= r[6] <= r[5] + 120 * MINUTE]
    expected = set()
    for a in timely:
        for token in set((a[4] or "").split()) if a[1] == "A" else ():
            times = [b[5] for b in timely if b[1] == "B" and token in (b[4] or "").split() and a[5] <= b[5] <= a[5] + 60 * MINUTE]
            if times:
                expected.add((a[0], token, min(times)))
    found = [tuple(r) for r in reaching.read_tokens_reaching_b(spark, table).collect()]
    assert len(found) == len(expected) > 20 and set(found) == expected
    settled = [(r.a_line_id, r.token, r.b_written_at) for r in reaching.read_settled_tokens(spark, table).collect()]
    assert 0 < len(settled) < len(found) and len(set(settled)) == len(settled) and set(settled) <= expected


def test_no_arrivals(spark, workdir):
    assert recent_difference.read_recent_difference(spark, os.path.join(workdir, "none")).count() == 0
    assert reaching.read_tokens_reaching_b(spark, os.path.join(workdir, "none")).count() == 0
