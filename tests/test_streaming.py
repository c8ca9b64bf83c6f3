"""Streaming jobs on small made-up arrivals, including a stop and restart between batches."""

import datetime as dt
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyset.streaming.common import LINE_SCHEMA, line_stream, run_until_drained
from tallyset.streaming.compaction import compact_union_counts, latest_compaction
from tallyset.streaming.difference import (
    compact_token_difference,
    read_difference_events,
    read_token_difference,
    start_token_difference,
)
from tallyset.streaming.first_seen import compact_first_seen, read_alerts, read_first_seen, start_first_seen
from tallyset.streaming.hourly import read_emitted_windows, read_hourly_counts, start_hourly_counts
from tallyset.streaming.union_counts import read_union_counts, start_union_counts

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _row(i, coll, value, written_h, ingested_min, offset=8):
    return (i, coll, f"f/{coll}.txt", offset, value, T0 + dt.timedelta(hours=written_h), T0 + dt.timedelta(minutes=ingested_min))


# Made-up arrivals: each inner list is one file that lands as one micro-batch.
BATCHES = [
    [_row(1, "A", "﻿x y y", 0, 1, 0), _row(2, "B", "z", 0, 2), _row(3, "A", None, 0, 3)],
    [_row(4, "B", "x  q", 1, 10), _row(5, "A", "w\tq", 1, 11), _row(6, "C", "w", 1, 12)],
    [_row(7, "A", "v", 5, 20), _row(8, "A", "late w", 1, 30), _row(9, "B", "v v", 6, 31)],
    [_row(10, "A", "ok", 3, 40), _row(11, "B", "", 6, 41), _row(12, "A", "y", 6, 42)],
]


def _land(spark, folder, batch):
    spark.createDataFrame(batch, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _tokens(rows, colls=("A", "B")):
    for r in rows:
        if r[1] in colls and r[4] is not None:
            v = r[4][1:] if r[3] == 0 and r[4].startswith("﻿") else r[4]
            for t in re.findall(r"[^ \t\n\r\f]+", v):
                yield r, t


def _run_in_two_parts(spark, workdir, start, *outs):
    landing = os.path.join(workdir, "landing")
    ckpt = os.path.join(workdir, "ckpt")
    for batch in BATCHES[:2]:
        _land(spark, landing, batch)
    run_until_drained(start(line_stream(spark, landing, 1), *outs, ckpt))
    for batch in BATCHES[2:]:
        _land(spark, landing, batch)
    run_until_drained(start(line_stream(spark, landing, 1), *outs, ckpt))


def test_union_counts_survive_restart(spark, workdir):
    table = os.path.join(workdir, "t")
    _run_in_two_parts(spark, workdir, start_union_counts, table)
    rows = [r for b in BATCHES for r in b]
    assert {r.token: r.cnt for r in read_union_counts(spark, table).collect()} == dict(Counter(t for _, t in _tokens(rows)))


def test_compaction_between_runs_keeps_the_counts(spark, workdir):
    table = os.path.join(workdir, "t")
    landing = os.path.join(workdir, "landing")
    ckpt = os.path.join(workdir, "ckpt")
    assert compact_union_counts(spark, table).count() == 0
    for batch in BATCHES[:2]:
        _land(spark, landing, batch)
    run_until_drained(start_union_counts(line_stream(spark, landing, 1), table, ckpt))
    first = {r.token: r.cnt for r in compact_union_counts(spark, table).collect()}
    early = [r for b in BATCHES[:2] for r in b]
    assert first == dict(Counter(t for _, t in _tokens(early)))
    assert latest_compaction(spark, table).through_batch == 1
    # Nothing new: the same compaction comes back and no run is added.
    again = {r.token: r.cnt for r in compact_union_counts(spark, table).collect()}
    assert again == first and spark.read.parquet(f"{table}-compacted/_runs").count() == 1
    for batch in BATCHES[2:]:
        _land(spark, landing, batch)
    run_until_drained(start_union_counts(line_stream(spark, landing, 1), table, ckpt))
    rows = [r for b in BATCHES for r in b]
    want = dict(Counter(t for _, t in _tokens(rows)))
    # Before the second compaction the reader combines the stage with the newer batches.
    assert {r.token: r.cnt for r in read_union_counts(spark, table).collect()} == want
    assert {r.token: r.cnt for r in compact_union_counts(spark, table).collect()} == want
    assert latest_compaction(spark, table).through_batch == 3
    assert {r.token: r.cnt for r in read_union_counts(spark, table).collect()} == want


def test_difference_withdraws_for_good(spark, workdir):
    table = os.path.join(workdir, "t")
    _run_in_two_parts(spark, workdir, start_token_difference, table)
    rows = [r for b in BATCHES for r in b]
    a = {t for r, t in _tokens(rows, ("A",))}
    b = {t for r, t in _tokens(rows, ("B",))}
    assert {r.token for r in read_token_difference(spark, table).collect()} == a - b
    events = read_difference_events(spark, table).orderBy("batch_id").collect()
    history = {}
    for e in events:
        history.setdefault(e.token, []).append(e.present)
    # x entered with the first batch and was withdrawn when B had it; it never comes back.
    assert history["x"][0] is True and history["x"][-1] is False
    assert all(h.index(False) == len(h) - 1 or not any(h[h.index(False):]) for h in history.values() if False in h)


def test_first_seen_alerts_once(spark, workdir):
    table, alerts = os.path.join(workdir, "t"), os.path.join(workdir, "alerts")
    _run_in_two_parts(spark, workdir, start_first_seen, table, alerts)
    got = {r.token: (r.first_a, r.first_b, r.new_in_b) for r in read_first_seen(spark, table).collect()}
    rows = [r for b in BATCHES for r in b]
    first = {}
    for r, t in _tokens(rows):
        fa, fb = first.get(t, (None, None))
        if r[1] == "A":
            fa = r[6] if fa is None else min(fa, r[6])
        else:
            fb = r[6] if fb is None else min(fb, r[6])
        first[t] = (fa, fb)
    expected = {t: (fa, fb, fb is not None and (fa is None or fb < fa)) for t, (fa, fb) in first.items()}
    assert got == expected
    alerted = [r.token for r in read_alerts(spark, alerts).collect()]
    assert sorted(alerted) == sorted(t for t, v in expected.items() if v[2])


def _expected_first_seen(rows):
    first = {}
    for r, t in _tokens(rows):
        fa, fb = first.get(t, (None, None))
        if r[1] == "A":
            fa = r[6] if fa is None else min(fa, r[6])
        else:
            fb = r[6] if fb is None else min(fb, r[6])
        first[t] = (fa, fb)
    return {t: (fa, fb, fb is not None and (fa is None or fb < fa)) for t, (fa, fb) in first.items()}


def test_difference_and_first_seen_logs_compact_between_runs(spark, workdir):
    landing, diff, seen = (os.path.join(workdir, n) for n in ("landing", "diff", "seen"))
    alerts = os.path.join(workdir, "alerts")

    def run():
        run_until_drained(start_token_difference(line_stream(spark, landing, 1), diff, os.path.join(workdir, "c1")))
        run_until_drained(start_first_seen(line_stream(spark, landing, 1), seen, alerts, os.path.join(workdir, "c2")))

    for batch in BATCHES[:2]:
        _land(spark, landing, batch)
    run()
    early = [r for b in BATCHES[:2] for r in b]
    a = {t for r, t in _tokens(early, ("A",))}
    b = {t for r, t in _tokens(early, ("B",))}
    assert {r.token for r in compact_token_difference(spark, diff).where("present").collect()} == a - b
    snap = {r.token: (r.first_a, r.first_b, r.new_in_b) for r in compact_first_seen(spark, seen).collect()}
    assert snap == _expected_first_seen(early)
    for batch in BATCHES[2:]:
        _land(spark, landing, batch)
    run()
    rows = [r for b in BATCHES for r in b]
    a = {t for r, t in _tokens(rows, ("A",))}
    b = {t for r, t in _tokens(rows, ("B",))}
    want_seen = _expected_first_seen(rows)
    # Readers combine the snapshot with the later batches, before and after the next compaction.
    for _ in range(2):
        assert {r.token for r in read_token_difference(spark, diff).collect()} == a - b
        got = {r.token: (r.first_a, r.first_b, r.new_in_b) for r in read_first_seen(spark, seen).collect()}
        assert got == want_seen
        compact_token_difference(spark, diff)
        compact_first_seen(spark, seen)


def test_hourly_counts_drop_late_rows_and_emit_once(spark, workdir):
    counts, emitted, progress = (os.path.join(workdir, n) for n in ("c", "e", "p"))
    _run_in_two_parts(spark, workdir, start_hourly_counts, counts, emitted, progress)
    rows = sorted((r for b in BATCHES for r in b), key=lambda r: r[6])
    expected = Counter()
    for r in rows:
        earlier = [x[5] for x in rows if x[6] < r[6]]
        wm = max(earlier) if earlier else None
        start = r[5].replace(minute=0, second=0, microsecond=0)
        if wm is not None and start + dt.timedelta(hours=1) <= wm - dt.timedelta(hours=2):
            continue
        for _, t in _tokens([r], ("A", "B", "C")):
            expected[(start, r[1], t)] += 1
    got = {(r.window_start, r.collection, r.token): r.cnt for r in read_hourly_counts(spark, counts).collect()}
    assert got == dict(expected)
    assert ("late" not in {k[2] for k in got})
    emitted_rows = read_emitted_windows(spark, emitted).collect()
    keys = [(r.window_start, r.collection, r.token) for r in emitted_rows]
    assert len(keys) == len(set(keys))
    assert all(got[k] == r.cnt for k, r in zip(keys, emitted_rows))
