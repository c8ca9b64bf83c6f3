"""Which lines come too late for their hourly window."""

import datetime as dt
import re

from tallyset.streaming import hourly
from tallyset.streaming.common import LINE_SCHEMA, line_stream, run_until_drained, write_batch
from tallyset.streaming.hourly import window_counts, window_cutoffs

T0 = dt.datetime(2026, 3, 1, 10)


def test_lines_are_not_moved_to_find_the_late_ones(spark):
    # Made up for this test: the hours at which a line was written, in the order of arrival.
    written = [0, 0.5, 2.9, 0.9, 3, 0.2, 1.1, 4.5, 1.9, 2]
    rows = [(i, "A", "a.txt", 1, f"w{i}", T0 + dt.timedelta(hours=h), T0 + dt.timedelta(minutes=i)) for i, h in enumerate(written)]
    batch = spark.createDataFrame(rows, LINE_SCHEMA)
    cutoffs = window_cutoffs(batch)
    after = {(r.window_start - T0).seconds // 3600: r.cutoff and (r.cutoff - T0).seconds // 60 for r in cutoffs.collect()}
    assert after == {0: 4, 1: 7, 2: None, 3: None, 4: None}
    counts = window_counts(batch, cutoffs.localCheckpoint(), None)
    assert {r.token for r in counts.collect()} == {"w0", "w1", "w2", "w3", "w4", "w6", "w7", "w9"}
    # The one exchange is that of the counts.
    assert counts._jdf.queryExecution().sparkPlan().toString().count("Join") == 1
    assert counts._jdf.queryExecution().executedPlan().initialPlan().toString().count("Exchange hashpartitioning") == 1


def test_counts_of_finished_windows_are_not_read_or_summed_again(spark, tmp_path, monkeypatch):
    at = lambda hour, minute=0: T0 + dt.timedelta(hours=hour, minutes=minute)
    # Made up for this test: (written, text) of the lines of each micro-batch; hours 3, 4 and 12 come in two of them.
    # Lines without text, collection or time, and one that is delivered twice, are among them.
    batches = [
        [(at(0), "x y x"), (at(1), "x"), (at(3), "y"), (at(4), "x")],
        [(at(3, 5), "y z"), (at(4), "x"), (at(4), "x"), (at(9), None), (at(12), "x")],
        [(at(12, 30), "x"), (at(20), "z"), (at(2), "late"), (None, "x")],
    ]
    counts, emitted, progress, landing = (f"{tmp_path}/{name}" for name in ("counts", "emitted", "progress", "landing"))
    first_read = []

    def write(df, table, batch_id):
        scans = re.findall(r"PartitionFilters: \[.*?\(batch_id#\d+ >= (\d+)\)", df._jdf.queryExecution().executedPlan().toString())
        first_read.append({int(n) for n in scans})
        write_batch(df, table, batch_id)

    monkeypatch.setattr(hourly, "write_batch", write)
    for n, lines in enumerate(batches):
        rows = [(i, None if i == 3 else "A", "a.txt", 1, text, written, at(0, 10 * n + i)) for i, (written, text) in enumerate(lines)]
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_until_drained(hourly.start_hourly_counts(line_stream(spark, landing), counts, emitted, progress, f"{tmp_path}/checkpoint"))
    want = {(0, "A", "x"): 2, (0, "A", "y"): 1, (1, "A", "x"): 1, (3, "A", "y"): 2, (3, "A", "z"): 1, (4, None, "x"): 1, (4, "A", "x"): 2, (12, "A", "x"): 2, (20, "A", "z"): 1}
    # Each row once, so lists are compared.
    rows = lambda df: sorted([(r.window_start, r.collection or "", r.token, r.cnt) for r in df.collect()])
    expected = lambda before: sorted((at(hour), collection or "", token, n) for (hour, collection, token), n in want.items() if hour < before)
    assert rows(hourly.read_hourly_counts(spark, counts)) == expected(24)
    assert rows(hourly.read_emitted_windows(spark, emitted)) == expected(18)
    # The last batch closes hours that began after the first one had ended.
    assert first_read == [{0}, {0}, {1}]
    # Hours 0 and 1 are complete as the first batch stored them.
    assert spark.read.parquet(f"{counts}/batch_id=0").where("rows_in = 'one_batch'").count() == 3
