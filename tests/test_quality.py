"""Re-delivery marking against a plain loop: a hot key, NULL keys and single deliveries."""

from tallyset.operators.quality import first_delivery, mark_redeliveries


def _rows():
    rows = []
    # One line delivered 300 times, out of arrival order.
    for i in range(300):
        rows.append((1000 + i, "f/hot.txt", 0, (i * 37) % 300))
    rows += [(1, "f/a.txt", 0, 5), (2, "f/a.txt", 8, 5), (3, None, 8, 2), (4, None, 8, 1), (5, "f/b.txt", None, 3)]
    return rows


def _first_ids(rows):
    best = {}
    for line_id, path, off, t in rows:
        k = (path, off)
        if k not in best or (t, line_id) < best[k]:
            best[k] = (t, line_id)
    return {v[1] for v in best.values()}


def test_mark_redeliveries_matches_a_loop(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "line_id long, file_path string, byte_offset long, ingested_at long")
    got = {r.line_id: r.redelivered for r in mark_redeliveries(df).collect()}
    firsts = _first_ids(rows)
    assert got == {r[0]: r[0] not in firsts for r in rows}
    kept = {r.line_id for r in first_delivery(df).collect()}
    assert kept == firsts
