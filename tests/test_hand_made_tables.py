"""Jobs on small tables written by hand, with the results written by hand as well."""

import datetime as dt
import os
from tallyset.plans.tuple_jobs import tuple_upsert


def test_upsert_replaces_all_rows_of_an_id(spark, workdir):
    rows = [
        ("A", 1, "old", 1.0), ("A", 1, "older", 2.0), ("B", 1, None, None), ("A", 2, "kept", -0.0), ("A", 2, "kept", 0.0), ("A", None, "kept", 1.0),
        ("B", None, "new", 1.0), ("B", 3, "new", float("inf")), ("B", 3, "new", float("inf")), ("C", 4, "other", 1.0), ("A", 3, "new", 5.0),
    ]
    spark.createDataFrame(rows, "relation string, k1 long, k2 string, k3 double").write.parquet(f"{workdir}/tuples.parquet")
    out = os.path.join(workdir, "updated")
    found = {tuple(r) for r in tuple_upsert(spark, workdir, out).collect()}
    assert found == {(1, None, None, 1), (2, "kept", 0.0, 2), (None, "kept", 1.0, 1), (None, "new", 1.0, 1), (3, "new", float("inf"), 2)}
    assert spark.read.parquet(out).count() == 7
