"""Files, lines and occurrences of tokens over lines made up for this test."""

import datetime as dt

from tallyset.plans.token_views import token_document_frequency
from tallyset.streaming.common import LINE_SCHEMA


def test_lines_are_counted_within_their_rows(spark, tmp_path, capsys):
    at = dt.datetime(2026, 3, 1)
    texts = [("A", "one", "b a b"), ("A", "one", "b"), ("A", "two", "a b\tb b"), ("B", "one", "b"), ("B", "one", None), ("B", "two", " ")]
    rows = [(i, side, file, i, text, at, at) for i, (side, file, text) in enumerate(texts)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{tmp_path}/text_lines.parquet")
    found = token_document_frequency(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {("A", "a", 2, 2, 2), ("A", "b", 2, 3, 6), ("B", "b", 1, 1, 1)}
    found.explain()
    # A key for each line would make the aggregates as large as the text.
    assert "line_id" not in capsys.readouterr().out
