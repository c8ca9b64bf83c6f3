"""Nested set expressions, member retention and published results on small rows."""

import pytest

from tallyset.operators.expressions import evaluate
from tallyset.plans.retention import yearly_retention
from tallyset.plans.set_jobs import PUBLISHED, publish_set_results

ROWS = [("a", "A"), ("a", "A"), ("ab", "A"), ("ab", "B"), ("abc", "A"), ("abc", "B"), ("abc", "C"), ("c", "C"), (None, "A")]


@pytest.mark.parametrize(
    "expression,expected",
    [
        ("A", {"a", "ab", "abc", None}),
        (("difference", "A", ("union", "B", "C")), {"a", None}),
        (("difference", ("difference", "A", "B"), "C"), {"a", None}),
        (("difference", ("union", "A", "B"), ("intersection", "B", "C")), {"a", "ab", None}),
        (("intersection", "A", "none"), set()),
        (("union", "none", "C"), {"abc", "c"}),
    ],
)
def test_expression(spark, expression, expected):
    tagged = spark.createDataFrame(ROWS, "token string, side string")
    found = [r.token for r in evaluate(tagged, expression).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("expression", [("union", "A"), ("minus", "A", "B")])
def test_malformed_expression(spark, expression):
    with pytest.raises(ValueError):
        evaluate(spark.createDataFrame(ROWS, "token string, side string"), expression)


def test_retention_with_a_gap_year(spark):
    rows = [(1, 2020), (1, 2020), (1, 2021), (2, 2020), (2, 2023), (3, 2021), (None, 2020), (4, None)]
    got = yearly_retention(spark.createDataFrame(rows, "who int, y int"), "who", "y").orderBy("year").collect()
    assert [tuple(r) for r in got] == [(2020, 2, 2, 0, 0, 0), (2021, 2, 1, 1, 0, 1), (2023, 1, 0, 0, 1, 0)]


def test_publishing_refuses_overlapping_locations(spark, sf001, tmp_path):
    kept = tmp_path / "union" / "kept"
    kept.parent.mkdir()
    kept.write_text("still here")
    outputs = {name: str(tmp_path / name) for name in PUBLISHED} | {"markers": str(tmp_path / "union" / "markers")}
    with pytest.raises(ValueError):
        publish_set_results(spark, sf001, outputs)
    assert kept.read_text() == "still here"
