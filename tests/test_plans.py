"""Physical plans of the core operations: one shuffle, nothing broadcast, no Python in the hot path."""

import pytest

from tallyset.plans.inputs import side_tokens
from tallyset.plans.quality_jobs import casefolded_union_counts
from tallyset.operators.setops import counts_tagged, difference_tagged, intersection_tagged, union_counts_tagged


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("op", [union_counts_tagged, intersection_tagged, difference_tagged, counts_tagged])
def test_one_exchange_no_broadcast_no_udf(spark, sf001, op):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(op(side_tokens(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning(token") == 1
    assert "Broadcast" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert any(f"partial_{f}" in plan for f in ("count", "max", "min"))


def test_scan_prunes_columns_and_pushes_the_collection_filter(spark, sf001):
    plan = _plan(union_counts_tagged(side_tokens(spark, sf001)))
    assert "PushedFilters: [In(collection, [A,B])]" in plan
    assert "ReadSchema: struct<collection:string,byte_offset:bigint,value:string>" in plan


def test_case_folding_scans_the_lines_once(spark, sf001):
    assert _plan(casefolded_union_counts(spark, sf001)).count("FileScan parquet") == 1
