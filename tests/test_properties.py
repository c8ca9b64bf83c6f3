"""Laws of the set operations on seeded random bags, checked against Python's Counter and set."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyset.operators.aggregates import exclusion_marker
from tallyset.operators.setops import (
    difference,
    except_all,
    intersect_all,
    intersection,
    symmetric_difference,
    union_counts,
)
from tallyset.operators.tokenize import tag_sources

WORDS = st.lists(st.sampled_from(["a", "b", "c", "d", "e", "ä", "Ω", "0", "-1", ""]), max_size=40)


def _frame(spark, words, parts):
    df = spark.createDataFrame([(w,) for w in words], "token STRING")
    return df.repartition(parts) if parts else df


def _pairs(df, value=None):
    rows = df.collect()
    return {r[0]: (r[1] if value is None else r[value]) for r in rows} if df.columns[1:] else {r[0] for r in rows}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=WORDS, b=WORDS, pa=st.integers(0, 5), pb=st.integers(0, 5))
def test_operations_match_counters(spark, a, b, pa, pb):
    ca, cb = Counter(a), Counter(b)
    A, B = _frame(spark, a, pa), _frame(spark, b, pb)
    union = _pairs(union_counts(A, B))
    assert union == dict(ca + cb)
    assert sum(union.values()) == len(a) + len(b)
    assert _pairs(union_counts(B, A)) == union
    inter = _pairs(intersection(A, B))
    assert inter == set(ca) & set(cb) == _pairs(intersection(B, A))
    ab, ba = _pairs(difference(A, B)), _pairs(difference(B, A))
    assert ab == set(ca) - set(cb) and ba == set(cb) - set(ca)
    assert ab | ba | inter == set(union) and not (ab & ba) and not (ab & inter)
    assert _pairs(intersect_all(A, B)) == dict(ca & cb)
    assert _pairs(except_all(A, B)) == dict(ca - cb)
    sym = _pairs(symmetric_difference(A, B))
    assert sym == {**{t: "A" for t in ab}, **{t: "B" for t in ba}}
    markers = _pairs(exclusion_marker(tag_sources(A, B), ["token"]))
    assert {t for t, m in markers.items() if m == 0} == ab
