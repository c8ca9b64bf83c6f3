"""The parallel running maximum against a plain loop, with ties, NULLs and empty partitions."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyset.operators.running import max_before


def _loop(rows):
    out = {}
    for o in sorted({o for o, _ in rows}):
        earlier = [v for p, v in rows if p < o and v is not None]
        out[o] = max(earlier) if earlier else None
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(-50, 50))), max_size=60),
    st.integers(1, 9),
)
def test_max_before_matches_a_loop(spark, rows, parts):
    df = spark.createDataFrame(rows, "o int, v int")
    got = {r.o: r.m for r in max_before(df, "o", "v", "m", parts=parts).collect()}
    assert got == _loop(rows)
