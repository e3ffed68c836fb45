"""Running scans split into buckets give the same values as a plain loop, for any bucket width."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clubops.functions.scan import running

rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(-3, 3)), min_size=1, max_size=60
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.sampled_from([1, 2, 3, 7, 1000]))
def test_running_matches_loop(spark, rows, width):
    data = [(key, seq * 2 + 1, value) for seq, (key, value) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, seq long, v int")
    got = {
        r.seq: (r.s, r.lo, r.hi, r.prev, r.lo_before)
        for r in running(
            df,
            "k",
            "seq",
            sums={"s": "v"},
            mins={"lo": "v", "lo_before": "v"},
            maxs={"hi": "v"},
            previous={"prev": "v"},
            bucket_width=width,
            before=("lo_before",),
        ).collect()
    }
    expected = {}
    state: dict = {}
    for key, seq, value in data:
        s, lo, hi, last = state.get(key, (0, None, None, None))
        lo_before = lo
        s, lo, hi = s + value, value if lo is None else min(lo, value), value if hi is None else max(hi, value)
        expected[seq] = (s, lo, hi, last, lo_before)
        state[key] = (s, lo, hi, value)
    assert got == expected
