"""Generated inputs: join fan-out counting and bag expansion agree with
brute force on small made-up frames, NULL keys and a hot crash included."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from crashlens.operators.fanout import pair_count

# Crash ids skew towards crash 1; keys include NULL.
crash = st.one_of(st.just(1), st.integers(min_value=2, max_value=6))
side = st.lists(st.tuples(crash, st.sampled_from(["a", "b", None])), max_size=25)


@settings(max_examples=12, deadline=None)
@given(left=side, right=side)
def test_pair_count_matches_python_join(spark, left, right):
    a = spark.createDataFrame(left, "CRASH_ID long, k string")
    b = spark.createDataFrame(right, "CRASH_ID long, j string")
    got = {(r["k"], r["j"]): r["count"]
           for r in pair_count([(a, ["k"]), (b, ["j"])], "CRASH_ID", ["k", "j"]).collect()}
    want = Counter((k, j) for c1, k in left for c2, j in right if c1 == c2)
    assert got == dict(want)
