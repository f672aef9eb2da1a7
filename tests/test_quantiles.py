"""The exact lower median against sorting, with a coarse sketch to exercise the bracket."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jobcast.operators.quantiles import lower_median


def brute_lower_median(values):
    present = sorted(v for v in values if v is not None)
    return present[math.ceil(len(present) / 2) - 1] if present else None


groups = st.dictionaries(
    st.sampled_from(["a", "b", "c", None]),
    st.lists(st.one_of(st.none(), st.integers(0, 40), st.floats(0, 1e6, allow_nan=False)), min_size=1, max_size=400),
    min_size=1,
    max_size=4,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups)
def test_lower_median_is_exact(spark, data):
    rows = [(g, None if v is None else float(v)) for g, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["_group"]: r.m for r in lower_median(df, "g", "v", "m", accuracy=50).collect()}
    for g, vs in data.items():
        want = brute_lower_median(vs)
        if want is None:
            assert g not in got
        else:
            assert got[g] == want, (g, sorted(v for v in vs if v is not None))


def test_lower_median_exact_when_sketch_is_approximate(spark):
    import random

    rng = random.Random(11)
    values = [float(rng.choice([rng.randint(0, 50), rng.randint(0, 10**6)])) for _ in range(5000)]
    values += [None] * 30
    df = spark.createDataFrame([("x", v) for v in values], "g string, v double")
    got = lower_median(df, "g", "v", "m", accuracy=100).first().m
    assert got == brute_lower_median(values)
