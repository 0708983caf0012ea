"""Distributed algorithms against brute force on random small tables."""

import itertools

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickwise.operators import metrics as m
from clickwise.operators import profiling

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
                  min_size=1, max_size=60)


@SETTINGS
@given(a=values, b=values, buckets=st.sampled_from([1, 2, 3, 16]))
def test_exact_quantiles_match_numpy(spark, a, b, buckets):
    rows = [("a", v) for v in a] + [("b", v) for v in b]
    df = spark.createDataFrame(rows, "column_name string, value double")
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)
    got = {(r.column_name, r.p): r.q for r in profiling.exact_quantiles(df, probs, buckets=buckets).collect()}
    for name, vals in (("a", a), ("b", b)):
        present = [v for v in vals if v is not None]
        for p in probs:
            if not present:
                assert (name, p) not in got
            else:
                want = float(np.quantile(present, p))
                assert abs(got[(name, p)] - want) <= 1e-9 * max(1.0, abs(want))


scored = st.lists(st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0]), st.integers(0, 1)),
                  min_size=1, max_size=40)


@SETTINGS
@given(rows=scored, buckets=st.sampled_from([1, 2, 7]))
def test_exact_auc_matches_pairs(spark, rows, buckets):
    df = spark.createDataFrame([("g", s, y) for s, y in rows], "g string, score double, label int")
    got = m.auc_from_counts(m.score_counts(df, ["g"], "score", "label"), ["g"], buckets).first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    assert (got.positives, got.negatives) == (len(pos), len(neg))
    if not pos or not neg:
        assert got.auc is None
    else:
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert abs(got.auc - wins / (len(pos) * len(neg))) < 1e-12


@SETTINGS
@given(vals=values)
def test_histogram_sums_to_non_null_count(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = profiling.histogram(df, ["x"]).collect()
    present = [v for v in vals if v is not None]
    assert sum(r.rows for r in rows) == len(present)
    assert len(rows) == (10 if present else 0)
