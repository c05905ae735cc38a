"""Descriptive statistics against DuckDB SQL, and their laws."""

import pytest

from ledgerlens.plans import statistics as st
from tests.conftest import assert_same_rows

CASES = [
    ("describe_metrics", st.describe_metrics, st.DESCRIBE_METRICS_SQL),
    ("band_counts", st.band_counts, st.BAND_COUNTS_SQL),
    ("histogram", st.histogram, st.HISTOGRAM_SQL),
    ("winsorize", st.winsorize, st.WINSORIZE_SQL),
    ("correlation_matrix", st.correlation_matrix, st.CORRELATION_MATRIX_SQL),
    ("group_profiles", st.group_profiles, st.GROUP_PROFILES_SQL),
    ("standardize", st.standardize, st.STANDARDIZE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    assert_same_rows(fn(spark, sf001), sql, sf001, rel=1e-7)


def test_standardize_laws(spark, sf001):
    rows = st.standardize(spark, sf001).collect()
    assert rows
    for c in ("z_current", "z_roe", "z_log_assets"):
        xs = [r[c] for r in rows]
        m = sum(xs) / len(xs)
        v = sum((x - m) ** 2 for x in xs) / len(xs)
        assert abs(m) < 1e-9
        assert abs(v - 1) < 1e-9 or v == 0


def test_exact_quantiles_brute_force(spark):
    from ledgerlens.operators.stats import exact_quantiles

    rows = [("a", float(x)) for x in (5, 1, 3, 3, 9, 7)] + [("b", 2.0)] + [(None, float(x)) for x in range(11)]
    df = spark.createDataFrame(rows, "g string, value double")
    got = {(r.g, r.p): r.q for r in exact_quantiles(df, ["g"], [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for g in ("a", "b", None):
        xs = sorted(v for gg, v in rows if gg == g)
        for p in (0.0, 0.25, 0.5, 0.9, 1.0):
            h = p * (len(xs) - 1)
            lo = int(h // 1)
            hi = min(lo + 1, len(xs) - 1)
            want = xs[lo] + (xs[hi] - xs[lo]) * (h - lo)
            assert abs(got[(g, p)] - want) < 1e-12, (g, p)
