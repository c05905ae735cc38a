"""Peer deciles, grades, hybrid score and the filing eligibility chain against DuckDB SQL."""

import pytest
from ledgerlens.plans import peers as pe
from tests.conftest import assert_same_rows

CASES = [
    ("peer_deciles", pe.peer_deciles, pe.PEER_DECILES_SQL),
    ("grade_by_thresholds", pe.grade_by_thresholds, pe.GRADE_BY_THRESHOLDS_SQL),
    ("hybrid_score", pe.hybrid_score, pe.HYBRID_SCORE_SQL),
    ("critical_companies", pe.critical_companies, pe.CRITICAL_COMPANIES_SQL),
    ("sector_peer_grading", pe.sector_peer_grading, pe.SECTOR_PEER_GRADING_SQL),
    ("filing_totals_from_labels", pe.filing_totals_from_labels, pe.FILING_TOTALS_FROM_LABELS_SQL),
    ("filing_eligibility", pe.filing_eligibility, pe.FILING_ELIGIBILITY_SQL),
    ("coarse_ratios", pe.coarse_ratios, pe.COARSE_RATIOS_SQL),
    ("grade_by_position", pe.grade_by_position, pe.GRADE_BY_POSITION_SQL),
    ("company_eligibility_grading", pe.company_eligibility_grading, pe.COMPANY_ELIGIBILITY_GRADING_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    assert_same_rows(fn(spark, sf001), sql, sf001)


def test_approx_deciles_within_rank_error(spark, sf001):
    """Approximate deciles are observed values, ordered, and within 1% of n ranks of the exact rank."""
    from collections import defaultdict

    from ledgerlens.plans.ledger import Ledger

    vals = defaultdict(list)
    for r in pe.peer_values(Ledger.of(spark, sf001)).collect():
        vals[(r.year, r.section, r.band, r.metric)].append(r.value)
    approx = pe.peer_deciles_approx(spark, sf001).collect()
    exact = pe.peer_deciles(spark, sf001).collect()
    assert len(approx) == len(exact) > 0
    for r in exact:
        xs = sorted(vals[(r.year, r.section, r.band, r.metric)])
        n = len(xs)
        assert r.n == n
        assert list(r.deciles) == [xs[(k * n + 9) // 10 - 1] for k in range(1, 10)]
    for r in approx:
        xs = sorted(vals[(r.year, r.section, r.band, r.metric)])
        n = len(xs)
        assert r.n == n
        assert list(r.deciles) == sorted(r.deciles)
        for k, d in enumerate(r.deciles, start=1):
            assert d in xs
            target = (k * n + 9) // 10
            lo = xs.index(d) + 1
            hi = n - xs[::-1].index(d)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_exact_deciles_brute_force(spark):
    """Exact deciles equal the value at position ceil(k n / 10) for odd group sizes and ties."""
    from ledgerlens.operators.peers import exact_deciles

    rows = []
    for g, n in (("a", 30), ("b", 31), ("c", 57), (None, 44)):
        for i in range(n):
            rows.append((g, float((i * 7) % 13) if g != "c" else float(i // 3)))
    df = spark.createDataFrame(rows, "g string, value double")
    got = {r.g: list(r.deciles) for r in exact_deciles(df, ["g"], 30).collect()}
    for g in ("a", "b", "c", None):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        want = [vals[(k * n + 9) // 10 - 1] for k in range(1, 10)]
        assert got[g] == want, g
    small = spark.createDataFrame([("z", 1.0)] * 29, "g string, value double")
    assert exact_deciles(small, ["g"], 30).count() == 0
