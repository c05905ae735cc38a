"""Company panel and audit reports against DuckDB SQL at sf0.01."""

import pytest

from ledgerlens.plans import audit as au
from tests.conftest import assert_same_rows

CASES = [
    ("company_panel", au.company_panel, au.COMPANY_PANEL_SQL),
    ("population_overview", au.population_overview, au.POPULATION_OVERVIEW_SQL),
    ("company_history", au.company_history, au.COMPANY_HISTORY_SQL),
    ("sector_averages", au.sector_averages, au.SECTOR_AVERAGES_SQL),
    ("sector_leaders", au.sector_leaders, au.SECTOR_LEADERS_SQL),
    ("sector_benchmark", au.sector_benchmark, au.SECTOR_BENCHMARK_SQL),
    ("sector_trends", au.sector_trends, au.SECTOR_TRENDS_SQL),
    ("risk_by_group", au.risk_by_group, au.RISK_BY_GROUP_SQL),
    ("risk_composition", au.risk_composition, au.RISK_COMPOSITION_SQL),
    ("sector_risk_rollup", au.sector_risk_rollup, au.SECTOR_RISK_ROLLUP_SQL),
    ("portfolio_kpis", au.portfolio_kpis, au.PORTFOLIO_KPIS_SQL),
    ("balance_composition", au.balance_composition, au.BALANCE_COMPOSITION_SQL),
    ("audit_priority", au.audit_priority, au.AUDIT_PRIORITY_SQL),
    ("audit_watchlist", au.audit_watchlist, au.AUDIT_WATCHLIST_SQL),
    ("ratio_suspects", au.ratio_suspects, au.RATIO_SUSPECTS_SQL),
    ("peer_deviation", au.peer_deviation, au.PEER_DEVIATION_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    assert_same_rows(fn(spark, sf001), sql, sf001)
