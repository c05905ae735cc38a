"""Audit and sector reports over the company panel, plus risk-table summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import audit
from ledgerlens.plans import sql_common as S
from ledgerlens.plans.ledger import Ledger
from ledgerlens.sources.tables import load_tables

_PANEL = S.with_ctes(*S.AUDIT)


def panel_of(led: Ledger) -> DataFrame:
    return audit.company_panel(led.profile, led.t.companies, led.t.risk_scores)


def company_panel(spark: SparkSession, path: str) -> DataFrame:
    """One row per company-year with registry data, statement totals, key ratios and risk score."""
    return panel_of(Ledger.of(spark, path))


COMPANY_PANEL_SQL = _PANEL + "SELECT * FROM panel"


def population_overview(spark: SparkSession, path: str) -> DataFrame:
    """Companies, filings, periods, sectors and states: overall and per year."""
    return audit.population_overview(load_tables(spark, path).companies)


POPULATION_OVERVIEW_SQL = """
WITH d AS (SELECT DISTINCT *, CAST(period // 100 AS INTEGER) AS year FROM companies)
SELECT CASE WHEN grouping(year) = 1 THEN 'all' ELSE 'year' END AS grouping, year,
       count(DISTINCT company_id) AS companies, count(DISTINCT filing_id) AS filings, count(DISTINCT period) AS periods,
       count(DISTINCT section) AS sections, count(DISTINCT state) AS states, max(period) AS newest_period
FROM d GROUP BY GROUPING SETS ((), (year))
"""


def company_history(spark: SparkSession, path: str, ids: list[str] | None = None) -> DataFrame:
    """Per company: latest registry data and yearly series of assets, net income and score."""
    return audit.company_history(panel_of(Ledger.of(spark, path)), ids)


COMPANY_HISTORY_SQL = _PANEL + """
SELECT company_id, arg_max(name, year) AS name, arg_max(state, year) AS state, arg_max(section, year) AS section,
       min(year) AS first_year, max(year) AS last_year, list(year ORDER BY year) AS years,
       list(assets ORDER BY year) AS assets, list(net_income ORDER BY year) AS net_income,
       list(score ORDER BY year) AS scores
FROM panel GROUP BY company_id
"""


def sector_averages(spark: SparkSession, path: str, year: int | None = None, k: int = 50) -> DataFrame:
    """For one year, company count and seven means per sector, for the largest sectors."""
    return audit.sector_averages(panel_of(Ledger.of(spark, path)), year, k)


SECTOR_AVERAGES_SQL = _PANEL + """
, g AS (SELECT section, count(*) AS companies, avg(assets) AS mean_assets, avg(net_revenue) AS mean_revenue,
               avg(net_income) AS mean_net_income, avg("current") AS mean_current, avg(debt_ratio) AS mean_debt_ratio,
               avg(roe) AS mean_roe, avg(score) AS mean_score
        FROM panel WHERE year = (SELECT y FROM newest) AND section IS NOT NULL GROUP BY section)
SELECT CAST(row_number() OVER (ORDER BY companies DESC, section) AS INTEGER) AS rank, * FROM g
ORDER BY companies DESC, section LIMIT 50
"""


def sector_leaders(spark: SparkSession, path: str, year: int | None = None, k: int = 200) -> DataFrame:
    """Each sector's largest companies by assets in one year, with risk."""
    return audit.sector_leaders(panel_of(Ledger.of(spark, path)), year, k)


SECTOR_LEADERS_SQL = _PANEL + """
SELECT section, CAST(rank AS INTEGER) AS rank, company_id, name, assets, score, risk_class FROM (
  SELECT *, row_number() OVER (PARTITION BY section ORDER BY assets DESC, company_id) AS rank
  FROM panel WHERE year = (SELECT y FROM newest) AND section IS NOT NULL) x
WHERE rank <= 200
"""


def sector_benchmark(spark: SparkSession, path: str, min_n: int = 3) -> DataFrame:
    """Per section, division and year: eight means and large and high-risk counts."""
    return audit.sector_benchmark(panel_of(Ledger.of(spark, path)), min_n)


SECTOR_BENCHMARK_SQL = _PANEL + """
SELECT section, division, year, count(*) AS companies, avg(assets) AS mean_assets, avg(net_revenue) AS mean_revenue,
       avg(net_income) AS mean_net_income, avg("current") AS mean_current, avg(debt_ratio) AS mean_debt_ratio,
       avg(net_margin) AS mean_net_margin, avg(roe) AS mean_roe, avg(score) AS mean_score,
       count(*) FILTER (WHERE is_large) AS large_companies,
       count(*) FILTER (WHERE risk_class IN ('high', 'critical')) AS high_risk_companies
FROM panel GROUP BY section, division, year HAVING count(*) >= 3
"""


def sector_trends(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """Yearly count, revenue and risk of the sections largest in the newest year."""
    return audit.sector_trends(panel_of(Ledger.of(spark, path)), k)


SECTOR_TRENDS_SQL = _PANEL + """
, top AS (SELECT section FROM panel WHERE year = (SELECT y FROM newest) AND section IS NOT NULL
          GROUP BY section ORDER BY count(*) DESC, section LIMIT 5)
SELECT section, year, count(*) AS companies, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_revenue,
       avg(score) AS mean_score
FROM panel WHERE section IN (SELECT section FROM top) GROUP BY section, year
"""


def risk_by_group(spark: SparkSession, path: str, by: str = "state", min_n: int = 10) -> DataFrame:
    """Risk by state or sector: mean score, companies, evidence and high-risk share, ranked."""
    return audit.risk_by_group(panel_of(Ledger.of(spark, path)), by, min_n)


RISK_BY_GROUP_SQL = _PANEL + """
, g AS (SELECT state AS group_value, count(DISTINCT company_id) AS companies, avg(score) AS mean_score,
               sum(evidence_count) AS evidence_total,
               avg(CASE WHEN risk_class IN ('high', 'critical') THEN 1.0 ELSE 0.0 END) AS high_risk_share
        FROM panel GROUP BY state HAVING count(DISTINCT company_id) >= 10)
SELECT *, CAST(row_number() OVER (ORDER BY mean_score DESC, group_value NULLS FIRST) AS INTEGER) AS rank FROM g
"""


def risk_composition(spark: SparkSession, path: str) -> DataFrame:
    """Shares of each risk class, mean score components and share with evidence."""
    return audit.risk_composition(load_tables(spark, path).risk_scores)


RISK_COMPOSITION_SQL = """
WITH d AS (SELECT DISTINCT * FROM risk_scores),
g AS (SELECT CASE WHEN grouping(risk_class) = 1 THEN 'total' ELSE 'class' END AS grouping, risk_class,
             count(*) AS rows, avg(score) AS mean_score, avg(equation_score) AS mean_equation,
             avg(evidence_score) AS mean_evidence, avg(financial_score) AS mean_financial,
             avg(CASE WHEN evidence_count > 0 THEN 1.0 ELSE 0.0 END) AS with_evidence_share
      FROM d GROUP BY GROUPING SETS ((), (risk_class)))
SELECT grouping, risk_class, rows, rows * 1.0 / (SELECT count(*) FROM d) AS share, mean_score, mean_equation,
       mean_evidence, mean_financial, with_evidence_share
FROM g
"""


def sector_risk_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Companies and assets at total, sector and sector-by-risk-class level."""
    return audit.sector_risk_rollup(panel_of(Ledger.of(spark, path)))


SECTOR_RISK_ROLLUP_SQL = _PANEL + """
SELECT CAST(CASE WHEN grouping(section) = 1 THEN 0 WHEN grouping(risk_class) = 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       section, risk_class, count(DISTINCT company_id) AS companies, CAST(sum(assets) AS DECIMAL(38,2)) AS assets
FROM panel WHERE year = (SELECT y FROM newest) GROUP BY ROLLUP (section, risk_class)
"""


def portfolio_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Population headline figures for the newest year."""
    return audit.portfolio_kpis(panel_of(Ledger.of(spark, path)))


PORTFOLIO_KPIS_SQL = _PANEL + """
SELECT year, count(*) AS companies, CAST(sum(assets) AS DECIMAL(38,2)) AS total_assets,
       CAST(sum(net_revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(net_income) AS DECIMAL(38,2)) AS total_net_income,
       avg("current") AS mean_current, avg(debt_ratio) AS mean_debt_ratio, avg(roe) AS mean_roe, avg(score) AS mean_score,
       count(*) FILTER (WHERE is_large) AS large, count(*) FILTER (WHERE risk_class IN ('high', 'critical')) AS high_risk,
       count(*) FILTER (WHERE net_income > 0) AS profitable, count(*) FILTER (WHERE net_income < 0) AS loss_making
FROM panel WHERE year = (SELECT y FROM newest) GROUP BY year
"""


def balance_composition(spark: SparkSession, path: str) -> DataFrame:
    """How the newest year's assets and funding split into their parts."""
    return audit.balance_composition(Ledger.of(spark, path).wide)


BALANCE_COMPOSITION_SQL = S.with_ctes(*S.CORE, S.BS, S.WIDE) + """
, s AS (SELECT sum(current_assets) AS ca, sum(non_current_assets) AS nca, sum(current_liabilities) AS cl,
               sum(non_current_liabilities) AS ncl, sum(equity) AS e
        FROM wide WHERE year = (SELECT max(year) FROM wide)),
r AS (SELECT 'assets' AS side, 'current_assets' AS component, ca AS amount FROM s
      UNION ALL SELECT 'assets', 'non_current_assets', nca FROM s
      UNION ALL SELECT 'funding', 'current_liabilities', cl FROM s
      UNION ALL SELECT 'funding', 'non_current_liabilities', ncl FROM s
      UNION ALL SELECT 'funding', 'equity', e FROM s)
SELECT side, component, CAST(amount AS DECIMAL(38,2)) AS amount,
       CASE WHEN sum(amount) OVER (PARTITION BY side) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY side) AS DOUBLE) END AS share
FROM r
"""

_PRIORITY = """CAST(CASE WHEN score >= 7 AND assets >= 100000000 THEN 1 WHEN score >= 7 OR assets >= 100000000 THEN 2
                 WHEN score >= 5 THEN 3 WHEN score >= 3 THEN 4 ELSE 5 END AS INTEGER)"""


def audit_priority(spark: SparkSession, path: str, k: int = 500, min_score: float = 3,
                   state: str | None = None) -> DataFrame:
    """Newest-year companies ranked for audit by risk score and size."""
    return audit.audit_priority(panel_of(Ledger.of(spark, path)), k, min_score, state)


AUDIT_PRIORITY_SQL = _PANEL + f"""
, p AS (SELECT *, {_PRIORITY} AS priority FROM panel WHERE year = (SELECT y FROM newest) AND score >= 3)
SELECT CAST(row_number() OVER (ORDER BY priority, score DESC, assets DESC, company_id) AS INTEGER) AS rank,
       company_id, name, state, section, assets, score, evidence_count, risk_class, priority
FROM p ORDER BY priority, score DESC, assets DESC, company_id LIMIT 500
"""


def audit_watchlist(spark: SparkSession, path: str, k: int = 50) -> DataFrame:
    """Newest-year companies showing any warning sign, in audit priority order."""
    return audit.audit_watchlist(panel_of(Ledger.of(spark, path)), k)


AUDIT_WATCHLIST_SQL = _PANEL + f"""
, p AS (SELECT *, {_PRIORITY} AS priority,
               CAST((score >= 3)::INT + (evidence_count >= 2)::INT + ("current" < 0.5)::INT
                    + (net_income < 0 AND assets > 50000000)::INT AS INTEGER) AS signals
        FROM panel WHERE year = (SELECT y FROM newest)
          AND (score >= 3 OR evidence_count >= 2 OR "current" < 0.5 OR (net_income < 0 AND assets > 50000000)))
SELECT CAST(row_number() OVER (ORDER BY priority, score DESC, assets DESC, company_id) AS INTEGER) AS rank,
       company_id, assets, score, evidence_count, "current", net_income, priority, signals
FROM p ORDER BY priority, score DESC, assets DESC, company_id LIMIT 50
"""


def ratio_suspects(spark: SparkSession, path: str, metric: str = "current", k: int = 100) -> DataFrame:
    """Company-years with an alarming ratio and their distance from the whole-sector mean."""
    return audit.ratio_suspects(panel_of(Ledger.of(spark, path)), metric, k)


RATIO_SUSPECTS_SQL = _PANEL + """
, m AS (SELECT *, avg("current") OVER (PARTITION BY section, year) AS sector_mean FROM panel)
SELECT 'current' AS metric, CAST(row_number() OVER (ORDER BY "current", company_id, year) AS INTEGER) AS rank,
       company_id, year, section, "current" AS value, sector_mean, "current" - sector_mean AS distance
FROM m WHERE "current" < 0.5 ORDER BY "current", company_id, year LIMIT 100
"""


def peer_deviation(spark: SparkSession, path: str) -> DataFrame:
    """Each company's deviation from its sector mean on five ratios, with a status."""
    return audit.peer_deviation(panel_of(Ledger.of(spark, path)))


def _deviation_sql() -> str:
    parts = []
    for m, (lo, hi) in audit.IDEAL_RANGES.items():
        col = f'"{m}"'
        parts.append(
            f"SELECT company_id, year, '{m}' AS metric, {col} AS value, "
            f"avg({col}) OVER (PARTITION BY section, year) AS sector_mean, CAST({lo} AS DOUBLE) AS lo, "
            f"CAST({hi} AS DOUBLE) AS hi FROM panel"
        )
    return _PANEL + ", x AS (" + " UNION ALL ".join(parts) + """)
, d AS (SELECT *, CASE WHEN sector_mean <> 0 THEN (value - sector_mean) / abs(sector_mean) * 100.0 END AS dev,
               greatest(value, sector_mean, hi) AS mx FROM x)
SELECT company_id, year, metric, value, sector_mean, dev AS deviation_pct,
       CASE WHEN value = 0 AND sector_mean = 0 THEN 'no_data' WHEN value >= lo AND value <= hi THEN 'normal'
            WHEN abs(dev) > 50 THEN 'anomalous' WHEN abs(dev) > 25 THEN 'attention' ELSE 'slight' END AS status,
       CASE WHEN mx <= 0 THEN 50.0 ELSE value / mx * 100.0 END AS company_scaled,
       CASE WHEN mx <= 0 THEN 50.0 ELSE sector_mean / mx * 100.0 END AS sector_scaled
FROM d
"""


PEER_DEVIATION_SQL = _deviation_sql()
