"""Standard-chart usage reports and account search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import usage
from ledgerlens.plans import sql_common as S
from ledgerlens.sources.tables import load_tables

DEFAULT_PATTERN = "caixa|banco"


def _usage(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    return usage.account_usage(load_tables(spark, path).balances, year)


def account_usage(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Which standard accounts companies use, and how large their latest balances are."""
    return _usage(spark, path, year)


_USAGE = f"""
WITH d AS (SELECT DISTINCT * FROM balances WHERE reference_code IS NOT NULL
           AND period // 100 = (SELECT max(period) // 100 FROM balances)),
s AS (SELECT company_id, reference_code, period_end, filing_id, sub_period,
             sum({S.debit('closing', 'closing_dc')}) AS v
      FROM d GROUP BY ALL),
l AS (SELECT company_id, reference_code, v FROM (
        SELECT *, row_number() OVER (PARTITION BY company_id, reference_code
                                     ORDER BY period_end DESC, filing_id DESC, sub_period DESC) AS rn FROM s) x
      WHERE rn = 1),
g AS (SELECT reference_code, count(*) AS companies, avg(CAST(abs(v) AS DOUBLE)) AS mean_abs,
             CAST(sum(abs(v)) AS DECIMAL(38,2)) AS sum_abs, CAST(min(v) AS DECIMAL(38,2)) AS min_value,
             CAST(max(v) AS DECIMAL(38,2)) AS max_value
      FROM l GROUP BY reference_code HAVING count(*) >= 5 AND sum(abs(v)) > 100000),
usage AS (SELECT * FROM g ORDER BY companies DESC, sum_abs DESC, reference_code LIMIT 200)
"""

ACCOUNT_USAGE_SQL = _USAGE + "SELECT * FROM usage"


def account_usage_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Account usage totalled by balance sheet group, by depth and overall."""
    return usage.account_usage_rollup(_usage(spark, path))


ACCOUNT_USAGE_ROLLUP_SQL = _USAGE + """
SELECT CASE WHEN grouping(group_code) = 0 THEN 'group' WHEN grouping(depth) = 0 THEN 'depth' ELSE 'all' END AS grouping,
       group_code, depth, count(*) AS accounts, CAST(sum(companies) AS BIGINT) AS uses,
       CAST(sum(sum_abs) AS DECIMAL(38,2)) AS balance
FROM (SELECT substr(reference_code, 1, 1) AS group_code, CAST(len(string_split(reference_code, '.')) AS INTEGER) AS depth,
             companies, sum_abs FROM usage) x
GROUP BY GROUPING SETS ((group_code), (depth), ())
"""


def account_variability(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    """Standard accounts whose balances vary most across companies."""
    return usage.account_variability(_usage(spark, path), k)


ACCOUNT_VARIABILITY_SQL = _USAGE + """
, v AS (SELECT reference_code, companies,
               CASE WHEN mean_abs <> 0 THEN CAST(max_value - min_value AS DOUBLE) / mean_abs * 100.0 END AS spread_pct
        FROM usage)
SELECT CAST(row_number() OVER (ORDER BY spread_pct DESC, reference_code) AS INTEGER) AS rank, reference_code, companies,
       spread_pct
FROM v WHERE spread_pct IS NOT NULL ORDER BY spread_pct DESC, reference_code LIMIT 20
"""


def universal_accounts(spark: SparkSession, path: str, share: float = 0.8) -> DataFrame:
    """Standard accounts used by nearly as many companies as the most used one."""
    return usage.universal_accounts(_usage(spark, path), share)


UNIVERSAL_ACCOUNTS_SQL = _USAGE + """
SELECT reference_code, companies, companies * 1.0 / (SELECT max(companies) FROM usage) AS relative
FROM usage WHERE companies >= 0.8 * (SELECT max(companies) FROM usage)
"""


def search_accounts(spark: SparkSession, path: str, pattern: str = DEFAULT_PATTERN, group: str | None = None,
                    depth: int | None = None, min_companies: int = 1) -> DataFrame:
    """Accounts matching a pattern on name or code, with optional group, depth and popularity facets."""
    t = load_tables(spark, path)
    return usage.search_accounts(t.accounts, t.filings, pattern, group, depth, min_companies)


SEARCH_ACCOUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM accounts WHERE code IS NOT NULL),
m AS (SELECT d.*, f.company_id FROM d JOIN filings f USING (filing_id)
      WHERE regexp_matches(d.code, '{DEFAULT_PATTERN}', 'i') OR coalesce(regexp_matches(d.name, '{DEFAULT_PATTERN}', 'i'), false))
SELECT code, name, min(depth) AS depth, count(DISTINCT company_id) AS companies, count(DISTINCT filing_id) AS filings
FROM m GROUP BY code, name HAVING count(DISTINCT company_id) >= 1
"""
