"""Financial reports over a folder of filing tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame: classified balances, the two statements, the equation check,
ratios, grades and the company profile.  The ``*_SQL`` constants state the
same results in DuckDB SQL over the raw tables; the test-suite compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ratios, statements, validate
from ledgerlens.plans import sql_common as S
from ledgerlens.plans.ledger import Ledger


def current_filings(spark: SparkSession, path: str) -> DataFrame:
    """Newest filing of each company, period and book, with how many it replaced."""
    return Ledger.of(spark, path).current


CURRENT_FILINGS_SQL = S.with_ctes(S.CURRENT) + "SELECT * FROM cur"


def year_end_balances(spark: SparkSession, path: str) -> DataFrame:
    """Signed year-end balance of every leaf account of every current filing."""
    return Ledger.of(spark, path).year_end


YEAR_END_BALANCES_SQL = S.with_ctes(S.CURRENT, S.ACC, S.YEB) + "SELECT * FROM yeb"


def rule_account_classes(spark: SparkSession, path: str) -> DataFrame:
    """Taxonomy class of each leaf account from its nature and name keywords."""
    return Ledger.of(spark, path).classes


RULE_ACCOUNT_CLASSES_SQL = S.with_ctes(S.ACC, S.TAX, S.RULES) + "SELECT * FROM rules"


def classify_balances(spark: SparkSession, path: str) -> DataFrame:
    """Year-end leaf balances with their rule class and natural-signed amount."""
    return Ledger.of(spark, path).classified


CLASSIFY_BALANCES_SQL = S.with_ctes(*S.CORE) + "SELECT * FROM cb"


def balance_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Balance sheet per company-year at three taxonomy levels with the equation totals."""
    return Ledger.of(spark, path).balance_sheet


BALANCE_SHEET_SQL = S.with_ctes(*S.CORE, S.BS) + "SELECT * FROM bsheet"


def balance_sheet_wide(spark: SparkSession, path: str) -> DataFrame:
    """One row per company-year with the named balance sheet components."""
    return Ledger.of(spark, path).wide


BALANCE_SHEET_WIDE_SQL = S.with_ctes(*S.CORE, S.BS, S.WIDE) + "SELECT * FROM wide"


def income_statement(spark: SparkSession, path: str) -> DataFrame:
    """Income statement per company-year with subtotals and margins."""
    return Ledger.of(spark, path).income


INCOME_STATEMENT_SQL = S.with_ctes(*S.STATEMENTS) + "SELECT * FROM income"


def check_equation(spark: SparkSession, path: str, abs_tol: float = 0.0, pct_tol: float | None = 1.0) -> DataFrame:
    """Assets = liabilities + equity per company-year under both tolerances."""
    return Ledger.of(spark, path).equation(abs_tol, pct_tol)


CHECK_EQUATION_SQL = S.with_ctes(*S.STATEMENTS, S.EQUATION) + "SELECT * FROM equation"


def equation_presets(spark: SparkSession, path: str) -> DataFrame:
    """The equation check under every tolerance preset side by side, per company-year."""
    return validate.equation_presets(Ledger.of(spark, path).wide)


def balance_sheet_ratios(spark: SparkSession, path: str) -> DataFrame:
    """Liquidity, leverage and capital-structure ratios per company-year."""
    return Ledger.of(spark, path).bs_ratios


BALANCE_SHEET_RATIOS_SQL = S.with_ctes(*S.STATEMENTS, S.RATIOS) + "SELECT * FROM bsr"


def financial_health(spark: SparkSession, path: str) -> DataFrame:
    """Health score and grade from the current and debt ratios."""
    return Ledger.of(spark, path).health


FINANCIAL_HEALTH_SQL = S.with_ctes(*S.STATEMENTS, S.RATIOS, S.HEALTH) + "SELECT * FROM health"


def profitability_ratios(spark: SparkSession, path: str) -> DataFrame:
    """Margins, returns, turnover and DuPont per company-year."""
    return Ledger.of(spark, path).profitability


PROFITABILITY_RATIOS_SQL = S.with_ctes(*S.STATEMENTS, S.PROFIT) + "SELECT * FROM prof"


def profitability_grade(spark: SparkSession, path: str) -> DataFrame:
    """Profitability score and grade from ROE and net margin."""
    return Ledger.of(spark, path).profit_grade


PROFITABILITY_GRADE_SQL = S.with_ctes(*S.STATEMENTS, S.PROFIT, S.PGRADE) + "SELECT * FROM pgrade"


def company_financial_profile(spark: SparkSession, path: str, year: int | None = None,
                              state: str | None = None) -> DataFrame:
    """Per company-year: equation check, headline figures, ratios and both grades."""
    return Ledger.of(spark, path, year=year, state=state).profile


COMPANY_FINANCIAL_PROFILE_SQL = S.with_ctes(*S.SCORES) + "SELECT * FROM profile"


def kanitz_insolvency(spark: SparkSession, path: str, variant: str = "published") -> DataFrame:
    """Kanitz insolvency factor, zone and 0-100 score per company-year."""
    return Ledger.of(spark, path).kanitz(variant)


KANITZ_INSOLVENCY_SQL = S.with_ctes(*S.STATEMENTS, S.RATIOS, S.PROFIT) + """
SELECT w.company_id, w.year, 'published' AS variant, f.factor,
       CASE WHEN f.factor IS NULL THEN NULL WHEN f.factor > 0 THEN 'solvent' WHEN f.factor > -3 THEN 'grey'
            ELSE 'insolvent' END AS zone,
       CASE WHEN f.factor IS NULL THEN NULL
            ELSE least(greatest(CASE WHEN f.factor >= 0 THEN 50 + 10 * f.factor
                                     WHEN f.factor >= -3 THEN 50 + 8.33 * f.factor
                                     ELSE 25 + 8.33 * (f.factor + 3) END, 0.0), 100.0) END AS score
FROM wide w
JOIN bsr r USING (company_id, year)
LEFT JOIN prof p USING (company_id, year)
CROSS JOIN LATERAL (SELECT 0.05 * (p.roe / 100.0)
      + 1.65 * """ + S.ratio("w.current_assets + w.long_term_receivables",
                              "w.current_liabilities + w.non_current_liabilities") + """
      + 3.55 * r.quick - 1.06 * r."current" - 0.33 * r.debt_to_equity AS factor) f
"""


def comparative_statement(spark: SparkSession, path: str, base_year: int = 2022, year: int = 2023) -> DataFrame:
    """Level-2 balance sheet totals of two years side by side with change."""
    return statements.comparative_statement(Ledger.of(spark, path).balance_sheet, base_year, year)


COMPARATIVE_STATEMENT_SQL = S.with_ctes(*S.CORE, S.BS) + """
SELECT company_id, node_code, amount_base, amount_year,
       CAST(amount_year - amount_base AS DECIMAL(38,2)) AS change,
       CASE WHEN amount_base <> 0 THEN CAST(amount_year - amount_base AS DOUBLE) / CAST(abs(amount_base) AS DOUBLE) * 100.0
       END AS change_pct
FROM (SELECT company_id, node_code,
             max(amount) FILTER (WHERE year = 2022) AS amount_base,
             max(amount) FILTER (WHERE year = 2023) AS amount_year
      FROM bsheet WHERE level = 2 AND year IN (2022, 2023) GROUP BY company_id, node_code) x
"""


def income_summary(spark: SparkSession, path: str) -> DataFrame:
    """Coarse result from level-1 classes only."""
    return statements.income_summary(Ledger.of(spark, path).classified)


INCOME_SUMMARY_SQL = S.with_ctes(*S.CORE) + """
SELECT company_id, year, CAST(-d4 AS DECIMAL(38,2)) AS revenue, cost, expense,
       CAST(-d4 - cost AS DECIMAL(38,2)) AS gross_result, CAST(-d4 - cost - expense AS DECIMAL(38,2)) AS net_result
FROM (SELECT company_id, year,
             CAST(coalesce(sum(debit_amount) FILTER (WHERE level1 = '4'), 0) AS DECIMAL(38,2)) AS d4,
             CAST(coalesce(sum(debit_amount) FILTER (WHERE level1 = '5'), 0) AS DECIMAL(38,2)) AS cost,
             CAST(coalesce(sum(debit_amount) FILTER (WHERE level1 = '6'), 0) AS DECIMAL(38,2)) AS expense
      FROM cb WHERE level1 IN ('4', '5', '6') GROUP BY company_id, year) x
"""


def class_totals(spark: SparkSession, path: str) -> DataFrame:
    """Count and signed sum of year-end balances per filing and class."""
    return statements.class_totals(Ledger.of(spark, path).classified)


CLASS_TOTALS_SQL = S.with_ctes(*S.CORE) + """
SELECT filing_id, class_code, count(*) AS accounts, CAST(sum(natural_amount) AS DECIMAL(38,2)) AS total,
       abs(sum(natural_amount)) > 0 AND abs(sum(natural_amount)) < 1000 AS tiny
FROM cb WHERE class_code IS NOT NULL GROUP BY filing_id, class_code
"""


def statement_detail(spark: SparkSession, path: str, statement: str = "BS", company_ids: list[str] | None = None,
                     year: int | None = None) -> DataFrame:
    """Account-level listing of a statement in taxonomy order."""
    led = Ledger.of(spark, path)
    names = (
        led.t.accounts.where(F.col("code").isNotNull())
        .groupBy("filing_id", "code")
        .agg(F.min("name").alias("name"))
    )
    return statements.statement_detail(led.classified, names, led.tax, statement, company_ids, year)


STATEMENT_DETAIL_SQL = S.with_ctes(*S.CORE) + """
SELECT c.company_id, c.year, c.filing_id, c.class_code, c.code, n.name, c.natural_amount
FROM cb c
LEFT JOIN (SELECT filing_id, code, min(name) AS name FROM accounts WHERE code IS NOT NULL GROUP BY ALL) n
  USING (filing_id, code)
WHERE c.level1 IN ('1', '2', '3')
"""


# ---- checks ---------------------------------------------------------------

def equation_summary(spark: SparkSession, path: str) -> DataFrame:
    """Pass rate of the equation check and the unclassified value as a share of assets."""
    led = Ledger.of(spark, path)
    return validate.equation_summary(led.equation(), led.classified)


EQUATION_SUMMARY_SQL = S.with_ctes(*S.STATEMENTS, S.EQUATION) + """
SELECT q.company_years, q.valid_count, q.invalid_count,
       CASE WHEN q.company_years > 0 THEN q.valid_count * 100.0 / q.company_years END AS pass_rate,
       u.unclassified_value,
       CASE WHEN q.abs_assets <> 0 THEN CAST(u.unclassified_value AS DOUBLE) / CAST(q.abs_assets AS DOUBLE) * 100.0
       END AS unclassified_share
FROM (SELECT count(*) AS company_years, count(*) FILTER (WHERE valid) AS valid_count,
             count(*) FILTER (WHERE NOT valid) AS invalid_count, sum(abs(assets)) AS abs_assets FROM equation) q,
     (SELECT CAST(coalesce(sum(abs(debit_amount)), 0) AS DECIMAL(38,2)) AS unclassified_value
      FROM cb WHERE class_code IS NULL) u
"""


def worst_imbalances(spark: SparkSession, path: str, k: int = 10, by: str = "pct") -> DataFrame:
    """The k company-years furthest from balancing."""
    return validate.worst_imbalances(Ledger.of(spark, path).equation(), k, by)


WORST_IMBALANCES_SQL = S.with_ctes(*S.STATEMENTS, S.EQUATION) + """
SELECT CAST(row_number() OVER (ORDER BY gap_pct DESC NULLS LAST, company_id, year) AS INTEGER) AS rank,
       company_id, year, assets, gap, gap_pct
FROM equation WHERE NOT valid
ORDER BY gap_pct DESC NULLS LAST, company_id, year LIMIT 10
"""


def imbalance_severity(spark: SparkSession, path: str) -> DataFrame:
    """Company-years and mean gap per amount band and per percent band."""
    return validate.imbalance_severity(Ledger.of(spark, path).equation())


IMBALANCE_SEVERITY_SQL = S.with_ctes(*S.STATEMENTS, S.EQUATION) + """
, tagged AS (
  SELECT 'amount' AS scale,
         CASE WHEN abs(gap) <= 100 THEN 'le_100' WHEN abs(gap) <= 1000 THEN 'le_1000'
              WHEN abs(gap) <= 10000 THEN 'le_10000' ELSE 'above' END AS band, CAST(abs(gap) AS DOUBLE) AS g
  FROM equation
  UNION ALL
  SELECT 'pct', CASE WHEN gap_pct IS NULL THEN 'no_assets' WHEN gap_pct <= 1 THEN 'le_1' WHEN gap_pct <= 5 THEN 'le_5'
                     WHEN gap_pct <= 10 THEN 'le_10' ELSE 'above' END, CAST(abs(gap) AS DOUBLE)
  FROM equation
)
SELECT scale, band, count(*) AS company_years, avg(g) AS mean_abs_gap,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY scale) AS share
FROM tagged GROUP BY scale, band
"""


def tolerance_sweep(spark: SparkSession, path: str) -> DataFrame:
    """Company-years passing the equation at each candidate tolerance."""
    return validate.tolerance_sweep(Ledger.of(spark, path).equation())


TOLERANCE_SWEEP_SQL = S.with_ctes(*S.STATEMENTS, S.EQUATION) + """
, tol AS (SELECT unnest([0.1, 0.5, 1.0, 2.0, 5.0, 10.0, 15.0, 20.0]) AS tolerance_pct),
s AS (
  SELECT t.tolerance_pct,
         count(e.gap_pct) FILTER (WHERE e.gap_pct <= t.tolerance_pct) AS passing,
         count(e.gap_pct) AS n,
         avg(e.gap_pct) FILTER (WHERE e.gap_pct <= t.tolerance_pct) AS gap_mean,
         stddev_samp(e.gap_pct) FILTER (WHERE e.gap_pct <= t.tolerance_pct) AS gap_sd,
         min(e.gap_pct) FILTER (WHERE e.gap_pct <= t.tolerance_pct) AS gap_min,
         max(e.gap_pct) FILTER (WHERE e.gap_pct <= t.tolerance_pct) AS gap_max
  FROM tol t LEFT JOIN (SELECT gap_pct FROM equation WHERE gap_pct IS NOT NULL) e ON true
  GROUP BY t.tolerance_pct
),
s2 AS (SELECT *, CASE WHEN n > 0 THEN passing * 100.0 / n END AS share FROM s)
SELECT CAST(tolerance_pct AS DOUBLE) AS tolerance_pct, passing, share, gap_mean,
       CASE WHEN passing >= 2 THEN gap_sd END AS gap_sd, gap_min, gap_max,
       coalesce(tolerance_pct = (SELECT min(tolerance_pct) FROM s2 WHERE share >= 10), false) AS first_to_admit_10pct
FROM s2
"""


def correction_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Large company-years with a moderate imbalance, ranked by worth of correcting."""
    return validate.correction_candidates(Ledger.of(spark, path).equation())


CORRECTION_CANDIDATES_SQL = S.with_ctes(*S.STATEMENTS, S.EQUATION) + """
SELECT row_number() OVER (ORDER BY CAST(abs(assets) AS DOUBLE) / gap_pct DESC, company_id, year) AS rank,
       company_id, year, assets, gap_pct, CAST(abs(assets) AS DOUBLE) / gap_pct AS priority,
       CASE WHEN gap_pct <= 2 THEN 'high' WHEN gap_pct <= 5 THEN 'medium' ELSE 'low' END AS potential
FROM equation WHERE gap_pct > 1 AND gap_pct <= 15 AND abs(assets) >= 100000
"""


def size_bands(spark: SparkSession, path: str) -> DataFrame:
    """Size band of each company-year and whether the band has enough peers."""
    return ratios.size_bands(Ledger.of(spark, path).wide)


SIZE_BANDS_SQL = S.with_ctes(*S.STATEMENTS) + """
, b AS (SELECT company_id, year, assets,
               CASE WHEN assets <= 1000000 THEN 'small' WHEN assets <= 10000000 THEN 'medium' ELSE 'large' END AS band
        FROM wide)
SELECT company_id, year, assets, band, count(*) OVER (PARTITION BY year, band) AS members,
       count(*) OVER (PARTITION BY year, band) >= 30 AS usable
FROM b
"""
