"""The core chain against its independently written DuckDB SQL at sf0.01."""

import pytest

from ledgerlens.plans import financials as fin
from tests.conftest import assert_same_rows

CASES = [
    ("current_filings", fin.current_filings, fin.CURRENT_FILINGS_SQL),
    ("year_end_balances", fin.year_end_balances, fin.YEAR_END_BALANCES_SQL),
    ("rule_account_classes", fin.rule_account_classes, fin.RULE_ACCOUNT_CLASSES_SQL),
    ("classify_balances", fin.classify_balances, fin.CLASSIFY_BALANCES_SQL),
    ("balance_sheet", fin.balance_sheet, fin.BALANCE_SHEET_SQL),
    ("balance_sheet_wide", fin.balance_sheet_wide, fin.BALANCE_SHEET_WIDE_SQL),
    ("income_statement", fin.income_statement, fin.INCOME_STATEMENT_SQL),
    ("check_equation", fin.check_equation, fin.CHECK_EQUATION_SQL),
    ("balance_sheet_ratios", fin.balance_sheet_ratios, fin.BALANCE_SHEET_RATIOS_SQL),
    ("financial_health", fin.financial_health, fin.FINANCIAL_HEALTH_SQL),
    ("profitability_ratios", fin.profitability_ratios, fin.PROFITABILITY_RATIOS_SQL),
    ("profitability_grade", fin.profitability_grade, fin.PROFITABILITY_GRADE_SQL),
    ("company_financial_profile", fin.company_financial_profile, fin.COMPANY_FINANCIAL_PROFILE_SQL),
    ("kanitz_insolvency", fin.kanitz_insolvency, fin.KANITZ_INSOLVENCY_SQL),
    ("comparative_statement", fin.comparative_statement, fin.COMPARATIVE_STATEMENT_SQL),
    ("income_summary", fin.income_summary, fin.INCOME_SUMMARY_SQL),
    ("class_totals", fin.class_totals, fin.CLASS_TOTALS_SQL),
    ("statement_detail", fin.statement_detail, fin.STATEMENT_DETAIL_SQL),
    ("equation_summary", fin.equation_summary, fin.EQUATION_SUMMARY_SQL),
    ("worst_imbalances", fin.worst_imbalances, fin.WORST_IMBALANCES_SQL),
    ("imbalance_severity", fin.imbalance_severity, fin.IMBALANCE_SEVERITY_SQL),
    ("tolerance_sweep", fin.tolerance_sweep, fin.TOLERANCE_SWEEP_SQL),
    ("correction_candidates", fin.correction_candidates, fin.CORRECTION_CANDIDATES_SQL),
    ("size_bands", fin.size_bands, fin.SIZE_BANDS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    df = fn(spark, sf001)
    assert df.count() > 0, name
    assert_same_rows(df, sql, sf001)
