"""Reports on a company's filings over time and on its books, against DuckDB SQL at sf0.01."""

import pytest

from ledgerlens.plans import books, history, learning
from tests.conftest import assert_same_rows

CASES = [
    ("missing_filings", history.missing_filings, history.MISSING_FILINGS_SQL),
    ("restatement_audit", history.restatement_audit, history.RESTATEMENT_AUDIT_SQL),
    ("opening_continuity", history.opening_continuity, history.OPENING_CONTINUITY_SQL),
    ("warning_changes", history.warning_changes, history.WARNING_CHANGES_SQL),
    ("reconcile_statements", books.reconcile_statements, books.RECONCILE_STATEMENTS_SQL),
    ("sign_convention_comparison", books.sign_convention_comparison, books.SIGN_CONVENTION_COMPARISON_SQL),
    ("leading_digit_test", books.leading_digit_test, books.LEADING_DIGIT_TEST_SQL),
    ("repair_reference_mapping", books.repair_reference_mapping, books.REPAIR_REFERENCE_MAPPING_SQL),
    ("interaction_features", learning.interaction_features, learning.INTERACTION_FEATURES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, fn, sql):
    df = fn(spark, sf001)
    assert df.count() > 0
    assert_same_rows(df, sql, sf001)


def test_disagreeing_filings_are_exported(spark, sf0001, tmp_path):
    found = books.reconcile_statements(spark, sf0001, str(tmp_path))
    exported = spark.read.option("header", True).csv(f"{tmp_path}/disagreeing_csv")
    assert exported.count() == found.where("not agrees").count()
    assert exported.columns == found.columns
