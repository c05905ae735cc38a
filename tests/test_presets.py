"""Laws of the tolerance presets and of the scorecard by sector."""

from pyspark.sql import functions as F

from ledgerlens.plans import classification, financials


def test_presets_follow_the_default_check(spark, sf0001):
    rows = financials.equation_presets(spark, sf0001).collect()
    valid = {(r.company_id, r.year): r.valid for r in financials.check_equation(spark, sf0001).collect()}
    assert {(r.company_id, r.year): r.percent_1 for r in rows} == valid
    for r in rows:
        assert (not r.percent_1 or r.percent_10) and (r.gap != 0 or r.passed == 4)
        assert r.passed == r.percent_1 + r.absolute_1000 + r.strict + r.percent_10


def test_sector_scorecard_adds_up(spark, sf0001):
    card = classification.filing_scorecard(spark, sf0001)
    rows = classification.filing_scorecard_by_sector(spark, sf0001).collect()
    assert sum(r.filings for r in rows) == card.count()
    assert sum(r.accounts for r in rows) == card.agg(F.sum("accounts")).first()[0]
    assert all(r.filings == sum(r[f"grade_{g}"] for g in "abcde") for r in rows)
