"""Stored jobs: partition reruns, ingest accounting, exports and stored outputs."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.plans import financials as fin
from ledgerlens.plans import jobs
from ledgerlens.plans.ledger import Ledger


def _scratch():
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


def test_ledger_of_some_filings(spark, sf0001):
    """One year's balance sheet needs the charts of that year's filings only."""
    year = Ledger.of(spark, sf0001, year=2020)
    part = year.of_accounts(year.current.select("filing_id"))
    filings = {r.filing_id for r in year.current.collect()}
    assert filings and {r.filing_id for r in part.facts.select("filing_id").distinct().collect()} <= filings
    assert sorted(part.balance_sheet.collect()) == sorted(year.balance_sheet.collect())


def test_rerun_year_partition(spark, sf001):
    out = _scratch() + "/bs"
    stored = jobs.rerun_year_partition(spark, sf001, 2020, out)
    full = fin.balance_sheet(spark, sf001)
    assert stored.count() == full.count()
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0
    other = sorted(os.listdir(f"{out}/year=2019"))
    from ledgerlens.sources.sinks import replace_partition

    replace_partition(full.where(F.lit(False)), out, "year", 2020)
    after = spark.read.parquet(out)
    assert after.where(F.col("year") == 2020).count() == 0
    assert after.where(F.col("year") == 2019).count() == full.where(F.col("year") == 2019).count()
    assert sorted(os.listdir(f"{out}/year=2019")) == other


def test_load_filing_tables(spark, sf001):
    out = _scratch()
    stats = {r.table_name: r for r in jobs.load_filing_tables(spark, sf001, out).collect()}
    assert set(stats) == set(jobs.INGEST_TABLES)
    for r in stats.values():
        assert r.written + r.quarantined + r.duplicates_removed == r.rows_read
        assert spark.read.parquet(f"{out}/{r.table_name}").count() == r.written
    again = {r.table_name: r for r in jobs.load_filing_tables(spark, sf001, out).collect()}
    assert again == stats


def test_financial_profile_job(spark, sf001):
    out = _scratch()
    res = jobs.run_financial_profile(spark, sf001, out)
    prof = fin.company_financial_profile(spark, sf001)
    assert res["profile"].count() == prof.count()
    assert res["equation_summary"].count() == 1
    csvs = [f for f in os.listdir(res["paths"]["review_queue_csv"]) if f.endswith(".csv")]
    assert csvs
    with open(os.path.join(res["paths"]["review_queue_csv"], csvs[0])) as fh:
        assert fh.readline().startswith("filing_id,code")
    one = jobs.run_financial_profile(spark, sf001, out, year=2020)
    assert one["profile"].count() == prof.where(F.col("year") == 2020).count()
    assert spark.read.parquet(f"{out}/ratios").count() == prof.count()


def test_one_states_run_leaves_other_results(spark, sf0001):
    out = _scratch()
    jobs.run_financial_profile(spark, sf0001, out)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(out) for f in names if "csv" not in d and "state=" not in d}
    before = files()
    state = spark.read.parquet(f"{sf0001}/filings.parquet").where("state is not null").first().state
    jobs.run_financial_profile(spark, sf0001, out, state=state)
    assert files() == before
    jobs.run_financial_profile(spark, sf0001, out, year=2020)
    assert {f for f in files() ^ before if "year=2020" not in f and "_SUCCESS" not in f} == set()


def test_partition_tables_never_share_a_folder():
    from ledgerlens.sources.sinks import _table_name

    tail = "/" + "x" * 90
    assert len({_table_name(a + tail) for a in ("/a", "/b", "/a-b", "/a_b")}) == 4


def test_audit_ranking_is_exported_with_a_header(spark, sf0001):
    done = jobs.run_audit_priority(spark, sf0001, _scratch())
    exported = spark.read.option("header", True).csv(done["paths"]["ranking_csv"])
    assert exported.columns == done["ranking"].columns and exported.count() == done["ranking"].count()
