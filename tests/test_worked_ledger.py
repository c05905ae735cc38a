"""A hand-worked ledger built by the test, checked against figures worked out by hand,
plus plan-shape checks on the core chain."""

import datetime
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerlens.plans import clusters as ck
from ledgerlens.plans import financials as fin
from ledgerlens.plans import peers as pe
from ledgerlens.plans import statistics as st
from ledgerlens.plans.ledger import Ledger
from ledgerlens.sources.tables import SCHEMAS

# Made-up company and filing for the test: (code, name, nature, flag, amount).
ACCOUNTS = [
    ("1.01.01.01", "Caixa", "01", "D", "100"),
    ("1.01.02.01", "Clientes", "01", "D", "200"),
    ("1.01.03.01", "Estoques", "01", "D", "100"),
    ("1.02.03.01", "Maquinas e equipamentos", "01", "D", "600"),
    ("2.01.01.01", "Fornecedores", "02", "C", "200"),
    ("2.02.01.01", "Emprestimos longo prazo", "02", "C", "300"),
    ("2.03.01.01", "Capital social", "03", "C", "500"),
    ("3.01.01.01", "Receita de vendas", "04", "C", "1100"),
    ("3.01.01.02", "Devolucoes de vendas", "04", "D", "100"),
    ("3.01.02.01", "Custo das mercadorias vendidas", "04", "D", "600"),
    ("3.02.01.01", "Despesas administrativas", "04", "D", "150"),
    ("3.02.01.02", "Despesas com vendas", "04", "D", "50"),
    ("3.02.02.01", "Despesas financeiras", "04", "D", "40"),
    ("3.02.02.02", "Receitas financeiras", "04", "C", "10"),
]
FILING, COMPANY, PERIOD = 9000000001, "00000000000191", 202212


@pytest.fixture(scope="module")
def ledger_dir(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = tempfile.mkdtemp(prefix="ledgerlens-worked-")
    for name in ("taxonomy", "dictionaries", "reference_chart", "companies", "risk_scores", "reviewed_labels",
                 "bs_lines", "is_lines"):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name in ("companies", "risk_scores", "reviewed_labels", "bs_lines", "is_lines"):
            df = df.limit(0)
        df.write.parquet(f"{root}/{name}.parquet")
    ts = datetime.datetime(2023, 4, 30, 12, 0, 0)
    spark.createDataFrame([(FILING, PERIOD, COMPANY, None, "Empresa Teste", "SP", False, ts)],
                          SCHEMAS["filings"]).write.parquet(f"{root}/filings.parquet")
    acc = [(FILING, PERIOD, c, c.rsplit(".", 1)[0], n, nat, 4, True) for c, n, nat, _, _ in ACCOUNTS]
    spark.createDataFrame(acc, SCHEMAS["accounts"]).write.parquet(f"{root}/accounts.parquet")
    end = datetime.date(2022, 12, 31)
    bal = [(FILING, PERIOD, 12, end, COMPANY, c, None, Decimal(a), f, Decimal("0"), Decimal("0"), Decimal(a), f)
           for c, _, _, f, a in ACCOUNTS]
    spark.createDataFrame(bal, SCHEMAS["balances"]).write.parquet(f"{root}/balances.parquet")
    return root


def test_worked_statements_and_ratios(spark, ledger_dir):
    p = {r.company_id: r for r in fin.company_financial_profile(spark, ledger_dir).collect()}[COMPANY]
    assert (p.assets, p.liabilities, p.equity, p.gap) == (Decimal("1000.00"), Decimal("500.00"),
                                                          Decimal("500.00"), Decimal("0.00"))
    assert p.current == pytest.approx(2.0) and p.quick == pytest.approx(1.5)
    assert p.cash_ratio == pytest.approx(0.5) and p.general == pytest.approx(2.0)
    assert p.debt_ratio == pytest.approx(0.5) and p.health_score == pytest.approx(85.0)
    assert p.net_revenue == Decimal("1000.00") and p.net_income == Decimal("170.00")
    assert p.net_margin == pytest.approx(17.0) and p.roa == pytest.approx(17.0)
    assert p.roe == pytest.approx(34.0) and p.roic == pytest.approx(25.0)
    assert p.profitability_score == pytest.approx(85.0) and p.valid
    inc = fin.income_statement(spark, ledger_dir).collect()[0]
    assert (inc.net_revenue, inc.gross_profit, inc.operating_profit, inc.ebit, inc.finance_result,
            inc.pre_tax, inc.net_income) == tuple(Decimal(x) for x in
                                                   ("1000.00", "400.00", "160.00", "200.00", "-30.00", "170.00",
                                                    "170.00"))
    wc = fin.balance_sheet_ratios(spark, ledger_dir).collect()[0].working_capital
    assert wc == Decimal("200.00")


def test_worked_kanitz(spark, ledger_dir):
    pub = fin.kanitz_insolvency(spark, ledger_dir).collect()[0]
    assert pub.factor == pytest.approx(4.212) and pub.zone == "solvent" and pub.score == pytest.approx(92.12)
    alt = fin.kanitz_insolvency(spark, ledger_dir, variant="roa_cogs").collect()[0]
    assert alt.factor == pytest.approx(-4.6715) and alt.zone == "insolvent"


def test_classification_keeps_rows(spark, ledger_dir):
    led = Ledger.of(spark, ledger_dir)
    assert led.classes.count() == len(ACCOUNTS)
    assert led.classified.count() == len(ACCOUNTS)


@pytest.mark.parametrize("name", ["company_financial_profile", "balance_sheet", "income_statement",
                                  "rule_account_classes"])
def test_plan_shape(spark, sf001, name):
    df = getattr(fin, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in optimized


def test_filters_reach_the_scan(spark, sf001):
    df = fin.year_end_balances(spark, sf001).where("year = 2020")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan


@pytest.mark.parametrize("report", [
    pe.sector_peer_grading,
    pe.hybrid_score,
    pe.critical_companies,
    pe.grade_by_thresholds,
    st.describe_metrics,
    st.winsorize,
    ck.anomaly_priority,
])
def test_reports_read_stored_sums(spark, ledger_dir, report):
    """Reports that read the statements many times do not go back to the balances for each."""
    assert not any("balances.parquet" in f for f in report(spark, ledger_dir).inputFiles())


@pytest.mark.parametrize("report", [
    "cluster_quality",
])
def test_points_come_from_stored_sums(spark, ledger_dir, monkeypatch, report):
    """The points to cluster are made from stored sums, not from the balances."""
    monkeypatch.setattr(ck.clustering, report, lambda points, *_: points)
    assert not any("balances.parquet" in f for f in getattr(ck, report)(spark, ledger_dir).inputFiles())
