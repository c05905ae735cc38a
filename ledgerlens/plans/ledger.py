"""Lazy composition of the core operators over one folder of filing tables.

A :class:`Ledger` wires the operators together once, so every report reads
the same definitions of current filings, year-end balances, classes and
statements.  Nothing runs until an action is called on a returned DataFrame,
apart from reading the small taxonomy and counting filings to bound
broadcasts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.joins import RowBound
from ledgerlens.operators import classify, labels, prepare, ratios, statements, validate
from ledgerlens.operators.clustering import stage
from ledgerlens.operators.taxonomy import TaxonomyIndex
from ledgerlens.sources.tables import Tables, load_tables


_CONTEXTS: dict = {}


def table_stamp(spark: SparkSession, root: str) -> tuple:
    """Modification times and sizes of the files under ``root`` (one listing call)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return ()
    return tuple(sorted((st.getPath().getName(), st.getModificationTime(), st.getLen()) for st in fs.listStatus(p)))


class Ledger:
    """Core derived tables of one filing population.

    ``year`` and ``state`` restrict the current filings (state as filed on the
    current filing, year as period div 100).  :meth:`of` returns a shared
    context per session and folder, so reports run in one session reuse the
    same lazy plans and dimension lookups; it is rebuilt when any table file
    under the folder changes.
    """

    @classmethod
    def of(cls, spark: SparkSession, root: str, year: int | None = None, state: str | None = None) -> "Ledger":
        key = (id(spark), root, year, state)
        stamp = table_stamp(spark, root)
        hit = _CONTEXTS.get(key)
        if hit is not None and hit[0] == stamp and hit[1].spark is spark:
            return hit[1]
        led = cls(spark, root, year=year, state=state)
        _CONTEXTS[key] = (stamp, led)
        return led

    def __init__(self, spark: SparkSession, root: str | None = None, tables: Tables | None = None,
                 year: int | None = None, state: str | None = None):
        self.spark = spark
        self.t = tables if tables is not None else load_tables(spark, root)
        self.year = year
        self.state = state

    def stored(self) -> "Ledger":
        """The same ledger with its class sums stored, for reports that read the statements many times.

        They hold one row per class of a company-year, so the balances and the
        chart are read once, however many ratios and peer groups follow.
        """
        led = Ledger(self.spark, tables=self.t, year=self.year, state=self.state)
        led.tax, led.class_sums = self.tax, stage(self.class_sums)
        return led

    def of_accounts(self, only: DataFrame) -> "Ledger":
        """The same ledger with the facts and classes of some accounts only, by filing_id or by filing_id and code."""
        led = Ledger(self.spark, tables=self.t, year=self.year, state=self.state)
        led.tax = self.tax
        led.facts = prepare.account_facts(self.t.accounts.join(only, only.columns, "left_semi"))
        return led

    # ---- dimensions ----------------------------------------------------
    @cached_property
    def tax(self) -> TaxonomyIndex:
        return TaxonomyIndex(self.t.taxonomy)

    @cached_property
    def filing_rows(self) -> int:
        """Row count of the filings table: an upper bound for every per-filing table."""
        return RowBound(self.t.filings).rows

    # ---- preparation ---------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        cur = prepare.current_filings(self.t.filings)
        if self.year is not None:
            cur = cur.where(F.col("year") == self.year)
        if self.state is not None:
            cur = cur.where(F.col("state") == self.state)
        return cur

    @cached_property
    def facts(self) -> DataFrame:
        return prepare.account_facts(self.t.accounts)

    @cached_property
    def year_end(self) -> DataFrame:
        return prepare.year_end_balances(self.t.balances, self.facts, self.current, self.filing_rows)

    @cached_property
    def classes(self) -> DataFrame:
        return classify.rule_account_classes(self.facts, self.tax)

    @cached_property
    def classified(self) -> DataFrame:
        return classify.classify_balances(self.year_end, self.classes)

    # ---- label sources -------------------------------------------------
    @cached_property
    def rules(self) -> labels.RuleBook:
        return labels.RuleBook(self.t.dictionaries)

    @cached_property
    def dictionary(self) -> DataFrame:
        return labels.dictionary_classification(self.classes, self.rules, self.tax)

    @cached_property
    def reviews(self) -> DataFrame:
        return labels.latest_reviews(self.t.reviewed_labels)

    @cached_property
    def resolved(self) -> DataFrame:
        return labels.resolve_best_label(self.dictionary, self.t.reviewed_labels)

    @cached_property
    def finalized(self) -> DataFrame:
        return labels.finalize_labels(self.resolved, self.tax)

    # ---- statements ----------------------------------------------------
    @cached_property
    def class_sums(self) -> DataFrame:
        return statements.class_sums(self.classified)

    @cached_property
    def balance_sheet(self) -> DataFrame:
        return statements.balance_sheet(self.class_sums, self.tax)

    @cached_property
    def wide(self) -> DataFrame:
        return statements.balance_sheet_wide(self.balance_sheet)

    @cached_property
    def income(self) -> DataFrame:
        return statements.income_statement(self.class_sums)

    # ---- checks and ratios ---------------------------------------------
    def equation(self, abs_tol: float = 0.0, pct_tol: float | None = 1.0) -> DataFrame:
        return validate.check_equation(self.wide, abs_tol, pct_tol)

    @cached_property
    def bs_ratios(self) -> DataFrame:
        return ratios.balance_sheet_ratios(self.wide)

    @cached_property
    def health(self) -> DataFrame:
        return ratios.financial_health(self.bs_ratios)

    @cached_property
    def profitability(self) -> DataFrame:
        return ratios.profitability_ratios(self.income, self.wide)

    @cached_property
    def profit_grade(self) -> DataFrame:
        return ratios.profitability_grade(self.profitability)

    def kanitz(self, variant: str = "published") -> DataFrame:
        return ratios.kanitz(self.wide, self.bs_ratios, self.profitability, self.income, variant)

    # ---- the company profile ---------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        """One row per company-year of the balance sheet with checks, ratios and grades.

        Built as one join of the two statements followed by projections, so the
        plan holds each statement once.
        """
        cy = ["company_id", "year"]
        inc = self.income.select(
            *cy, "net_revenue", "net_income", "ebit", "gross_margin", "operating_margin", "net_margin"
        )
        j = validate.with_equation(self.wide.join(inc, cy, "left"))
        j = ratios.with_profitability_grade(
            ratios.with_profitability(ratios.with_health(ratios.with_bs_ratios(j)))
        )
        return j.select(
            *cy, "assets", "liabilities", "equity", "gap", "gap_pct", "valid", "net_revenue", "net_income",
            "current", "quick", "cash_ratio", "general", "debt_ratio", "roa", "roe", "roic", "net_margin",
            "health_score", "health_grade", "profitability_score", "profitability_grade",
        )
