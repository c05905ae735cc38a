"""Financial statements built from classified year-end balances.

Each statement is a grouped aggregate over the classified facts.  Balances are
first summed per (company, year, class) with map-side partial aggregation, so
the shuffle carries at most one row per class per task whatever the number of
books or accounts a company keeps; everything after that works on the small
per-company result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.amounts import TOTAL, pct_or_zero, total
from ledgerlens.functions.text import is_under
from ledgerlens.operators.taxonomy import TaxonomyIndex

CY = ["company_id", "year"]

# Named balance sheet components and the taxonomy node each one reads.
BS_COMPONENTS = [
    ("assets", "1"),
    ("current_assets", "1.01"),
    ("cash", "1.01.01"),
    ("receivables", "1.01.02"),
    ("inventory", "1.01.03"),
    ("non_current_assets", "1.02"),
    ("long_term_receivables", "1.02.01"),
    ("fixed_assets", "1.02.03"),
    ("liabilities", "2"),
    ("current_liabilities", "2.01"),
    ("non_current_liabilities", "2.02"),
    ("equity", "3"),
]


def class_sums(classified: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Natural and debit-positive sums per (company, year, class).

    The one aggregate over the classified facts that both statements read, so
    the heavy shuffle runs once per plan (the exchange is reused).  They also
    carry the number of balances and the sum of their confidences.
    """
    keys = CY + list(extra_keys)
    return (
        classified.where(F.col("class_code").isNotNull())
        .groupBy(*keys, "class_code", "level1")
        .agg(F.sum("natural_amount").alias("natural"), F.sum("debit_amount").alias("debit"),
             F.count("confidence").alias("balances"), F.sum("confidence").alias("confidence"))
    )


def balance_sheet(sums: DataFrame, tax: TaxonomyIndex, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Balance sheet per company and year at taxonomy levels 1 to 3.

    Input is :func:`class_sums`.  One row per (company_id, year, node) for every
    node that is the class or an ancestor of a classified row; each node is
    counted once.  Every row also carries the company-year's assets,
    liabilities, equity and gap.
    """
    keys = CY + list(extra_keys)
    per_class = sums.where(F.col("level1").isin("1", "2", "3"))
    nodes = per_class.select(*keys, F.explode(tax.path_expr("class_code")).alias("node_code"), "natural")
    lvl = tax.level_expr("node_code")
    by_node = (
        nodes.where(lvl.between(1, 3))
        .groupBy(*keys, "node_code")
        .agg(F.sum("natural").cast(TOTAL).alias("amount"))
    )
    w = Window.partitionBy(*keys)

    def group(code: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("node_code") == code, F.col("amount"))).over(w), F.lit(0)).cast(TOTAL)

    out = by_node.select(
        *keys,
        "node_code",
        tax.level_expr("node_code").cast("int").alias("level"),
        "amount",
        group("1").alias("assets"),
        group("2").alias("liabilities"),
        group("3").alias("equity"),
    )
    le = (F.col("liabilities") + F.col("equity")).cast(TOTAL)
    gap = (F.col("assets") - F.col("liabilities") - F.col("equity")).cast(TOTAL)
    return out.select("*", le.alias("liabilities_equity"), gap.alias("gap"))


def balance_sheet_wide(bs: DataFrame) -> DataFrame:
    """One row per company and year with the named components (0 when absent)."""
    aggs = [
        F.coalesce(F.max(F.when(F.col("node_code") == node, F.col("amount"))), F.lit(0)).cast(TOTAL).alias(name)
        for name, node in BS_COMPONENTS
    ]
    aggs.append(F.max("gap").alias("gap"))
    g = bs.groupBy(*CY).agg(*aggs)
    return g.select(*CY, *[n for n, _ in BS_COMPONENTS], "gap")


def income_statement(sums: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Income statement per company and year with subtotals and margins.

    Input is :func:`class_sums`.  D(x) is the debit-positive sum of rows
    classed x or below; revenues are credit-natured, so they enter negated.
    """
    keys = CY + list(extra_keys)
    src = sums.where(F.col("level1").isin("4", "5", "6"))

    def D(node: str) -> Column:
        return F.coalesce(F.sum(F.when(is_under("class_code", node), F.col("debit"))), F.lit(0)).cast(TOTAL)

    g = src.groupBy(*keys).agg(
        D("4.01").alias("d401"),
        D("4.02").alias("d402"),
        D("4.03").alias("d403"),
        D("5").alias("d5"),
        D("6.01").alias("d601"),
        D("6.01.03").alias("d60103"),
        D("6.02").alias("d602"),
    )
    c = F.col
    net_revenue = -c("d401") - c("d402")
    gross_profit = net_revenue - c("d5")
    operating_profit = gross_profit - c("d601")
    ebit = operating_profit + c("d60103")
    finance_result = -c("d403") - c("d60103")
    pre_tax = ebit + finance_result
    net_income = pre_tax - c("d602")
    s = g.select(
        *keys,
        (-c("d401")).cast(TOTAL).alias("gross_revenue"),
        c("d402").alias("deductions"),
        net_revenue.cast(TOTAL).alias("net_revenue"),
        c("d5").alias("cost"),
        gross_profit.cast(TOTAL).alias("gross_profit"),
        c("d601").alias("operating_expenses"),
        operating_profit.cast(TOTAL).alias("operating_profit"),
        c("d60103").alias("finance_cost"),
        ebit.cast(TOTAL).alias("ebit"),
        (-c("d403")).cast(TOTAL).alias("finance_income"),
        finance_result.cast(TOTAL).alias("finance_result"),
        pre_tax.cast(TOTAL).alias("pre_tax"),
        c("d602").alias("income_tax"),
        net_income.cast(TOTAL).alias("net_income"),
    )
    return s.select(
        "*",
        pct_or_zero("gross_profit", "net_revenue").alias("gross_margin"),
        pct_or_zero("operating_profit", "net_revenue").alias("operating_margin"),
        pct_or_zero("net_income", "net_revenue").alias("net_margin"),
    )


def income_summary(classified: DataFrame) -> DataFrame:
    """Coarse result from level-1 classes: revenue - cost, and - expenses."""
    src = classified.where(F.col("level1").isin("4", "5", "6"))

    def s(l1: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("level1") == l1, F.col("debit_amount"))), F.lit(0)).cast(TOTAL)

    g = src.groupBy(*CY).agg(s("4").alias("d4"), s("5").alias("cost"), s("6").alias("expense"))
    rev = (-F.col("d4")).cast(TOTAL)
    return g.select(
        *CY,
        rev.alias("revenue"),
        "cost",
        "expense",
        (rev - F.col("cost")).cast(TOTAL).alias("gross_result"),
        (rev - F.col("cost") - F.col("expense")).cast(TOTAL).alias("net_result"),
    )


def comparative_statement(bs: DataFrame, base_year: int = 2022, year: int = 2023) -> DataFrame:
    """Level-2 totals of two years side by side with change and change %."""
    lv2 = bs.where((F.col("level") == 2) & F.col("year").isin(base_year, year))
    g = lv2.groupBy("company_id", "node_code").agg(
        F.max(F.when(F.col("year") == base_year, F.col("amount"))).alias("amount_base"),
        F.max(F.when(F.col("year") == year, F.col("amount"))).alias("amount_year"),
    )
    change = (F.col("amount_year") - F.col("amount_base")).cast(TOTAL)
    return g.select(
        "company_id",
        "node_code",
        "amount_base",
        "amount_year",
        change.alias("change"),
        F.when(
            F.col("amount_base") != 0,
            change.cast("double") / F.abs(F.col("amount_base")).cast("double") * 100.0,
        ).alias("change_pct"),
    )


def class_totals(classified: DataFrame) -> DataFrame:
    """Count and signed sum per filing and class; tiny = 0 < |total| < 1000."""
    g = (
        classified.where(F.col("class_code").isNotNull())
        .groupBy("filing_id", "class_code")
        .agg(F.count(F.lit(1)).alias("accounts"), total("natural_amount").alias("total"))
    )
    a = F.abs(F.col("total"))
    return g.withColumn("tiny", (a > 0) & (a < 1000))


def statement_detail(
    classified: DataFrame,
    names: DataFrame,
    tax: TaxonomyIndex,
    statement: str = "BS",
    company_ids: list[str] | None = None,
    year: int | None = None,
) -> DataFrame:
    """Account-level listing of a statement in class order.

    ``names`` holds (filing_id, code, name) with the smallest non-null name of
    each account.
    """
    roots = ("1", "2", "3") if statement == "BS" else ("4", "5", "6")
    df = classified.where(F.col("level1").isin(*roots))
    if company_ids is not None:
        df = df.where(F.col("company_id").isin(*company_ids))
    if year is not None:
        df = df.where(F.col("year") == year)
    j = df.join(names, ["filing_id", "code"], "left")
    return j.select(
        "company_id", "year", "filing_id", "class_code", "code", "name", "natural_amount",
        tax.position_expr("class_code").alias("_pos"),
    ).orderBy("company_id", "year", "_pos", "code").drop("_pos")
