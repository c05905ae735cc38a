"""Financial ratios, health and profitability grades, Kanitz factor and size bands.

All are row-wise projections over per-company-year statements (no shuffle),
except where a join of the two statements is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.amounts import TOTAL, pct, pct_or_zero, ratio

CY = ["company_id", "year"]

# Score bands shared by the health and profitability grades (score >= edge).
GRADE_BANDS = [(80, "excellent"), (60, "good"), (40, "fair"), (20, "weak")]
GRADE_FLOOR = "critical"


def _grade(score: Column) -> Column:
    e = None
    for edge, name in GRADE_BANDS:
        e = F.when(score >= edge, name) if e is None else e.when(score >= edge, name)
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(e.otherwise(GRADE_FLOOR))


def _mean_non_null(*cols: Column) -> Column:
    n = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    s = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))
    return F.when(n > 0, s / n)


BS_RATIO_COLUMNS = [
    "current", "quick", "cash_ratio", "general", "debt_ratio", "debt_pct", "short_term_share", "fixed_to_equity",
    "fixed_to_long_funds", "debt_to_equity", "equity_share", "working_capital", "working_capital_to_assets",
    "solvency",
]
PROFIT_COLUMNS = [
    "gross_margin", "operating_margin", "net_margin", "ebitda", "ebitda_margin", "roa", "roe", "roic",
    "asset_turnover", "equity_turnover", "equity_multiplier", "dupont_roe",
]


def with_bs_ratios(df: DataFrame) -> DataFrame:
    """Add the balance sheet ratios to a frame holding the named components."""
    c = F.col
    ca, ncas, cl, ncl = c("current_assets"), c("non_current_assets"), c("current_liabilities"), c("non_current_liabilities")
    a, l, e = c("assets"), c("liabilities"), c("equity")
    wc = (ca - cl).cast(TOTAL)
    return df.select(
        "*",
        ratio(ca, cl).alias("current"),
        ratio(ca - c("inventory"), cl).alias("quick"),
        ratio(c("cash"), cl).alias("cash_ratio"),
        ratio(ca + ncas, cl + ncl).alias("general"),
        ratio(l, a).alias("debt_ratio"),
        pct(l, a).alias("debt_pct"),
        ratio(cl, l).alias("short_term_share"),
        ratio(ncas, e).alias("fixed_to_equity"),
        ratio(ncas, e + ncl).alias("fixed_to_long_funds"),
        ratio(l, e).alias("debt_to_equity"),
        ratio(e, l + e).alias("equity_share"),
        wc.alias("working_capital"),
        ratio(wc, a).alias("working_capital_to_assets"),
        ratio(a, l).alias("solvency"),
    )


def balance_sheet_ratios(wide: DataFrame) -> DataFrame:
    """Liquidity, leverage and capital-structure ratios per company-year."""
    return with_bs_ratios(wide).select(*CY, *BS_RATIO_COLUMNS)


def _points(value: Column, edges: list[tuple[float, int]], higher_is_better: bool = True) -> Column:
    e = None
    for edge, pts in edges:
        cond = value >= edge if higher_is_better else value <= edge
        e = F.when(cond, pts) if e is None else e.when(cond, pts)
    return F.when(value.isNull(), F.lit(None)).otherwise(e.otherwise(0)).cast("int")


# Points for the current ratio (>= edge) and the debt ratio (<= edge).
LIQUIDITY_POINTS = [(1.5, 100), (1.0, 70), (0.5, 40)]
DEBT_POINTS = [(0.3, 100), (0.5, 70), (0.7, 40)]
# Points for return on equity and net margin, in percent (>= edge).
ROE_POINTS = [(20, 100), (15, 80), (10, 60), (5, 40), (0, 20)]
MARGIN_POINTS = [(20, 100), (10, 70), (5, 50), (0, 30)]


def with_health(df: DataFrame) -> DataFrame:
    """Add liquidity and debt points, the health score and its grade."""
    lp = _points(F.col("current"), LIQUIDITY_POINTS)
    dp = _points(F.col("debt_ratio"), DEBT_POINTS, higher_is_better=False)
    d = df.select("*", lp.alias("liquidity_points"), dp.alias("debt_points"))
    d = d.select("*", _mean_non_null(F.col("liquidity_points"), F.col("debt_points")).alias("health_score"))
    return d.select("*", _grade(F.col("health_score")).alias("health_grade"))


def financial_health(bs_ratios: DataFrame) -> DataFrame:
    """Health score from the current ratio and the debt ratio, with its grade."""
    return with_health(bs_ratios).select(
        *CY, "liquidity_points", "debt_points", "health_score", F.col("health_grade").alias("grade")
    )


def with_profitability(df: DataFrame) -> DataFrame:
    """Add margins, returns, turnover and DuPont to a frame joining both statements.

    Missing statement values count as zero.
    """
    z = F.lit(0).cast(TOTAL)

    def c(n: str) -> Column:
        return F.coalesce(F.col(n), z)

    def zd(n: str) -> Column:
        return F.coalesce(F.col(n), F.lit(0.0))

    rev, ni, ebit, a, e, cl = c("net_revenue"), c("net_income"), c("ebit"), c("assets"), c("equity"), c("current_liabilities")
    others = [x for x in df.columns if x not in ("gross_margin", "operating_margin", "net_margin")]
    s = df.select(
        *others,
        zd("gross_margin").alias("gross_margin"),
        zd("operating_margin").alias("operating_margin"),
        zd("net_margin").alias("net_margin"),
        ebit.cast(TOTAL).alias("ebitda"),
        pct_or_zero(ebit, rev).alias("ebitda_margin"),
        pct(ni, a).alias("roa"),
        pct(ni, e).alias("roe"),
        pct(ebit, a - cl).alias("roic"),
        ratio(rev, a).alias("asset_turnover"),
        ratio(rev, e).alias("equity_turnover"),
        ratio(a, e).alias("equity_multiplier"),
    )
    return s.select(
        "*",
        (F.col("net_margin") / 100.0 * F.col("asset_turnover") * F.col("equity_multiplier") * 100.0).alias("dupont_roe"),
    )


def profitability_ratios(income: DataFrame, wide: DataFrame) -> DataFrame:
    """Margins, returns, turnover and DuPont per company-year.

    Full outer join of the two statements; a missing side counts as zeros.
    """
    i = income.select(*CY, "net_revenue", "net_income", "ebit", "gross_margin", "operating_margin", "net_margin")
    w = wide.select(*CY, "assets", "equity", "current_liabilities")
    return with_profitability(i.join(w, CY, "full")).select(*CY, *PROFIT_COLUMNS)


def with_profitability_grade(df: DataFrame) -> DataFrame:
    """Add ROE and margin points, the profitability score and its grade."""
    d = df.select(
        "*",
        _points(F.col("roe"), ROE_POINTS).alias("roe_points"),
        _points(F.col("net_margin"), MARGIN_POINTS).alias("margin_points"),
    )
    d = d.select("*", _mean_non_null(F.col("roe_points"), F.col("margin_points")).alias("profitability_score"))
    return d.select("*", _grade(F.col("profitability_score")).alias("profitability_grade"))


def profitability_grade(prof: DataFrame) -> DataFrame:
    """Profitability score from ROE and net margin, with its grade."""
    return with_profitability_grade(prof).select(
        *CY, "roe_points", "margin_points",
        F.col("profitability_score").alias("score"), F.col("profitability_grade").alias("grade"),
    )


def kanitz(wide: DataFrame, bs_ratios: DataFrame, prof: DataFrame, income: DataFrame, variant: str = "published") -> DataFrame:
    """Kanitz insolvency factor, zone and 0-100 score per company-year.

    ``published`` uses ROE and the quick ratio; ``roa_cogs`` uses ROA and
    (CA - cost)/CL.  Any null input gives a null factor.
    """
    w = wide.select(*CY, "current_assets", "long_term_receivables", "current_liabilities", "non_current_liabilities")
    r = bs_ratios.select(*CY, "quick", "current", "debt_to_equity")
    p = prof.select(*CY, "roe", "roa")
    j = w.join(r, CY).join(p, CY, "left")
    c = F.col
    general = ratio(c("current_assets") + c("long_term_receivables"), c("current_liabilities") + c("non_current_liabilities"))
    if variant == "published":
        ret, liq = c("roe"), c("quick")
    elif variant == "roa_cogs":
        j = j.join(income.select(*CY, "cost"), CY, "left")
        ret = c("roa")
        liq = ratio(c("current_assets") - c("cost"), c("current_liabilities"))
    else:
        raise ValueError(f"unknown Kanitz variant {variant!r}")
    f = 0.05 * (ret / 100.0) + 1.65 * general + 3.55 * liq - 1.06 * c("current") - 0.33 * c("debt_to_equity")
    out = j.select(*CY, F.lit(variant).alias("variant"), f.alias("factor"))
    fc = F.col("factor")
    zone = F.when(fc.isNull(), F.lit(None).cast("string")).when(fc > 0, "solvent").when(fc > -3, "grey").otherwise("insolvent")
    raw = F.when(fc >= 0, 50 + 10 * fc).when(fc >= -3, 50 + 8.33 * fc).otherwise(25 + 8.33 * (fc + 3))
    score = F.when(fc.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))
    return out.withColumn("zone", zone).withColumn("score", score)


def size_bands(wide: DataFrame, small: float = 1_000_000, medium: float = 10_000_000, min_members: int = 30) -> DataFrame:
    """Size band by assets and whether the band-year has enough peers."""
    a = F.col("assets")
    band = F.when(a <= small, "small").when(a <= medium, "medium").otherwise("large")
    d = wide.select(*CY, "assets", band.alias("band"))
    counts = d.groupBy("year", "band").agg(F.count(F.lit(1)).alias("members"))
    j = d.join(F.broadcast(counts), ["year", "band"])  # one row per year and band
    return j.select(*CY, "assets", "band", "members", (F.col("members") >= min_members).alias("usable"))


def benchmark_ratios(monthly: DataFrame) -> DataFrame:
    """Ten benchmark fractions per filing and sub-period from reference-coded components."""
    c = F.col
    L = c("current_liabilities") + c("non_current_liabilities")
    A = c("current_assets") + c("non_current_assets")
    ni = c("revenue") - c("cost") - c("expenses") + c("finance")
    return monthly.select(
        "filing_id", "sub_period", "company_id", "section", "division",
        ratio("current_assets", "current_liabilities").alias("current"),
        ratio(c("current_assets") + c("long_term_receivables"), L).alias("general"),
        ratio(L, A).alias("debt"),
        ratio(c("equity"), L).alias("equity_to_debt"),
        ratio(c("revenue"), A).alias("asset_turnover"),
        ratio(ni, c("revenue")).alias("net_margin"),
        ratio(ni, A).alias("roa"),
        ratio(ni, c("equity")).alias("roe"),
        ratio("fixed_assets", "equity").alias("fixed_to_equity"),
        ratio(c("fixed_assets"), c("equity") + c("non_current_liabilities")).alias("fixed_to_long_funds"),
    )


def coarse_ratios(totals: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Ratios from the five labelled totals of eligible filings, flagging extremes."""
    el = eligibility.where(F.col("eligible")).select("filing_id")
    t = totals.join(el, "filing_id", "left_semi")
    c = F.col
    rev_abs, exp_abs = F.abs(c("revenue")), F.abs(c("expense"))
    out = t.select(
        "filing_id",
        pct("liabilities", "assets").alias("debt"),
        pct("equity", "assets").alias("equity_share"),
        pct("result", "revenue").alias("margin"),
        pct("result", "assets").alias("roa"),
        pct("result", "equity").alias("roe"),
        pct(exp_abs, rev_abs).alias("expense_ratio"),
        ratio("assets", "liabilities").alias("liquidity_proxy"),
        ratio("liabilities", "equity").alias("debt_to_equity"),
        ratio("revenue", "assets").alias("asset_turnover"),
        ratio("assets", "equity").alias("leverage"),
        ratio("revenue", "liabilities").alias("revenue_to_liabilities"),
    )
    ext = (
        F.coalesce(F.abs(c("debt")) > 100, F.lit(False))
        | F.coalesce(F.abs(c("roe")) > 200, F.lit(False))
        | F.coalesce(F.abs(c("roa")) > 100, F.lit(False))
    )
    return out.withColumn("extreme", ext)
