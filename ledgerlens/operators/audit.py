"""Audit and sector analytics over the company panel.

The panel is one row per company-year; every report here is a grouped
aggregate, a window over the panel, or a distributed top-k of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.amounts import TOTAL, ratio
from ledgerlens.functions.ranking import top_k_ranked

CY = ["company_id", "year"]
PANEL_MEASURES = ["net_revenue", "net_income", "current", "debt_ratio", "net_margin", "roa", "roe"]

# Alarm conditions per ratio: (comparison, threshold); suspects are ordered worst first.
SUSPECT_RULES = {
    "current": ("<", 0.5),
    "debt_ratio": (">", 0.8),
    "net_margin": ("<", -10.0),
    "roa": ("<", -10.0),
    "roe": ("<", -20.0),
}

# Ideal ranges (inclusive) of the ratios compared with their sector mean.
IDEAL_RANGES = {
    "current": (1.0, 2.0),
    "debt_ratio": (0.0, 0.5),
    "net_margin": (5.0, 100.0),
    "roa": (5.0, 100.0),
    "roe": (10.0, 100.0),
}


def company_panel(profile: DataFrame, companies: DataFrame, risk: DataFrame) -> DataFrame:
    """Company-years with positive assets, registry data, key measures and risk score."""
    reg = companies.groupBy("company_id", F.expr("period div 100").cast("int").alias("year")).agg(
        F.max(F.struct("filing_id", "name", "state", "section", "division", "is_large")).alias("r")
    )
    rs = risk.groupBy("company_id", F.expr("period div 100").cast("int").alias("year")).agg(
        F.max(F.struct("period", "score", "evidence_count", "risk_class")).alias("k")
    )
    p = profile.where(F.col("assets") > 0)
    j = p.join(reg, CY, "left").join(rs, CY, "left")
    zero_m = F.lit(0).cast(TOTAL)
    measures = []
    for m in PANEL_MEASURES:
        z = zero_m if m in ("net_revenue", "net_income") else F.lit(0.0)
        measures.append(F.coalesce(F.col(m), z).alias(m))
    return j.select(
        *CY,
        F.col("r.name").alias("name"), F.col("r.state").alias("state"), F.col("r.section").alias("section"),
        F.col("r.division").alias("division"), F.col("r.is_large").alias("is_large"),
        "assets", "liabilities", "equity", *measures,
        F.coalesce(F.col("k.score"), F.lit(0.0)).alias("score"),
        F.coalesce(F.col("k.evidence_count"), F.lit(0)).alias("evidence_count"),
        F.col("k.risk_class").alias("risk_class"),
    )


def newest_year(panel: DataFrame) -> Column:
    """The panel's newest year as a scalar subquery."""
    return panel.select(F.max("year")).scalar()


def population_overview(companies: DataFrame) -> DataFrame:
    """Distinct companies, filings, periods, sectors and states: overall and per year."""
    d = companies.dropDuplicates().withColumn("year", F.expr("period div 100").cast("int"))
    g = d.groupingSets([[], ["year"]], "year").agg(
        F.count_distinct("company_id").alias("companies"),
        F.count_distinct("filing_id").alias("filings"),
        F.count_distinct("period").alias("periods"),
        F.count_distinct("section").alias("sections"),
        F.count_distinct("state").alias("states"),
        F.max("period").alias("newest_period"),
        F.grouping_id().alias("gid"),
    )
    return g.select(F.when(F.col("gid") == 1, "all").otherwise("year").alias("grouping"), "year", "companies",
                    "filings", "periods", "sections", "states", "newest_period")


def company_history(panel: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Latest registry data and yearly series per company (series are bounded by the years)."""
    p = panel if ids is None else panel.where(F.col("company_id").isin(*ids))
    g = p.groupBy("company_id").agg(
        F.max(F.struct("year", "name", "state", "section")).alias("latest"),
        F.array_sort(F.collect_list(F.struct("year", "assets", "net_income", "score"))).alias("s"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )
    return g.select(
        "company_id", F.col("latest.name").alias("name"), F.col("latest.state").alias("state"),
        F.col("latest.section").alias("section"), "first_year", "last_year",
        F.transform("s", lambda x: x["year"]).alias("years"),
        F.transform("s", lambda x: x["assets"]).alias("assets"),
        F.transform("s", lambda x: x["net_income"]).alias("net_income"),
        F.transform("s", lambda x: x["score"]).alias("scores"),
    )


def _year_rows(panel: DataFrame, year: int | None) -> DataFrame:
    if year is None:
        return panel.where(F.col("year") == F.lit(newest_year(panel)))
    return panel.where(F.col("year") == year)


def sector_averages(panel: DataFrame, year: int | None = None, k: int = 50) -> DataFrame:
    """Company count and seven means per sector for one year; the k largest sectors."""
    p = _year_rows(panel, year).where(F.col("section").isNotNull())
    g = p.groupBy("section").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg(F.col("assets").cast("double")).alias("mean_assets"),
        F.avg(F.col("net_revenue").cast("double")).alias("mean_revenue"),
        F.avg(F.col("net_income").cast("double")).alias("mean_net_income"),
        F.avg("current").alias("mean_current"),
        F.avg("debt_ratio").alias("mean_debt_ratio"),
        F.avg("roe").alias("mean_roe"),
        F.avg("score").alias("mean_score"),
    )
    r = top_k_ranked(g, [F.col("companies").desc(), F.col("section").asc()], k)
    return r.select("rank", "section", "companies", "mean_assets", "mean_revenue", "mean_net_income", "mean_current",
                    "mean_debt_ratio", "mean_roe", "mean_score")


def sector_leaders(panel: DataFrame, year: int | None = None, k: int = 200) -> DataFrame:
    """Each sector's k largest companies by assets in one year (window-group limit per sector)."""
    p = _year_rows(panel, year).where(F.col("section").isNotNull())
    w = Window.partitionBy("section").orderBy(F.col("assets").desc(), F.col("company_id").asc())
    r = p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select("section", F.col("rank").cast("int").alias("rank"), "company_id", "name", "assets", "score",
                    "risk_class")


def sector_benchmark(panel: DataFrame, min_n: int = 3) -> DataFrame:
    """Per section, division and year: eight means and counts of large and high-risk companies."""
    g = panel.groupBy("section", "division", "year").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg(F.col("assets").cast("double")).alias("mean_assets"),
        F.avg(F.col("net_revenue").cast("double")).alias("mean_revenue"),
        F.avg(F.col("net_income").cast("double")).alias("mean_net_income"),
        F.avg("current").alias("mean_current"),
        F.avg("debt_ratio").alias("mean_debt_ratio"),
        F.avg("net_margin").alias("mean_net_margin"),
        F.avg("roe").alias("mean_roe"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("is_large") == F.lit(True)).alias("large_companies"),
        F.count_if(F.col("risk_class").isin("high", "critical")).alias("high_risk_companies"),
    )
    return g.where(F.col("companies") >= min_n)


def sector_trends(panel: DataFrame, k: int = 5) -> DataFrame:
    """Yearly count, revenue and mean score of the k sections largest in the newest year."""
    newest = _year_rows(panel, None).where(F.col("section").isNotNull())
    counts = newest.groupBy("section").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_ranked(counts, [F.col("n").desc(), F.col("section").asc()], k).select("section")
    p = panel.join(F.broadcast(top), "section")  # at most k rows
    return p.groupBy("section", "year").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("net_revenue").cast(TOTAL).alias("total_revenue"),
        F.avg("score").alias("mean_score"),
    )


def risk_by_group(panel: DataFrame, by: str = "state", min_n: int = 10) -> DataFrame:
    """Mean score, companies, evidence and high-risk share by state or sector, ranked."""
    g = panel.groupBy(F.col(by).alias("group_value")).agg(
        F.count_distinct("company_id").alias("companies"),
        F.avg("score").alias("mean_score"),
        F.sum("evidence_count").cast("bigint").alias("evidence_total"),
        F.avg(F.coalesce(F.col("risk_class").isin("high", "critical"), F.lit(False)).cast("double")).alias(
            "high_risk_share"),
    ).where(F.col("companies") >= min_n)
    w = Window.orderBy(F.col("mean_score").desc(), F.col("group_value").asc_nulls_first())
    # One row per state or sector: a bounded set ranked in one window.
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def risk_composition(risk: DataFrame) -> DataFrame:
    """Share of each risk class, mean score components and share with evidence, plus a total row."""
    d = risk.dropDuplicates()
    g = d.rollup("risk_class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg("equation_score").alias("mean_equation"),
        F.avg("evidence_score").alias("mean_evidence"),
        F.avg("financial_score").alias("mean_financial"),
        F.avg((F.col("evidence_count") > 0).cast("double")).alias("with_evidence_share"),
        F.grouping_id().alias("gid"),
    )
    total = F.sum(F.when(F.col("gid") == 1, F.col("rows"))).over(Window.partitionBy(F.lit(1)))
    return g.select(
        F.when(F.col("gid") == 1, "total").otherwise("class").alias("grouping"), "risk_class", "rows",
        (F.col("rows") / total).alias("share"), "mean_score", "mean_equation", "mean_evidence", "mean_financial",
        "with_evidence_share",
    )


def sector_risk_rollup(panel: DataFrame) -> DataFrame:
    """Companies and assets at total, section, and section-by-risk-class level for the newest year."""
    p = _year_rows(panel, None)
    g = p.rollup("section", "risk_class").agg(
        F.count_distinct("company_id").alias("companies"),
        F.sum("assets").cast(TOTAL).alias("assets"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 3, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return g.select(level.cast("int").alias("level"), "section", "risk_class", "companies", "assets")


def portfolio_kpis(panel: DataFrame) -> DataFrame:
    """Headline figures of the newest year."""
    p = _year_rows(panel, None)
    return p.groupBy("year").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("assets").cast(TOTAL).alias("total_assets"),
        F.sum("net_revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("net_income").cast(TOTAL).alias("total_net_income"),
        F.avg("current").alias("mean_current"),
        F.avg("debt_ratio").alias("mean_debt_ratio"),
        F.avg("roe").alias("mean_roe"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("is_large") == F.lit(True)).alias("large"),
        F.count_if(F.col("risk_class").isin("high", "critical")).alias("high_risk"),
        F.count_if(F.col("net_income") > 0).alias("profitable"),
        F.count_if(F.col("net_income") < 0).alias("loss_making"),
    )


def balance_composition(wide: DataFrame) -> DataFrame:
    """Split of the newest year's assets and funding into their parts, with shares per side."""
    w = wide.where(F.col("year") == F.lit(wide.select(F.max("year")).scalar()))
    parts = [("assets", "current_assets"), ("assets", "non_current_assets"), ("funding", "current_liabilities"),
             ("funding", "non_current_liabilities"), ("funding", "equity")]
    s = w.agg(*[F.sum(c).cast(TOTAL).alias(c) for _, c in parts])
    rows = s.select(F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.lit(c).alias("component"), F.col(c).alias("amount")) for side, c in parts
    ])).alias("x")).select("x.*")
    share = ratio("amount", F.sum("amount").over(Window.partitionBy("side")))
    return rows.select("side", "component", "amount", share.alias("share"))


def priority_expr(score: Column, assets: Column) -> Column:
    big = assets >= 100_000_000
    return (
        F.when((score >= 7) & big, 1).when((score >= 7) | big, 2).when(score >= 5, 3).when(score >= 3, 4).otherwise(5)
    )


def audit_order() -> list[Column]:
    return [F.col("priority").asc(), F.col("score").desc(), F.col("assets").desc(), F.col("company_id").asc()]


def audit_priority(panel: DataFrame, k: int = 500, min_score: float = 3, state: str | None = None) -> DataFrame:
    """Newest-year companies ranked for audit by priority, score and size (filters before the limit)."""
    p = _year_rows(panel, None).where(F.col("score") >= min_score)
    if state is not None:
        p = p.where(F.col("state") == state)
    p = p.withColumn("priority", priority_expr(F.col("score"), F.col("assets")).cast("int"))
    r = top_k_ranked(p, audit_order(), k)
    return r.select("rank", "company_id", "name", "state", "section", "assets", "score", "evidence_count",
                    "risk_class", "priority")


def audit_watchlist(panel: DataFrame, k: int = 50) -> DataFrame:
    """Newest-year companies with any warning sign, in audit priority order."""
    c1 = F.col("score") >= 3
    c2 = F.col("evidence_count") >= 2
    c3 = F.col("current") < 0.5
    c4 = (F.col("net_income") < 0) & (F.col("assets") > 50_000_000)
    p = _year_rows(panel, None).where(c1 | c2 | c3 | c4)
    signals = c1.cast("int") + c2.cast("int") + c3.cast("int") + c4.cast("int")
    p = p.withColumn("priority", priority_expr(F.col("score"), F.col("assets")).cast("int")).withColumn(
        "signals", signals.cast("int"))
    r = top_k_ranked(p, audit_order(), k)
    return r.select("rank", "company_id", "assets", "score", "evidence_count", "current", "net_income", "priority",
                    "signals")


def _sector_mean(metric: str) -> Column:
    return F.avg(metric).over(Window.partitionBy("section", "year"))


def ratio_suspects(panel: DataFrame, metric: str = "current", k: int = 100) -> DataFrame:
    """Company-years with an alarming ratio and their distance from the whole-sector mean."""
    op, thr = SUSPECT_RULES[metric]
    p = panel.withColumn("sector_mean", _sector_mean(metric))
    cond = F.col(metric) < thr if op == "<" else F.col(metric) > thr
    s = p.where(cond).select(F.lit(metric).alias("metric"), "company_id", "year", "section",
                             F.col(metric).alias("value"), "sector_mean")
    first = F.col("value").asc() if op == "<" else F.col("value").desc()
    r = top_k_ranked(s, [first, F.col("company_id").asc(), F.col("year").asc()], k)
    return r.select("metric", "rank", "company_id", "year", "section", "value", "sector_mean",
                    (F.col("value") - F.col("sector_mean")).alias("distance"))


def peer_deviation(panel: DataFrame) -> DataFrame:
    """Deviation of five ratios from their sector mean with a status against ideal ranges."""
    metrics = list(IDEAL_RANGES)
    means = panel.select(*CY, "section", *metrics, *[_sector_mean(m).alias(f"_m_{m}") for m in metrics])
    rows = means.select(*CY, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"_m_{m}").alias("sector_mean"),
                 F.lit(IDEAL_RANGES[m][0]).alias("lo"), F.lit(IDEAL_RANGES[m][1]).alias("hi"))
        for m in metrics
    ])).alias("x")).select(*CY, "x.*")
    v, sm = F.col("value"), F.col("sector_mean")
    dev = F.when(sm != 0, (v - sm) / F.abs(sm) * 100.0)
    status = (
        F.when((v == 0) & (sm == 0), "no_data")
        .when((v >= F.col("lo")) & (v <= F.col("hi")), "normal")
        .when(F.abs(dev) > 50, "anomalous")
        .when(F.abs(dev) > 25, "attention")
        .otherwise("slight")
    )
    m = F.greatest(v, sm, F.col("hi"))
    return rows.select(
        *CY, "metric", "value", "sector_mean", dev.alias("deviation_pct"), status.alias("status"),
        F.when(m <= 0, 50.0).otherwise(v / m * 100.0).alias("company_scaled"),
        F.when(m <= 0, 50.0).otherwise(sm / m * 100.0).alias("sector_scaled"),
    )
