"""Checks on the books: the accounting equation, nature agreement, roll-ups,
eligibility for peer analysis and the reports built on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.amounts import TOTAL, debit_signed, ratio, total
from ledgerlens.functions.joins import maybe_broadcast
from ledgerlens.functions.ranking import global_rank, top_k_ranked

# Tolerance presets of the equation check: (absolute, percent).
TOLERANCE_PRESETS = {
    "default": (0.0, 1.0),
    "absolute_1000": (1000.0, None),
    "absolute_100_or_0_01pct": (100.0, 0.01),
    "ten_pct": (0.0, 10.0),
}

# Presets compared side by side: (absolute, percent).
COMPARED_PRESETS = {
    "percent_1": (0.0, 1.0), "absolute_1000": (1000.0, None), "strict": (100.0, 0.01), "percent_10": (0.0, 10.0),
}

# Candidate tolerances, in percent, for the tolerance sweep.
SWEEP_TOLERANCES = (0.1, 0.5, 1.0, 2.0, 5.0, 10.0, 15.0, 20.0)


def with_equation(df: DataFrame, abs_tol: float = 0.0, pct_tol: float | None = 1.0) -> DataFrame:
    """Add gap_pct and valid to a frame holding assets and gap."""
    gap = F.col("gap")
    gap_pct = F.when(
        F.col("assets") != 0, F.abs(gap).cast("double") / F.abs(F.col("assets")).cast("double") * 100.0
    )
    d = df.select("*", gap_pct.alias("gap_pct"))
    valid = F.abs(gap) <= F.lit(abs_tol).cast(TOTAL)
    if pct_tol is not None:
        valid = valid | (F.col("gap_pct").isNotNull() & (F.col("gap_pct") <= F.lit(float(pct_tol))))
    return d.select("*", F.coalesce(valid, F.lit(False)).alias("valid"))


def check_equation(wide: DataFrame, abs_tol: float = 0.0, pct_tol: float | None = 1.0) -> DataFrame:
    """Assets = liabilities + equity per company-year under both tolerances.

    At zero assets the percent gap is null and only ``abs_tol`` applies.
    """
    base = wide.select("company_id", "year", "assets", "liabilities", "equity", "gap")
    return with_equation(base, abs_tol, pct_tol)


def equation_presets(wide: DataFrame) -> DataFrame:
    """The equation check of each company-year under every compared preset, and how many it passes."""
    checked = check_equation(wide)
    passes = {name: F.abs("gap") <= F.lit(a).cast(TOTAL) if p is None else
              (F.abs("gap") <= F.lit(a).cast(TOTAL)) | (F.coalesce("gap_pct", F.lit(float("inf"))) <= p)
              for name, (a, p) in COMPARED_PRESETS.items()}
    rows = checked.select("company_id", "year", "assets", "gap", "gap_pct",
                          *[F.coalesce(x, F.lit(False)).alias(n) for n, x in passes.items()])
    return rows.withColumn("passed", sum((F.col(n).cast("int") for n in passes), F.lit(0)))


def preset_pass_rates(presets: DataFrame) -> DataFrame:
    """Share of company-years that pass each preset, in percent."""
    return presets.agg(*[(F.avg(F.col(n).cast("int")) * 100).alias(n) for n in COMPARED_PRESETS])


def equation_summary(checked: DataFrame, classified: DataFrame) -> DataFrame:
    """One row: pass rate and the unclassified value as a share of assets.

    Both inputs are stacked and reduced by one global aggregate, so no join of
    the two sides is needed.
    """
    null_b = F.lit(None).cast("boolean")
    null_m = F.lit(None).cast(TOTAL)
    eq = checked.select(F.col("valid").alias("v"), F.abs("assets").cast(TOTAL).alias("a"), null_m.alias("u"))
    un = classified.where(F.col("class_code").isNull()).select(
        null_b.alias("v"), null_m.alias("a"), F.abs("debit_amount").cast(TOTAL).alias("u")
    )
    s = eq.unionByName(un).agg(
        F.count("v").alias("company_years"),
        F.count_if(F.col("v")).alias("valid_count"),
        F.count_if(~F.col("v")).alias("invalid_count"),
        F.sum("a").cast(TOTAL).alias("abs_assets"),
        F.coalesce(F.sum("u"), F.lit(0)).cast(TOTAL).alias("unclassified_value"),
    )
    return s.select(
        "company_years",
        "valid_count",
        "invalid_count",
        F.when(F.col("company_years") > 0, F.col("valid_count") / F.col("company_years") * 100.0).alias("pass_rate"),
        "unclassified_value",
        (ratio("unclassified_value", "abs_assets") * 100.0).alias("unclassified_share"),
    )


def worst_imbalances(checked: DataFrame, k: int = 10, by: str = "pct") -> DataFrame:
    """The k invalid company-years with the largest gap (percent or amount)."""
    bad = checked.where(~F.col("valid"))
    first = F.col("gap_pct").desc_nulls_last() if by == "pct" else F.abs(F.col("gap")).desc()
    order = [first, F.col("company_id").asc(), F.col("year").asc()]
    return top_k_ranked(bad, order, k).select("rank", "company_id", "year", "assets", "gap", "gap_pct")


def imbalance_severity(checked: DataFrame) -> DataFrame:
    """Count and mean absolute gap per amount band and per percent band."""
    a = F.abs(F.col("gap"))
    amount_band = (
        F.when(a <= 100, "le_100").when(a <= 1000, "le_1000").when(a <= 10000, "le_10000").otherwise("above")
    )
    p = F.col("gap_pct")
    pct_band = (
        F.when(p.isNull(), "no_assets").when(p <= 1, "le_1").when(p <= 5, "le_5").when(p <= 10, "le_10").otherwise("above")
    )
    tagged = checked.select(
        F.abs(F.col("gap")).cast("double").alias("abs_gap"),
        F.array(
            F.struct(F.lit("amount").alias("scale"), amount_band.alias("band")),
            F.struct(F.lit("pct").alias("scale"), pct_band.alias("band")),
        ).alias("bands"),
    ).select("abs_gap", F.explode("bands").alias("b"))
    g = tagged.groupBy(F.col("b.scale").alias("scale"), F.col("b.band").alias("band")).agg(
        F.count(F.lit(1)).alias("company_years"), F.avg("abs_gap").alias("mean_abs_gap")
    )
    w = Window.partitionBy("scale")
    return g.withColumn("share", F.col("company_years") / F.sum("company_years").over(w))


def tolerance_sweep(checked: DataFrame, tolerances=SWEEP_TOLERANCES) -> DataFrame:
    """Passing company-years and gap statistics at each candidate tolerance."""
    rows = checked.where(F.col("gap_pct").isNotNull()).select("gap_pct")
    tol = F.explode(F.array(*[F.lit(float(t)) for t in tolerances])).alias("tolerance_pct")
    x = rows.select("gap_pct", tol)
    passing = F.col("gap_pct") <= F.col("tolerance_pct")
    g = x.groupBy("tolerance_pct").agg(
        F.count_if(passing).alias("passing"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.when(passing, F.col("gap_pct"))).alias("gap_mean"),
        F.stddev_samp(F.when(passing, F.col("gap_pct"))).alias("gap_sd"),
        F.min(F.when(passing, F.col("gap_pct"))).alias("gap_min"),
        F.max(F.when(passing, F.col("gap_pct"))).alias("gap_max"),
    )
    # Keep every tolerance even when there are no rows at all.
    spine = checked.sparkSession.createDataFrame([(float(t),) for t in tolerances], "tolerance_pct double")
    g = spine.join(g, "tolerance_pct", "left")
    share = F.when(F.col("rows") > 0, F.col("passing") / F.col("rows") * 100.0)
    out = g.select(
        "tolerance_pct",
        F.coalesce(F.col("passing"), F.lit(0)).cast("bigint").alias("passing"),
        share.alias("share"),
        "gap_mean",
        F.when(F.col("passing") >= 2, F.col("gap_sd")).alias("gap_sd"),
        "gap_min",
        "gap_max",
    )
    w = Window.orderBy("tolerance_pct")
    first = F.min(F.when(F.col("share") >= 10, F.col("tolerance_pct"))).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return out.withColumn("first_to_admit_10pct", F.coalesce(F.col("tolerance_pct") == first, F.lit(False)))


def correction_candidates(checked: DataFrame) -> DataFrame:
    """Large company-years with 1% < gap <= 15%, ranked by |assets| / gap%."""
    c = checked.where(
        (F.col("gap_pct") > 1) & (F.col("gap_pct") <= 15) & (F.abs(F.col("assets")) >= 100000)
    )
    pr = F.abs(F.col("assets")).cast("double") / F.col("gap_pct")
    c = c.withColumn("priority", pr)
    ranked = global_rank(c, [F.col("priority").desc(), F.col("company_id").asc(), F.col("year").asc()])
    return ranked.select(
        "rank",
        "company_id",
        "year",
        "assets",
        "gap_pct",
        "priority",
        F.when(F.col("gap_pct") <= 2, "high").when(F.col("gap_pct") <= 5, "medium").otherwise("low").alias("potential"),
    )


def check_nature(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nature against class per account, and the inconsistency rate."""
    n, l1 = F.col("nature"), F.col("level1")
    agree = (
        F.when(F.col("class_code").isNull() | n.isNull(), F.lit(None).cast("boolean"))
        .when((n == "01") & (l1 == "1"), True)
        .when((n == "02") & (l1 == "2"), True)
        .when((n == "03") & (l1 == "3"), True)
        .when((n == "04") & l1.isin("4", "5", "6"), True)
        .otherwise(False)
    )
    rows = classes.select("filing_id", "code", "nature", "class_code", agree.alias("agrees"))
    rate = rows.agg(
        F.count_if(F.col("agrees") == F.lit(False)).alias("inconsistent"),
        F.count("agrees").alias("checked"),
    ).withColumn("inconsistency_rate", ratio("inconsistent", "checked"))
    return rows, rate


def _lines(bs_lines: DataFrame, is_lines: DataFrame) -> DataFrame:
    return bs_lines.dropDuplicates().withColumn("statement", F.lit("BS")).unionByName(
        is_lines.dropDuplicates().withColumn("statement", F.lit("IS"))
    )


def cross_statement_accounts(bs_lines: DataFrame, is_lines: DataFrame, filings: DataFrame, filing_rows: int) -> DataFrame:
    """Codes a company uses in both its balance sheet and its income statement."""
    lines = _lines(bs_lines, is_lines).where(F.col("code").isNotNull())
    f = maybe_broadcast(filings.select("filing_id", "company_id"), filing_rows, 48)
    j = lines.join(f, "filing_id")
    g = j.groupBy("company_id", "code").agg(
        F.array_sort(F.collect_set("statement")).alias("statements"),
        F.count_distinct("filing_id").alias("filings"),
        total(debit_signed("closing", "closing_dc")).alias("total"),
    )
    return g.where(F.size("statements") == 2)


def check_rollups(bs_lines: DataFrame, is_lines: DataFrame) -> DataFrame:
    """Each total line against the sum of its direct children (same filing and statement)."""
    lines = _lines(bs_lines, is_lines).withColumn("value", debit_signed("closing", "closing_dc"))
    kids = (
        lines.where(F.col("parent_code").isNotNull())
        .groupBy("statement", "filing_id", F.col("parent_code").alias("code"))
        .agg(F.count(F.lit(1)).cast("int").alias("children"), total("value").alias("children_sum"))
    )
    parents = (
        lines.where(F.col("code").isNotNull())
        .groupBy("statement", "filing_id", "code")
        .agg(total("value").alias("value"))
    )
    j = parents.join(kids, ["statement", "filing_id", "code"])
    gap = (F.col("value") - F.col("children_sum")).cast(TOTAL)
    return j.select(
        "statement", "filing_id", "code", "value", "children", "children_sum", gap.alias("gap"), (gap == 0).alias("ok")
    )


def filing_eligibility(totals: DataFrame, max_gap_pct: float = 10.0, min_assets: float = 10000.0) -> DataFrame:
    """Filings fit for ratio and peer analysis, with the first failing reason."""
    a, l, e = F.col("assets"), F.col("liabilities"), F.col("equity")
    gap_pct = F.when(
        (a != 0) & l.isNotNull() & e.isNotNull(),
        F.abs(a - l - e).cast("double") / F.abs(a).cast("double") * 100.0,
    )
    complete = a.isNotNull() & l.isNotNull() & e.isNotNull() & F.col("revenue").isNotNull() & F.col("expense").isNotNull()
    t = totals.withColumn("gap_pct", gap_pct)
    big = F.abs(a) >= min_assets
    ok_gap = F.col("gap_pct") <= max_gap_pct
    eligible = F.coalesce(complete & big & ok_gap, F.lit(False))
    reason = (
        F.when(eligible, F.lit(None).cast("string"))
        .when(~complete, "missing_total")
        .when(~big, "small_assets")
        .otherwise("gap")
    )
    return t.select("filing_id", "assets", "gap_pct", eligible.alias("eligible"), reason.alias("reason"))


def conforming_filings(bs_lines: DataFrame, reference_chart: DataFrame, min_share: float = 0.3, k: int = 1000) -> DataFrame:
    """Filings whose balance sheet codes most often match the standard chart."""
    ref = F.broadcast(
        reference_chart.where(F.col("statement") == "BS").select(F.col("code").alias("ref_code")).distinct()
    )
    codes = bs_lines.where(F.col("code").isNotNull()).select("filing_id", "code").distinct()
    j = codes.join(ref, codes["code"] == ref["ref_code"], "left")
    g = j.groupBy("filing_id").agg(
        F.count(F.lit(1)).alias("codes"), F.count("ref_code").alias("matched")
    ).withColumn("share", F.col("matched") / F.col("codes"))
    g = g.where(F.col("share") >= min_share)
    order = [F.col("share").desc(), F.col("codes").desc(), F.col("filing_id").asc()]
    return top_k_ranked(g, order, k).select("rank", "filing_id", "codes", "matched", "share")
