"""How companies use the standard chart: usage counts, balance sizes,
variability, near-universal accounts and account search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import TOTAL, debit_signed
from ledgerlens.functions.distinct import distinct_rows
from ledgerlens.functions.ranking import top_k_ranked


def account_usage(balances: DataFrame, year: int | None = None, min_companies: int = 5,
                  min_sum: float = 100_000, k: int = 200) -> DataFrame:
    """Per reference code: companies using it and the size of their latest balances."""
    b = balances.where(F.col("reference_code").isNotNull())
    y = F.expr("period div 100")
    if year is None:
        b = b.where(y == balances.select(F.max(y)).scalar())
    else:
        b = b.where(y == year)
    d = distinct_rows(b, at_most=balances.count()).withColumn("v", debit_signed("closing", "closing_dc"))
    per_slice = d.groupBy("company_id", "reference_code", "period_end", "filing_id", "sub_period").agg(
        F.sum("v").alias("v"))
    latest = per_slice.groupBy("company_id", "reference_code").agg(
        F.max(F.struct("period_end", "filing_id", "sub_period", "v")).alias("l"))
    v = F.col("l.v")
    g = latest.groupBy("reference_code").agg(
        F.count(F.lit(1)).alias("companies"),
        F.avg(F.abs(v).cast("double")).alias("mean_abs"),
        F.sum(F.abs(v)).cast(TOTAL).alias("sum_abs"),
        F.min(v).cast(TOTAL).alias("min_value"),
        F.max(v).cast(TOTAL).alias("max_value"),
    ).where((F.col("companies") >= min_companies) & (F.col("sum_abs") > min_sum))
    r = top_k_ranked(g, [F.col("companies").desc(), F.col("sum_abs").desc(), F.col("reference_code").asc()], k)
    return r.select("reference_code", "companies", "mean_abs", "sum_abs", "min_value", "max_value")


def account_usage_rollup(usage: DataFrame) -> DataFrame:
    """Usage totalled by first code character, by code depth and overall."""
    d = usage.select(
        F.substring("reference_code", 1, 1).alias("group_code"),
        F.size(F.split("reference_code", r"\.")).cast("int").alias("depth"),
        "companies", "sum_abs",
    )
    g = d.groupingSets([["group_code"], ["depth"], []], "group_code", "depth").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("companies").cast("bigint").alias("uses"),
        F.sum("sum_abs").cast(TOTAL).alias("balance"), F.grouping_id().alias("gid"),
    )
    label = F.when(F.col("gid") == 1, "group").when(F.col("gid") == 2, "depth").otherwise("all")
    return g.select(label.alias("grouping"), "group_code", "depth", "accounts", "uses", "balance")


def account_variability(usage: DataFrame, k: int = 20) -> DataFrame:
    """Reference codes whose latest balances spread most, relative to their mean size."""
    spread = F.when(F.col("mean_abs") != 0, (F.col("max_value") - F.col("min_value")).cast("double")
                    / F.col("mean_abs") * 100.0)
    d = usage.select("reference_code", "companies", spread.alias("spread_pct")).where(F.col("spread_pct").isNotNull())
    return top_k_ranked(d, [F.col("spread_pct").desc(), F.col("reference_code").asc()], k).select(
        "rank", "reference_code", "companies", "spread_pct")


def universal_accounts(usage: DataFrame, share: float = 0.8) -> DataFrame:
    """Reference codes used by at least ``share`` as many companies as the most used one."""
    top = usage.select(F.max("companies")).scalar()
    return usage.where(F.col("companies") >= share * top).select(
        "reference_code", "companies", (F.col("companies") / top).alias("relative"))


def search_accounts(accounts: DataFrame, filings: DataFrame, pattern: str, group: str | None = None,
                    depth: int | None = None, min_companies: int = 1) -> DataFrame:
    """Accounts whose name or code matches a case-insensitive pattern, with usage facets."""
    rx = "(?i)" + pattern
    d = distinct_rows(accounts.where(F.col("code").isNotNull()), at_most=accounts.count())
    m = d.where(F.col("code").rlike(rx) | F.coalesce(F.col("name").rlike(rx), F.lit(False)))
    j = m.join(filings.select("filing_id", "company_id"), "filing_id")
    g = j.groupBy("code", "name").agg(
        F.count_distinct("company_id").alias("companies"), F.count_distinct("filing_id").alias("filings"),
        F.min("depth").alias("depth"),
    ).where(F.col("companies") >= min_companies)
    if group is not None:
        g = g.where(F.substring("code", 1, 1) == group)
    if depth is not None:
        g = g.where(F.col("depth") == depth)
    return g.select("code", "name", "depth", "companies", "filings")
