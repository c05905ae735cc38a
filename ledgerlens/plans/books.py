"""Reports on how far a company's books can be trusted: reported statements
against the ledger, sign conventions, first digits of booked amounts, and the
mapping of accounts to the standard chart.
"""

from __future__ import annotations

from math import log10

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import TOTAL, clean_flag, debit_signed
from ledgerlens.functions.joins import RowBound, maybe_broadcast
from ledgerlens.operators import prepare
from ledgerlens.plans import sql_common as S
from ledgerlens.plans.ledger import Ledger
from ledgerlens.sources.sinks import export_csv, new_result_dir, stored_by_year

ACCOUNT = ["filing_id", "code"]


def reconcile_statements(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Each current filing's reported statements against its own ledger balances.

    Stored by year; filings that do not agree are exported as CSV.
    """
    led = Ledger.of(spark, path)
    v, nature = F.col("debit_amount"), F.col("nature")
    ledger = led.year_end.groupBy("filing_id").agg(
        F.sum(F.when(nature == "01", v)).alias("ledger_assets"),
        F.sum(F.when(nature.isin("02", "03"), -v)).alias("ledger_funding"),
        F.sum(F.when(nature == "04", -v)).alias("ledger_result"))
    details = lambda t: t.where("is_detail").dropDuplicates()
    amount, side = debit_signed("closing", "closing_dc"), clean_flag("side")
    sheet = details(led.t.bs_lines).groupBy("filing_id").agg(
        F.sum(F.when(side == "A", amount)).alias("filed_assets"), F.sum(F.when(side == "P", -amount)).alias("filed_funding"))
    income = details(led.t.is_lines).groupBy("filing_id").agg(F.sum(-amount).alias("filed_result"))
    joined = led.current.select("filing_id", "company_id", "year")
    for part in (ledger, sheet, income):
        joined = joined.join(part, "filing_id", "left")
    columns, agrees = [], F.lit(True)
    for name in ("assets", "funding", "result"):
        booked, filed = F.coalesce(f"ledger_{name}", F.lit(0)).cast(TOTAL), F.col(f"filed_{name}").cast(TOTAL)
        gap = (filed - booked).cast(TOTAL)
        columns += [booked.alias(f"ledger_{name}"), filed.alias(f"filed_{name}"), gap.alias(f"{name}_gap")]
        agrees = agrees & F.coalesce(F.abs(gap) * 100 <= F.abs(booked), F.lit(False))
    target = out or new_result_dir(spark, "reconciled", path)
    found = stored_by_year(joined.select("filing_id", "company_id", "year", *columns, agrees.alias("agrees")),
                           path, "reconciled", f"{target}/filings")
    export_csv(found.where("not agrees"), f"{target}/disagreeing_csv")
    return found


RECONCILE_STATEMENTS_SQL = S.with_ctes(S.CURRENT, S.ACC, S.YEB) + f"""
, l AS (SELECT filing_id, sum(debit_amount) FILTER (WHERE nature = '01') AS a,
             -sum(debit_amount) FILTER (WHERE nature IN ('02', '03')) AS f, -sum(debit_amount) FILTER (WHERE nature = '04') AS r
      FROM yeb GROUP BY filing_id),
b AS (SELECT filing_id, sum(v) FILTER (WHERE s = 'A') AS a, -sum(v) FILTER (WHERE s = 'P') AS f FROM (
        SELECT filing_id, upper(trim(side)) AS s, {S.debit('closing', 'closing_dc')} AS v
        FROM (SELECT DISTINCT * FROM bs_lines WHERE is_detail) d) x GROUP BY filing_id),
i AS (SELECT filing_id, -sum({S.debit('closing', 'closing_dc')}) AS r FROM (SELECT DISTINCT * FROM is_lines WHERE is_detail) d
      GROUP BY filing_id),
j AS (SELECT c.filing_id, c.company_id, c.year, coalesce(l.a, 0) AS la, b.a AS fa, coalesce(l.f, 0) AS lf, b.f AS ff,
             coalesce(l.r, 0) AS lr, i.r AS fr
      FROM cur c LEFT JOIN l USING (filing_id) LEFT JOIN b USING (filing_id) LEFT JOIN i USING (filing_id))
SELECT filing_id, company_id, year, la AS ledger_assets, fa AS filed_assets, fa - la AS assets_gap,
       lf AS ledger_funding, ff AS filed_funding, ff - lf AS funding_gap, lr AS ledger_result, fr AS filed_result,
       fr - lr AS result_gap,
       coalesce(abs(fa - la) * 100 <= abs(la) AND abs(ff - lf) * 100 <= abs(lf) AND abs(fr - lr) * 100 <= abs(lr), false) AS agrees
FROM j
"""


def sign_convention_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Year-end totals of each filing under each sign convention, and which one balances its books best."""
    led = Ledger.of(spark, path)
    rows = prepare.year_end_balances(led.t.balances, led.facts, led.current, led.filing_rows, keep_closing=True)
    c, flag, nature = F.col("closing"), F.col("closing_flag"), F.col("nature")
    signed = {
        "debit_or_credit": F.when(flag == "D", c).otherwise(-c),
        "unknown_zero": F.col("debit_amount"),
        "unknown_kept": F.when(flag == "C", -c).otherwise(c),
        "nature": F.when(nature == "01", c).otherwise(-c),
    }
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast(TOTAL)
    sums = rows.groupBy("filing_id").agg(*[
        F.struct(F.lit(name).alias("convention"), total(F.when(nature == "01", v)).alias("assets"),
                 total(F.when(nature.isin("02", "03"), -v)).alias("liabilities_equity")).alias(name)
        for name, v in signed.items()])
    gap = lambda s: (s["assets"] - s["liabilities_equity"]).cast(TOTAL)
    least = F.least(*[F.abs(gap(F.col(name))) for name in signed])
    found = sums.select("filing_id", least.alias("_least"), F.explode(F.array(*signed)).alias("_c"))
    return found.select("filing_id", "_c.*", gap(F.col("_c")).alias("gap"),
                        (F.abs(gap(F.col("_c"))) == F.col("_least")).alias("best"))


SIGN_CONVENTION_COMPARISON_SQL = S.with_ctes(S.CURRENT, S.ACC, S.YEB) + """
, r AS (SELECT DISTINCT y.filing_id, y.code, y.nature, b.closing AS c, coalesce(upper(trim(b.closing_dc)), '') AS f
      FROM yeb y JOIN balances b ON b.filing_id = y.filing_id AND b.code = y.code AND b.sub_period = y.sub_period),
s AS (SELECT filing_id, nature, 'debit_or_credit' AS convention, CASE WHEN f = 'D' THEN c ELSE -c END AS v FROM r
      UNION ALL SELECT filing_id, nature, 'unknown_zero', CASE f WHEN 'D' THEN c WHEN 'C' THEN -c ELSE 0 END FROM r
      UNION ALL SELECT filing_id, nature, 'unknown_kept', CASE f WHEN 'C' THEN -c ELSE c END FROM r
      UNION ALL SELECT filing_id, nature, 'nature', CASE nature WHEN '01' THEN c ELSE -c END FROM r),
t AS (SELECT filing_id, convention, coalesce(sum(v) FILTER (WHERE nature = '01'), 0) AS assets,
             coalesce(-sum(v) FILTER (WHERE nature IN ('02', '03')), 0) AS liabilities_equity FROM s GROUP BY ALL)
SELECT *, assets - liabilities_equity AS gap,
       abs(assets - liabilities_equity) = min(abs(assets - liabilities_equity)) OVER (PARTITION BY filing_id) AS best
FROM t
"""


def leading_digit_test(spark: SparkSession, path: str) -> DataFrame:
    """First digits of each company's booked amounts against Benford's law."""
    led = Ledger.of(spark, path)
    booked = led.t.balances.groupBy(*ACCOUNT, "sub_period").agg(F.max("debits").alias("debits"), F.max("credits").alias("credits"))
    leaf = led.facts.where("has_leaf").select(*ACCOUNT)
    filings = maybe_broadcast(led.current.select("filing_id", "company_id", "year"), led.filing_rows, 64)
    first = lambda c: F.regexp_extract(F.col(c).cast("string"), "[1-9]", 0)
    digits = booked.join(leaf, ACCOUNT, "left_semi").join(filings, "filing_id").select(
        "company_id", "year", first("debits").alias("_d"), first("credits").alias("_c"))
    counts = digits.groupBy("company_id", "year").agg(F.array(*[
        F.count_if(F.col("_d") == str(i)) + F.count_if(F.col("_c") == str(i)) for i in range(1, 10)]).alias("digit_counts"))
    n = sum((F.col("digit_counts")[i] for i in range(9)), F.lit(0)).cast("long")
    counts = counts.withColumn("amounts", n).where("amounts > 0")
    off = [(F.col("digit_counts")[i - 1] / F.col("amounts") - log10(1 + 1 / i), log10(1 + 1 / i)) for i in range(1, 10)]
    return counts.select(
        "company_id", "year", "amounts", "digit_counts",
        (sum((F.abs(d) for d, _ in off), F.lit(0.0)) / 9).alias("mean_deviation"),
        (F.col("amounts") * sum((d * d / e for d, e in off), F.lit(0.0))).alias("chi_square"))


LEADING_DIGIT_TEST_SQL = S.with_ctes(S.CURRENT, S.ACC) + """
, b AS (SELECT DISTINCT * FROM balances),
a AS (SELECT c.company_id, c.year, unnest([b.debits, b.credits]) AS amount FROM b JOIN cur c USING (filing_id)
      JOIN acc ON acc.filing_id = b.filing_id AND acc.code = b.code AND acc.has_leaf),
d AS (SELECT company_id, year, CAST(regexp_extract(CAST(amount AS VARCHAR), '[1-9]') AS INTEGER) AS digit
      FROM a WHERE amount <> 0),
k AS (SELECT company_id, year, unnest(range(1, 10)) AS digit FROM (SELECT DISTINCT company_id, year FROM d) x),
n AS (SELECT k.company_id, k.year, k.digit, count(d.digit) AS c, sum(count(d.digit)) OVER (PARTITION BY k.company_id, k.year) AS n,
             log10(1 + 1.0 / k.digit) AS e FROM k LEFT JOIN d USING (company_id, year, digit) GROUP BY k.company_id, k.year, k.digit)
SELECT company_id, year, CAST(max(n) AS BIGINT) AS amounts, list(c ORDER BY digit) AS digit_counts,
       sum(abs(c / n - e)) / 9 AS mean_deviation, max(n) * sum((c / n - e) * (c / n - e) / e) AS chi_square
FROM n GROUP BY company_id, year
"""


def repair_reference_mapping(spark: SparkSession, path: str, out: str | None = None, agreed: float = 0.7) -> DataFrame:
    """Standard codes of all accounts, with missing ones filled from what other filers call by the same name.

    Stored by year; mappings that most filers contradict are exported as CSV for review.
    """
    led = Ledger.of(spark, path)
    known = led.t.reference_chart.select(F.col("code").alias("reference_code")).distinct()
    filed = (led.t.balances.join(maybe_broadcast(known, RowBound(known).rows, 48), "reference_code", "left_semi")
             .select(*ACCOUNT, "sub_period", "reference_code").distinct().groupBy(*ACCOUNT, "reference_code").count()
             .groupBy(*ACCOUNT).agg(F.min(F.struct(-F.col("count"), "reference_code")).alias("_f"))
             .select(*ACCOUNT, F.col("_f.reference_code").alias("filed_code")))
    names = led.classes.select(*ACCOUNT, "norm_name", F.coalesce("nature", F.lit("")).alias("nature"))
    rows = led.year_end.select(*ACCOUNT, "company_id", "year").join(filed, ACCOUNT, "left").join(names, ACCOUNT, "left")
    votes = rows.where("filed_code is not null and norm_name is not null").select(
        "norm_name", "nature", "filed_code", "company_id").distinct()
    voters = votes.groupBy("norm_name", "nature").agg(F.count_distinct("company_id").alias("voters"))
    consensus = (votes.groupBy("norm_name", "nature", "filed_code").count().groupBy("norm_name", "nature")
                 .agg(F.min(F.struct((-F.col("count")).alias("less"), "filed_code")).alias("_v")).join(voters, ["norm_name", "nature"])
                 .select("norm_name", "nature", F.col("_v.filed_code").alias("consensus_code"),
                         (-F.col("_v.less") / F.col("voters")).alias("share")))
    sure = F.coalesce(F.col("share") >= agreed, F.lit(False))
    status = (F.when(sure & F.col("filed_code").isNull(), "filled")
              .when(sure & (F.col("filed_code") != F.col("consensus_code")), "doubtful")
              .when(F.col("filed_code").isNull(), "open").otherwise("kept"))
    repaired = rows.join(consensus, ["norm_name", "nature"], "left").withColumn("status", status).select(
        *ACCOUNT, "company_id", "year", "filed_code", "consensus_code", "share", "status",
        F.when(F.col("status") == "filled", F.col("consensus_code")).otherwise(F.col("filed_code")).alias("final_code"))
    target = out or new_result_dir(spark, "mapping", path)
    found = stored_by_year(repaired, path, "mapping", f"{target}/accounts")
    export_csv(found.where("status = 'doubtful'"), f"{target}/doubtful_csv")
    return found


REPAIR_REFERENCE_MAPPING_SQL = S.with_ctes(S.CURRENT, S.ACC, S.YEB, S.TAX, S.RULES) + """
, m AS (SELECT filing_id, code, reference_code AS ref, count(*) AS n FROM (SELECT DISTINCT * FROM balances) b
      WHERE reference_code IN (SELECT code FROM reference_chart) GROUP BY ALL),
f AS (SELECT filing_id, code, ref FROM m QUALIFY row_number() OVER (PARTITION BY filing_id, code ORDER BY n DESC, ref) = 1),
a AS (SELECT y.filing_id, y.code, y.company_id, y.year, f.ref, r.norm_name, coalesce(r.nature, '') AS nature
      FROM yeb y LEFT JOIN f USING (filing_id, code) LEFT JOIN rules r USING (filing_id, code)),
v AS (SELECT norm_name, nature, ref, count(DISTINCT company_id) AS n FROM a
      WHERE ref IS NOT NULL AND norm_name IS NOT NULL GROUP BY ALL),
w AS (SELECT norm_name, nature, count(DISTINCT company_id) AS n FROM a WHERE ref IS NOT NULL GROUP BY ALL),
c AS (SELECT v.norm_name, v.nature, v.ref AS consensus, v.n * 1.0 / w.n AS share FROM v JOIN w USING (norm_name, nature)
      QUALIFY row_number() OVER (PARTITION BY v.norm_name, v.nature ORDER BY v.n DESC, v.ref) = 1),
s AS (SELECT a.*, consensus, share, CASE WHEN share >= 0.7 AND ref IS NULL THEN 'filled'
             WHEN share >= 0.7 AND ref <> consensus THEN 'doubtful' WHEN ref IS NULL THEN 'open' ELSE 'kept' END AS status
      FROM a LEFT JOIN c USING (norm_name, nature))
SELECT filing_id, code, company_id, year, ref AS filed_code, consensus AS consensus_code, share, status,
       CASE WHEN status = 'filled' THEN consensus ELSE ref END AS final_code
FROM s
"""
