"""Reports that follow a company's filings over time: years without a filing,
restated and rolled-forward balances, and changes of its warning signs.

Two filings are compared by sending the rows of both to the key of the later
one, so a comparison costs one aggregate by filing and account, not an outer
join of the ledgers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.amounts import TOTAL, debit_signed
from ledgerlens.functions.joins import maybe_broadcast
from ledgerlens.operators import prepare
from ledgerlens.plans import sql_common as S
from ledgerlens.plans.ledger import Ledger
from ledgerlens.sources.sinks import stored_by_year
from ledgerlens.sources.tables import load_tables

BOOKS = ("01", "02", "03")


def _year() -> Column:
    return F.expr("period div 100").cast("int").alias("year")


def _total(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def missing_filings(spark: SparkSession, path: str) -> DataFrame:
    """Years for which a company filed no main book although it had filed before."""
    filed = load_tables(spark, path).filings.where("book_id is null").select("company_id", _year()).distinct()
    following = F.lead("year").over(Window.partitionBy("company_id").orderBy("year"))
    last = F.coalesce(F.col("next_filed_year") - 1, filed.agg(F.max("year")).scalar())
    gaps = filed.withColumn("next_filed_year", following).withColumn("_last", last).where("_last > year")
    return gaps.select(
        "company_id", F.explode(F.sequence(F.col("year") + 1, F.col("_last"))).alias("year"),
        F.when(F.col("next_filed_year").isNull(), "stopped").otherwise("gap").alias("kind"),
        F.col("year").alias("last_filed_year"), "next_filed_year")


MISSING_FILINGS_SQL = """
WITH f AS (SELECT DISTINCT company_id, CAST(period // 100 AS INTEGER) AS year FROM filings WHERE book_id IS NULL),
y AS (SELECT CAST(unnest(range((SELECT min(year) FROM f), (SELECT max(year) FROM f) + 1)) AS INTEGER) AS year)
SELECT f.company_id, y.year, CASE WHEN max(f.year) > y.year THEN 'gap' ELSE 'stopped' END AS kind,
       max(f.year) FILTER (WHERE f.year < y.year) AS last_filed_year,
       min(f.year) FILTER (WHERE f.year > y.year) AS next_filed_year
FROM f, y GROUP BY f.company_id, y.year
HAVING min(f.year) < y.year AND count(*) FILTER (WHERE f.year = y.year) = 0
"""


def _roles(pairs: DataFrame) -> DataFrame:
    """``source, later, filing_id``: each filing whose rows a comparison needs, and the comparison's key."""
    both = F.array(F.struct(F.col("filing_id").alias("source"), F.lit(True).alias("later")),
                   F.struct(F.col("previous_filing_id").alias("source"), F.lit(False).alias("later")))
    return pairs.select("filing_id", F.explode(both).alias("_of")).select("filing_id", "_of.*")


def _for_pairs(rows: DataFrame, roles: DataFrame, bound: int) -> DataFrame:
    """``rows`` of every filing in ``roles``, under the key of the comparison that needs them."""
    return rows.withColumnRenamed("filing_id", "source").join(maybe_broadcast(roles, 2 * bound, 32), "source")


def restatement_audit(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """What each resubmitted filing changed against the version it replaced.

    The changes of single accounts are stored by year, in ``out`` if given.
    """
    led = Ledger.of(spark, path)
    versions = Window.partitionBy("company_id", "period", "book_id").orderBy("received_at", "filing_id")
    pairs = (led.t.filings.withColumn("previous_filing_id", F.lag("filing_id").over(versions))
             .where("previous_filing_id is not null")
             .select("filing_id", "previous_filing_id", "company_id", "period"))
    roles = _roles(pairs)
    compared = led.t.filings.join(roles.select(F.col("source").alias("filing_id")), "filing_id", "left_semi")
    ends = prepare.year_end_balances(led.t.balances, led.facts, compared, led.filing_rows).select(
        "filing_id", "code", "nature", "debit_amount")
    of = lambda c, later: F.max(F.when(F.col("later") == later, F.col(c)))
    changes = _for_pairs(ends, roles, led.filing_rows).groupBy("filing_id", "code").agg(
        of("debit_amount", False).alias("before"), of("debit_amount", True).alias("after"),
        of("nature", False).alias("nature_before"), of("nature", True).alias("nature_after"))
    changes = stored_by_year(changes.join(pairs.select("filing_id", _year()), "filing_id"), path, "restated-accounts", out)

    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    sums = changes.groupBy("filing_id").agg(
        F.count_if(F.col("before").isNull()).alias("added"), F.count_if(F.col("after").isNull()).alias("removed"),
        F.count_if(F.col("before") != F.col("after")).alias("changed"),
        F.count_if(F.col("before") == F.col("after")).alias("unchanged"),
        F.sum(F.abs(zero("after") - zero("before"))).alias("restated"),
        F.sum(F.when(F.col("nature_before").isin(*BOOKS), F.col("before"))).alias("gap_before"),
        F.sum(F.when(F.col("nature_after").isin(*BOOKS), F.col("after"))).alias("gap_after"))
    found = pairs.join(sums, "filing_id", "left")
    return found.select(
        "filing_id", "previous_filing_id", "company_id", "period",
        *[zero(c).cast("long").alias(c) for c in ("added", "removed", "changed", "unchanged")],
        *[zero(c).cast(TOTAL).alias(c) for c in ("restated", "gap_before", "gap_after")],
        (F.abs(zero("gap_after")) < F.abs(zero("gap_before"))).alias("closer"))


#: Year-end rows of every filing, current or replaced.
ALL_YEAR_ENDS = S.YEB.replace("cur", "filings").replace("yeb", "every")

RESTATEMENT_AUDIT_SQL = S.with_ctes(S.ACC, ALL_YEAR_ENDS) + """
, v AS (SELECT filing_id, company_id, period, lag(filing_id) OVER (PARTITION BY company_id, period, book_id
                                                                 ORDER BY received_at, filing_id) AS prev FROM filings),
p AS (SELECT * FROM v WHERE prev IS NOT NULL),
a AS (SELECT p.filing_id, e.code, e.debit_amount AS x, e.nature FROM p JOIN every e ON e.filing_id = p.filing_id),
b AS (SELECT p.filing_id, e.code, e.debit_amount AS x, e.nature FROM p JOIN every e ON e.filing_id = p.prev),
c AS (SELECT filing_id, code, a.x AS after, b.x AS before, a.nature AS na, b.nature AS nb
      FROM a FULL JOIN b USING (filing_id, code)),
g AS (SELECT filing_id, count(*) FILTER (WHERE before IS NULL) AS added, count(*) FILTER (WHERE after IS NULL) AS removed,
             count(*) FILTER (WHERE before <> after) AS changed, count(*) FILTER (WHERE before = after) AS unchanged,
             sum(abs(coalesce(after, 0) - coalesce(before, 0))) AS restated,
             coalesce(sum(before) FILTER (WHERE nb IN ('01', '02', '03')), 0) AS gap_before,
             coalesce(sum(after) FILTER (WHERE na IN ('01', '02', '03')), 0) AS gap_after FROM c GROUP BY filing_id)
SELECT p.filing_id, p.prev AS previous_filing_id, p.company_id, p.period, coalesce(added, 0) AS added,
       coalesce(removed, 0) AS removed, coalesce(changed, 0) AS changed, coalesce(unchanged, 0) AS unchanged,
       coalesce(restated, 0) AS restated, coalesce(gap_before, 0) AS gap_before, coalesce(gap_after, 0) AS gap_after,
       coalesce(abs(gap_after) < abs(gap_before), false) AS closer
FROM p LEFT JOIN g USING (filing_id)
"""


def opening_continuity(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Whether each balance sheet account opens at the amount it closed at in the filing before.

    Broken accounts are stored by year, in ``out`` if given.
    """
    led = Ledger.of(spark, path)
    before = Window.partitionBy("company_id", "book_id").orderBy("period")
    pairs = (led.current.withColumn("previous_filing_id", F.lag("filing_id").over(before))
             .withColumn("previous_period", F.lag("period").over(before)).where("previous_filing_id is not null")
             .select("filing_id", "previous_filing_id", "company_id", "period", "previous_period"))
    first = led.t.balances.groupBy("filing_id").agg(F.min("sub_period").alias("sub_period"))
    opened = (led.t.balances.join(maybe_broadcast(first, led.filing_rows, 16), ["filing_id", "sub_period"], "left_semi")
              .groupBy("filing_id", "code").agg(F.max(debit_signed("opening", "opening_dc")).alias("opening"))
              .join(led.facts.where("has_leaf").select("filing_id", "code"), ["filing_id", "code"], "left_semi"))
    closed = led.year_end.select("filing_id", "code", F.col("debit_amount").alias("closing"))
    roles = _roles(pairs)
    later, earlier = roles.where("later"), roles.where("not later")
    parts = [_for_pairs(opened, later, led.filing_rows), _for_pairs(closed, earlier, led.filing_rows),
             _for_pairs(led.facts.select("filing_id", "code", "nature"), roles, led.filing_rows)]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    accounts = rows.groupBy("filing_id", "code").agg(
        F.max("opening").alias("opening"), F.max("closing").alias("closing"), F.min("nature").alias("nature"))
    accounts = accounts.where(F.coalesce("opening", "closing").isNotNull() & F.col("nature").isin(*BOOKS))
    change = (F.coalesce("opening", F.lit(0)) - F.coalesce("closing", F.lit(0))).alias("change")
    accounts = stored_by_year(accounts.select("*", change).join(pairs.select("filing_id", _year()), "filing_id"),
                              path, "rolled-accounts")
    broken = F.col("change") != 0
    stored_by_year(accounts.where(broken), path, "broken-openings", out)

    sums = accounts.groupBy("filing_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(broken).alias("broken"),
        F.count_if(broken & F.col("opening").isNull()).alias("vanished"),
        F.count_if(broken & F.col("closing").isNull()).alias("appeared"),
        F.sum(F.abs("change")).alias("break_amount"), F.sum("change").alias("net_break"))
    kinds = {c: "long" for c in ("accounts", "broken", "vanished", "appeared")} | {"break_amount": TOTAL, "net_break": TOTAL}
    return pairs.join(sums, "filing_id", "left").select(
        *pairs.columns, *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in kinds.items()])


OPENING_CONTINUITY_SQL = S.with_ctes(S.CURRENT, S.ACC, S.YEB) + f"""
, p AS (SELECT * FROM (SELECT filing_id, company_id, period, lag(filing_id) OVER w AS prev, lag(period) OVER w AS pp
                     FROM cur WINDOW w AS (PARTITION BY company_id, book_id ORDER BY period)) x WHERE prev IS NOT NULL),
f AS (SELECT filing_id, min(sub_period) AS sp FROM balances GROUP BY filing_id),
o AS (SELECT DISTINCT b.filing_id, b.code, {S.debit('b.opening', 'b.opening_dc')} AS opening
      FROM balances b JOIN f ON b.filing_id = f.filing_id AND b.sub_period = f.sp
      JOIN acc a ON a.filing_id = b.filing_id AND a.code = b.code AND a.has_leaf),
x AS (SELECT p.filing_id, o.code, o.opening FROM p JOIN o ON o.filing_id = p.filing_id),
y AS (SELECT p.filing_id, e.code, e.debit_amount AS closing FROM p JOIN yeb e ON e.filing_id = p.prev),
n AS (SELECT p.filing_id, a.code, min(a.nature) AS nature FROM p JOIN acc a ON a.filing_id IN (p.filing_id, p.prev)
      GROUP BY ALL),
c AS (SELECT filing_id, code, opening, closing, coalesce(opening, 0) - coalesce(closing, 0) AS d
      FROM x FULL JOIN y USING (filing_id, code) JOIN n USING (filing_id, code) WHERE nature IN ('01', '02', '03')),
g AS (SELECT filing_id, count(*) AS accounts, count(*) FILTER (WHERE d <> 0) AS broken,
             count(*) FILTER (WHERE d <> 0 AND opening IS NULL) AS vanished,
             count(*) FILTER (WHERE d <> 0 AND closing IS NULL) AS appeared, sum(abs(d)) AS break_amount, sum(d) AS net_break
      FROM c GROUP BY filing_id)
SELECT p.filing_id, p.prev AS previous_filing_id, p.company_id, p.period, p.pp AS previous_period,
       coalesce(accounts, 0) AS accounts, coalesce(broken, 0) AS broken, coalesce(vanished, 0) AS vanished,
       coalesce(appeared, 0) AS appeared, coalesce(break_amount, 0) AS break_amount, coalesce(net_break, 0) AS net_break
FROM p LEFT JOIN g USING (filing_id)
"""


def warning_signs() -> dict[str, tuple[Column, Column]]:
    """Whether each sign shows in a row of the company profile, and the value behind it."""
    c = F.col
    return {"liquidity": (c("current") < 0.5, c("current")), "debt": (c("debt_ratio") > 0.8, c("debt_ratio")),
            "margin": (c("net_margin") < -10, c("net_margin")), "roa": (c("roa") < -10, c("roa")),
            "roe": (c("roe") < -20, c("roe")), "equation": (~c("valid"), c("gap_pct"))}


def warning_changes(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Warning signs that a company newly shows, still shows or has cleared since the year before, stored by year."""
    signs = F.array(*[F.struct(F.lit(name).alias("sign"), F.coalesce(shown, F.lit(False)).alias("shown"),
                               value.cast("double").alias("value")) for name, (shown, value) in warning_signs().items()])
    rows = Ledger.of(spark, path).profile.select("company_id", "year", F.explode(signs).alias("_s")).select(
        "company_id", "year", "_s.*")
    years = Window.partitionBy("company_id", "sign").orderBy("year")
    last = F.lag(F.struct("year", "shown", "value")).over(years)
    known = rows.withColumn("_last", last).withColumn("_last", F.when(F.col("_last.year") == F.col("year") - 1, F.col("_last")))
    was = F.coalesce("_last.shown", F.lit(False))
    status = F.when(F.col("shown") & was, "continuing").when(F.col("shown"), "new").when(was, "cleared")
    found = known.select("company_id", "year", "sign", status.alias("status"), "value",
                         F.col("_last.value").alias("previous_value")).where("status is not null")
    return stored_by_year(found, path, "warning-changes", out)


WARNING_CHANGES_SQL = S.with_ctes(*S.SCORES) + """
, s AS (
  SELECT company_id, year, 'liquidity' AS sign, coalesce("current" < 0.5, false) AS shown, "current" AS value FROM profile
  UNION ALL SELECT company_id, year, 'debt', coalesce(debt_ratio > 0.8, false), debt_ratio FROM profile
  UNION ALL SELECT company_id, year, 'margin', coalesce(net_margin < -10, false), net_margin FROM profile
  UNION ALL SELECT company_id, year, 'roa', coalesce(roa < -10, false), roa FROM profile
  UNION ALL SELECT company_id, year, 'roe', coalesce(roe < -20, false), roe FROM profile
  UNION ALL SELECT company_id, year, 'equation', coalesce(NOT valid, false), gap_pct FROM profile)
SELECT n.company_id, n.year, n.sign,
       CASE WHEN NOT n.shown THEN 'cleared' WHEN coalesce(b.shown, false) THEN 'continuing' ELSE 'new' END AS status,
       n.value, b.value AS previous_value
FROM s n LEFT JOIN s b ON b.company_id = n.company_id AND b.sign = n.sign AND b.year = n.year - 1
WHERE n.shown OR b.shown
"""
