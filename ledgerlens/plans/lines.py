"""Reports and jobs over filed statement lines: the labelling cascade, its
steps, the standard-chart flags and the structural classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import TOTAL, debit_signed
from ledgerlens.functions.text import normalize_text
from ledgerlens.operators import cascade, encoding, prepare
from ledgerlens.operators.taxonomy import TaxonomyIndex
from ledgerlens.plans import sql_common as S
from ledgerlens.plans.ledger import Ledger
from ledgerlens.sources.sinks import new_result_dir, write_table
from ledgerlens.sources.tables import load_tables

LINE_KEY = cascade.LINE_KEY


def _unified(led: Ledger) -> DataFrame:
    return cascade.unify_statement_lines(led.t.bs_lines, led.t.is_lines, led.t.filings, led.facts, led.filing_rows)


def unify_statement_lines(spark: SparkSession, path: str) -> DataFrame:
    """Distinct BS and IS lines with the filer and the account nature."""
    return _unified(Ledger.of(spark, path))


_UNIFY = S.with_ctes(S.ACC) + """
, l AS (SELECT DISTINCT *, 'BS' AS statement FROM bs_lines UNION ALL SELECT DISTINCT *, 'IS' FROM is_lines),
unified AS (
  SELECT l.statement, l.filing_id, f.company_id, f.state, l.period, l.code, l.parent_code, l.name, l.depth,
         l.is_detail, l.side, l.opening, l.opening_dc, l.closing, l.closing_dc, a.nature
  FROM l JOIN filings f USING (filing_id) LEFT JOIN acc a ON a.filing_id = l.filing_id AND a.code = l.code
  WHERE NOT (l.code IS NULL OR trim(l.code) = '' OR upper(trim(l.code)) = 'NULL')
    AND NOT (l.opening = 0 AND l.closing = 0)
)"""

UNIFY_STATEMENT_LINES_SQL = _UNIFY + "\nSELECT * FROM unified"


def cross_evidence_level1(spark: SparkSession, path: str) -> DataFrame:
    """First-level group of each line from its side and nature, with a confidence."""
    return cascade.cross_evidence_level1(_unified(Ledger.of(spark, path)))


CROSS_EVIDENCE_LEVEL1_SQL = _UNIFY + """
, g AS (
  SELECT statement, filing_id, code, side, nature,
         CASE WHEN statement = 'BS' THEN
                CASE WHEN side IS NULL THEN CASE nature WHEN '01' THEN 'asset' WHEN '02' THEN 'liability'
                                                        WHEN '03' THEN 'equity' END
                     WHEN side = 'A' THEN 'asset'
                     WHEN side = 'P' THEN CASE WHEN nature = '03' THEN 'equity' ELSE 'liability' END END
              ELSE CASE WHEN side = 'R' THEN 'revenue' WHEN side = 'D' THEN 'expense' END END AS group1,
         coalesce(CASE WHEN statement = 'BS' THEN (side = 'A' AND nature = '01') OR (side = 'P' AND nature IN ('02', '03'))
                       ELSE side IN ('R', 'D') AND nature = '04' END, false) AS agree
  FROM unified
)
SELECT statement, filing_id, code, side, nature, group1,
       CASE WHEN group1 IS NULL THEN 'low' WHEN agree THEN 'very_high'
            WHEN side IS NULL AND statement = 'BS' THEN 'high' ELSE 'medium' END AS confidence
FROM g
"""


def _exact(led: Ledger) -> DataFrame:
    return cascade.match_exact_code(_unified(led), led.t.reference_chart)


def match_exact_code(spark: SparkSession, path: str) -> DataFrame:
    """Lines matched to the standard chart by identical code in the same statement."""
    return _exact(Ledger.of(spark, path)).select(*LINE_KEY, "matched_code", "score", "method")


_EXACT = _UNIFY + """
, ref AS (SELECT DISTINCT statement, code FROM reference_chart),
ex AS (SELECT u.*, r.code AS matched_code, CASE WHEN r.code IS NOT NULL THEN 1.0 END AS score,
              CASE WHEN r.code IS NOT NULL THEN 'exact' END AS method
       FROM unified u LEFT JOIN ref r ON r.statement = u.statement AND r.code = u.code)"""

MATCH_EXACT_CODE_SQL = _EXACT + "\nSELECT statement, filing_id, code, matched_code, CAST(score AS DOUBLE) AS score, method FROM ex"


def _prefix(led: Ledger) -> DataFrame:
    return cascade.match_code_prefix(_exact(led), led.t.reference_chart)


def match_code_prefix(spark: SparkSession, path: str) -> DataFrame:
    """Remaining lines matched by the longest shared code prefix (7, 5 or 3 characters)."""
    return _prefix(Ledger.of(spark, path)).select(*LINE_KEY, "matched_code", "score", "method")


def _prefix_join(n: int) -> str:
    return f"""LEFT JOIN (SELECT statement, substr(code, 1, {n}) AS p, min(code) AS m FROM ref WHERE length(code) >= {n}
                GROUP BY ALL) p{n} ON p{n}.statement = e.statement AND length(e.code) >= {n}
                AND p{n}.p = substr(e.code, 1, {n})"""


_PREFIX = _EXACT + f"""
, px AS (
  SELECT e.*, coalesce(e.matched_code, p7.m, p5.m, p3.m) AS m2,
         CASE WHEN e.matched_code IS NOT NULL THEN e.score WHEN p7.m IS NOT NULL THEN 0.7
              WHEN p5.m IS NOT NULL THEN 0.5 WHEN p3.m IS NOT NULL THEN 0.3 END AS s2,
         CASE WHEN e.matched_code IS NOT NULL THEN e.method
              WHEN coalesce(p7.m, p5.m, p3.m) IS NOT NULL THEN 'prefix' END AS meth2
  FROM ex e {_prefix_join(7)} {_prefix_join(5)} {_prefix_join(3)}
)"""

MATCH_CODE_PREFIX_SQL = _PREFIX + """
SELECT statement, filing_id, code, m2 AS matched_code, CAST(s2 AS DOUBLE) AS score, meth2 AS method FROM px"""


def _inherited(led: Ledger) -> DataFrame:
    return cascade.inherit_from_parent(_prefix(led))


def inherit_from_parent(spark: SparkSession, path: str) -> DataFrame:
    """Unmatched lines take their parent line's match within the same filing."""
    return _inherited(Ledger.of(spark, path)).select(*LINE_KEY, "parent_code", "matched_code", "score", "method")


_INHERIT = _PREFIX + """
, par AS (SELECT statement, filing_id, code AS pc, min(m2) AS pm FROM px WHERE m2 IS NOT NULL GROUP BY ALL),
inh AS (
  SELECT x.*, CASE WHEN x.m2 IS NULL AND p.pm IS NOT NULL THEN p.pm ELSE x.m2 END AS m3,
         CASE WHEN x.m2 IS NULL AND p.pm IS NOT NULL THEN NULL ELSE x.s2 END AS s3,
         CASE WHEN x.m2 IS NULL AND p.pm IS NOT NULL THEN 'parent' ELSE x.meth2 END AS meth3
  FROM px x LEFT JOIN par p ON p.statement = x.statement AND p.filing_id = x.filing_id AND p.pc = x.parent_code
)"""

INHERIT_FROM_PARENT_SQL = _INHERIT + """
SELECT statement, filing_id, code, parent_code, m3 AS matched_code, CAST(s3 AS DOUBLE) AS score, meth3 AS method FROM inh"""


def keyword_priority_lines(spark: SparkSession, path: str) -> DataFrame:
    """Still-unmatched lines classified by the last dictionary rule whose word occurs in the name."""
    led = Ledger.of(spark, path)
    return cascade.keyword_priority(_inherited(led), led.rules)


KEYWORD_PRIORITY_LINES_SQL = _INHERIT.replace("WITH RECURSIVE ", "WITH RECURSIVE " + """dict AS (
  SELECT position, target_code,
         list_filter(list_transform(include, lambda w: """ + S.norm("w") + """), lambda w: w IS NOT NULL) AS inc
  FROM dictionaries),""", 1) + f"""
, o AS (SELECT statement, filing_id, code, {S.norm('name')} AS norm_name,
               row_number() OVER () AS rid FROM inh WHERE m3 IS NULL),
hit AS (SELECT o.rid, d.position, d.target_code,
               row_number() OVER (PARTITION BY o.rid ORDER BY d.position DESC) AS rn
        FROM o JOIN dict d ON len(list_filter(d.inc, lambda w: contains(o.norm_name, w))) > 0)
SELECT o.statement, o.filing_id, o.code, o.norm_name, h.target_code AS class_code,
       CAST(h.position AS INTEGER) AS rule_position, CASE WHEN h.position IS NOT NULL THEN 0.8 END AS confidence
FROM o LEFT JOIN (SELECT * FROM hit WHERE rn = 1) h USING (rid)
"""


def _cascade(led: Ledger) -> DataFrame:
    return cascade.classify_cascade(_unified(led), led.t.reference_chart, led.rules, led.tax)


def first_word_classification(spark: SparkSession, path: str) -> DataFrame:
    """Remaining lines classed by the first word of their name among the leaves their nature or side allows."""
    led = Ledger.of(spark, path)
    c = _cascade(led)
    return c.where(F.col("method") == "first_word").select(*LINE_KEY, "class_code", "score")


def fallback_classification(spark: SparkSession, path: str) -> DataFrame:
    """Lines no other step decided, given a generic class from nature, statement and depth."""
    led = Ledger.of(spark, path)
    c = _cascade(led)
    return c.where(F.col("method") == "fallback").select(*LINE_KEY, "class_code", "score")


def classify_cascade(spark: SparkSession, path: str) -> DataFrame:
    """Every filed line labelled by layered evidence, with method, score and level-1 group."""
    return _cascade(Ledger.of(spark, path))


def label_reference_chart(spark: SparkSession, path: str) -> DataFrame:
    """Taxonomy class of every standard-chart node by its most specific mapped prefix."""
    led = Ledger.of(spark, path)
    return cascade.label_reference_chart(led.t.reference_chart, led.tax)


def reference_match_flags(spark: SparkSession, path: str) -> DataFrame:
    """How each filed line's code relates to the standard charts."""
    t = load_tables(spark, path)
    return cascade.reference_match_flags(t.bs_lines, t.is_lines, t.reference_chart)


REFERENCE_MATCH_FLAGS_SQL = """
WITH l AS (SELECT DISTINCT 'BS' AS statement, filing_id, code FROM bs_lines WHERE code IS NOT NULL
           UNION SELECT DISTINCT 'IS', filing_id, code FROM is_lines WHERE code IS NOT NULL),
r AS (SELECT DISTINCT statement AS rs, code AS rc FROM reference_chart),
m AS (SELECT l.*, r.rs, r.rc FROM l LEFT JOIN r ON l.code = r.rc OR starts_with(l.code, r.rc || '.'))
SELECT statement, filing_id, code,
       coalesce(bool_or(rs = 'BS' AND rc = code), false) AS in_bs, coalesce(bool_or(rs = 'IS' AND rc = code), false) AS in_is,
       coalesce(bool_or(rs = 'BS'), false) AS prefix_bs, coalesce(bool_or(rs = 'IS'), false) AS prefix_is,
       substr(arg_max(rc, length(rc)) FILTER (WHERE rs = statement), 1, 1) AS probable_group
FROM m GROUP BY statement, filing_id, code
"""


# ---- structural classification -------------------------------------------------

def structural_classes(accounts: DataFrame, tax: TaxonomyIndex) -> DataFrame:
    """Classes from code shape, nature and depth; level 3 from name keywords scoped to the level-2 class."""
    facts = prepare.account_facts(accounts)
    names = accounts.where(F.col("code").isNotNull()).groupBy("filing_id", "code").agg(F.min("name").alias("name"))
    d = facts.join(names, ["filing_id", "code"], "left")
    code, nat, depth = F.col("code"), F.col("nature"), F.col("depth")
    digit = F.substring(code, 1, 1)
    parts = F.split(code, r"\.")
    second = F.when(F.size(parts) >= 2, F.element_at(parts, 2)).when(code.rlike("^[0-9]{3,}$"), F.substring(code, 2, 2))
    lvl1 = (
        F.when(nat.isin("01", "02", "03"), F.when(nat == "01", "1").when(nat == "02", "2").otherwise("3"))
        .when(digit.isin("1", "2"), digit)
    )
    conf = (
        F.when(lvl1.isNull(), F.lit(None)).when(nat.isin("01", "02") & (depth == 1), 0.95)
        .when(nat.isin("01", "02", "03"), 0.85).when(digit.isin("1", "2", "3"), 0.80)
    )
    lvl2 = (
        F.when((lvl1 == "2") & (second == "03"), "3")
        .when(lvl1.isin("1", "2") & second.isin("01", "02"), F.concat(lvl1, F.lit("."), second))
    )
    lvl1 = F.when(lvl2 == "3", "3").otherwise(lvl1)
    norm = normalize_text("name")

    def scoped(parent: Column) -> Column:
        e = None
        for p in sorted({n.parent for n in tax.leaves() if n.parent}):
            kids = [n for n in tax.leaves() if n.parent == p]
            arr = F.array(*[F.struct(F.lit(-n.position).alias("neg"), F.lit(n.code).alias("code"),
                                     F.array(*[F.lit(k) for k in n.keywords]).cast("array<string>").alias("kw"))
                            for n in kids])
            best = F.array_max(F.filter(F.transform(arr, lambda x: F.struct(
                F.size(F.filter(x["kw"], lambda k: F.instr(norm, k) > 0)).alias("h"), x["neg"].alias("neg"),
                x["code"].alias("code"))), lambda s: s["h"] > 0))
            e = F.when(parent == p, best["code"]) if e is None else e.when(parent == p, best["code"])
        return e

    l3 = scoped(lvl2)
    cls = F.coalesce(l3, lvl2, lvl1)
    method = F.when(l3.isNotNull(), "scoped_pattern").when(lvl2.isNotNull(), "code_shape").when(
        lvl1.isNotNull(), "nature_or_digit")
    return d.select("filing_id", "code", lvl1.alias("level1"), lvl2.alias("level2"), l3.alias("level3"),
                    cls.alias("class_code"), method.alias("method"), conf.alias("confidence"))


def structural_classification(spark: SparkSession, path: str) -> DataFrame:
    """Accounts classified from code shape, nature and depth, refined by scoped name patterns."""
    led = Ledger.of(spark, path)
    return structural_classes(led.t.accounts, led.tax)


def structural_coverage_report(spark: SparkSession, path: str) -> DataFrame:
    """Per year: complete filings, structurally classified closing balances by level, and equation results."""
    led = Ledger.of(spark, path)
    t = led.t
    bs_n = t.bs_lines.groupBy("filing_id").agg(F.count(F.lit(1)).alias("n"))
    is_n = t.is_lines.groupBy("filing_id").agg(F.count(F.lit(1)).alias("n"))
    complete = t.filings.select("filing_id").join(bs_n, "filing_id", "left_semi").join(is_n, "filing_id", "left_semi")
    leaves = prepare.account_facts(t.accounts).where("has_leaf").select("filing_id", "code")
    closing = prepare.closing_balances(t.balances, led.filing_rows).join(complete, "filing_id", "left_semi").join(
        leaves, ["filing_id", "code"], "left_semi")
    cls = structural_classes(t.accounts, led.tax)
    j = closing.dropDuplicates().join(cls, ["filing_id", "code"], "left").withColumn(
        "v", debit_signed("closing", "closing_dc"))
    per_filing = j.groupBy("filing_id", F.expr("period div 100").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("level1").isNotNull()).alias("level1"),
        F.count_if(F.col("level2").isNotNull()).alias("level2"),
        F.count_if(F.col("level3").isNotNull()).alias("level3"),
        F.sum(F.when(F.col("level1") == "1", F.col("v"))).cast(TOTAL).alias("assets"),
        (-F.sum(F.when(F.col("level1").isin("2", "3"), F.col("v")))).cast(TOTAL).alias("liabilities_equity"),
    )
    gap = F.abs(F.coalesce("assets", F.lit(0)) - F.coalesce("liabilities_equity", F.lit(0)))
    ok = F.coalesce(gap <= 1000, F.lit(False))
    return per_filing.groupBy("year").agg(
        F.count(F.lit(1)).alias("complete_filings"),
        F.sum("rows").alias("balance_rows"),
        (F.sum("level1") / F.sum("rows")).alias("level1_share"),
        (F.sum("level2") / F.sum("rows")).alias("level2_share"),
        (F.sum("level3") / F.sum("rows")).alias("level3_share"),
        F.count_if(ok).alias("balanced_filings"),
    )


def cascade_line_classification_of(led: Ledger) -> DataFrame:
    """One row per distinct line key with its label, the filing's balance check and a training flag."""
    lines = _unified(led)
    # Of lines that share a key the best-scored label stands for all; ties go to the smallest.
    best = F.struct(*[F.col(c) for c in ("score", "evidence", "group1", "matched_code", "class_code", "method")])
    labels = _cascade(led).groupBy(*LINE_KEY).agg(F.min_by(best, F.struct(-F.coalesce("score", F.lit(0)), best)).alias("b"))
    labels = labels.select(*LINE_KEY, "b.*")
    vals = lines.where(F.col("is_detail") == F.lit(True)).join(labels.select(*LINE_KEY, "class_code"), LINE_KEY)
    v = debit_signed("closing", "closing_dc")
    root = F.substring("class_code", 1, 1)
    eq = vals.groupBy("filing_id").agg(
        F.sum(F.when((F.col("statement") == "BS") & (root == "1"), v)).cast(TOTAL).alias("a"),
        (-F.sum(F.when((F.col("statement") == "BS") & root.isin("2", "3"), v))).cast(TOTAL).alias("le"),
    ).select("filing_id", F.coalesce(
        F.abs(F.coalesce("a", F.lit(0)) - F.coalesce("le", F.lit(0))).cast("double")
        / F.abs(F.col("a")).cast("double") * 100.0 <= 10.0, F.lit(False)).alias("balanced"))
    year = lines.select(*LINE_KEY, F.expr("period div 100").cast("int").alias("year")).groupBy(*LINE_KEY).agg(
        F.min("year").alias("year"))
    out = labels.join(year, LINE_KEY).join(eq, "filing_id", "left")
    lvl = led.tax.level_expr("class_code")
    trusted = F.coalesce(F.col("balanced"), F.lit(False)) & (F.col("score") >= 0.8) & F.coalesce(lvl >= 2, F.lit(False))
    return out.select(*LINE_KEY, "year", "group1", "matched_code", "class_code", "method", "score",
                      F.coalesce("balanced", F.lit(False)).alias("balanced"), trusted.alias("training"))



LINE_FEATURES = ["statement", "bs_side", "is_side", "nature", "is_detail", "is_leaf", "first_digit", "group1"]


def line_features(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """The categorical features of each filed line, as text, with the line's year."""
    leaf = accounts.groupBy("filing_id", "code").agg(F.max("is_leaf").alias("is_leaf"))
    side = lambda statement: F.when(F.col("statement") == statement, F.col("side"))
    known = lines.join(leaf, ["filing_id", "code"], "left").select(
        F.expr("period div 100").cast("int").alias("year"), "statement", side("BS").alias("bs_side"), side("IS").alias("is_side"),
        F.coalesce("nature", F.lit("00")).alias("nature"), F.col("is_detail").cast("string").alias("is_detail"),
        F.col("is_leaf").cast("string").alias("is_leaf"), F.regexp_extract("code", "^[0-9]", 0).alias("first_digit"),
        cascade.cross_evidence()[0].alias("group1"))
    return known.select("year", *(F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("unknown")).alias(c) for c in LINE_FEATURES))


def encode_features(spark: SparkSession, path: str, saved: str | None = None) -> DataFrame:
    """Number the features' values on past years, save the map, and number the newest year's lines by it.

    One row for each feature and value: its lines in past years and in the newest, and its number.
    """
    led = Ledger.of(spark, path)
    rows = line_features(_unified(led), led.t.accounts)
    newest = rows.agg(F.max("year")).first()[0]
    values = encoding.feature_values(rows, LINE_FEATURES, ["year"])
    saved = saved or new_result_dir(spark, "value-map", path)
    write_table(encoding.learn_value_map(values.where(F.col("year") < newest)), saved)
    is_new = F.col("year") == newest
    counts = values.groupBy("feature", "value").agg(F.count_if(~is_new).alias("past_lines"), F.count_if(is_new).alias("new_lines"))
    numbered = encoding.number_values(counts, spark.read.schema("feature string, value string, index int").parquet(saved))
    return numbered.select("feature", "value", "past_lines", "new_lines", "index")


ENCODE_FEATURES_SQL = _UNIFY + """
, leaf AS (SELECT filing_id, code, bool_or(is_leaf) AS is_leaf FROM accounts GROUP BY ALL),
x AS (SELECT u.*, leaf.is_leaf, u.period // 100 = (SELECT max(period // 100) FROM unified) AS is_new,
             CASE WHEN statement = 'IS' THEN CASE side WHEN 'R' THEN 'revenue' WHEN 'D' THEN 'expense' END
                  WHEN side = 'A' OR side IS NULL AND nature = '01' THEN 'asset'
                  WHEN side = 'P' AND nature IS DISTINCT FROM '03' OR side IS NULL AND nature = '02' THEN 'liability'
                  WHEN side = 'P' OR side IS NULL AND nature = '03' THEN 'equity' END AS group1
      FROM unified u LEFT JOIN leaf ON leaf.filing_id = u.filing_id AND leaf.code = u.code),
v AS (
  SELECT is_new, 'statement' AS feature, statement AS value FROM x
  UNION ALL SELECT is_new, 'bs_side', CASE WHEN statement = 'BS' THEN side END FROM x
  UNION ALL SELECT is_new, 'is_side', CASE WHEN statement = 'IS' THEN side END FROM x
  UNION ALL SELECT is_new, 'nature', coalesce(nature, '00') FROM x
  UNION ALL SELECT is_new, 'is_detail', CAST(is_detail AS VARCHAR) FROM x
  UNION ALL SELECT is_new, 'is_leaf', CAST(is_leaf AS VARCHAR) FROM x
  UNION ALL SELECT is_new, 'first_digit', CASE WHEN code[1] BETWEEN '0' AND '9' THEN code[1] END FROM x
  UNION ALL SELECT is_new, 'group1', group1 FROM x),
c AS (SELECT feature, coalesce(nullif(value, ''), 'unknown') AS value, count(*) FILTER (NOT is_new) AS past_lines,
             count(*) FILTER (is_new) AS new_lines FROM v GROUP BY ALL)
SELECT *, CAST(CASE WHEN past_lines > 0 THEN row_number() OVER (PARTITION BY feature ORDER BY past_lines DESC, value) - 1
               ELSE count(*) FILTER (past_lines > 0) OVER (PARTITION BY feature) END AS INTEGER) AS index FROM c
"""
