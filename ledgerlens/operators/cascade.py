"""Layered labelling of filed statement lines and the structural classifier.

Each step fills only lines the earlier steps left open and records its method
and score.  The standard chart and the rule tables are small, fixed
dimensions: they are broadcast (size-checked) or compiled into literal
expressions, and every step is a projection or an equi-join, so the whole
cascade is one plan with the statement lines shuffled only by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.joins import maybe_broadcast
from ledgerlens.functions.text import first_word, is_blank_or_null_text, normalize_text
from ledgerlens.operators.labels import RuleBook
from ledgerlens.operators.taxonomy import NATURE_ROOTS, TaxonomyIndex

LINE_KEY = ["statement", "filing_id", "code"]
PREFIX_LENGTHS = (7, 5, 3)
MAX_REFERENCE_ROWS = 100_000

# Standard-chart code prefixes and the taxonomy class each one maps to; the most
# specific matching prefix wins.
REFERENCE_CLASS_MAP = [
    ("BS", "1", "1"),
    ("BS", "1.01", "1.01"),
    ("BS", "1.01.01", "1.01.01"),
    ("BS", "1.01.02", "1.01.02"),
    ("BS", "1.01.03", "1.01.03"),
    ("BS", "1.01.04", "1.01.04"),
    ("BS", "1.01.05", "1.01.05"),
    ("BS", "1.02", "1.02"),
    ("BS", "1.02.01", "1.02.01"),
    ("BS", "1.02.02", "1.02.02"),
    ("BS", "1.02.03", "1.02.03"),
    ("BS", "1.02.04", "1.02.04"),
    ("BS", "2", "2"),
    ("BS", "2.01", "2.01"),
    ("BS", "2.01.01", "2.01.02"),
    ("BS", "2.01.02", "2.01.01"),
    ("BS", "2.01.03", "2.01.03"),
    ("BS", "2.01.04", "2.01.04"),
    ("BS", "2.01.05", "2.01.05"),
    ("BS", "2.02", "2.02"),
    ("BS", "2.02.01", "2.02.01"),
    ("BS", "2.02.02", "2.02.02"),
    ("BS", "2.03", "3"),
    ("BS", "2.03.01", "3.01"),
    ("BS", "2.03.02", "3.02"),
    ("BS", "2.03.03", "3.03"),
    ("BS", "2.03.04", "3.04"),
    ("IS", "3.01.01.01", "4.01"),
    ("IS", "3.01.01.02", "4.02"),
    ("IS", "3.01.02", "5"),
    ("IS", "3.01.02.01", "5.01"),
    ("IS", "3.01.02.02", "5.02"),
    ("IS", "3.02.01", "6.01"),
    ("IS", "3.02.01.01", "6.01.01"),
    ("IS", "3.02.01.02", "6.01.02"),
    ("IS", "3.02.02.01", "6.01.03"),
    ("IS", "3.02.02.02", "4.03"),
    ("IS", "3.02.03", "6.02"),
]

# Generic classes of the fallback step: (nature, shallow class, deeper class).
FALLBACK_BY_NATURE = {"01": ("1", "1.01"), "02": ("2", "2.01"), "03": ("3", "3")}


def dotted_prefixes(code: Column) -> Column:
    """All dot-bounded prefixes of a code: '1.01.02' -> ['1', '1.01', '1.01.02']."""
    parts = F.split(code, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, 1, i), "."))


def statement_lines(bs_lines: DataFrame, is_lines: DataFrame) -> DataFrame:
    return bs_lines.dropDuplicates().withColumn("statement", F.lit("BS")).unionByName(
        is_lines.dropDuplicates().withColumn("statement", F.lit("IS")))


def unify_statement_lines(bs_lines: DataFrame, is_lines: DataFrame, filings: DataFrame, facts: DataFrame,
                          filing_rows: int) -> DataFrame:
    """Distinct BS and IS lines with the filer and the account nature; unusable and all-zero lines dropped."""
    lines = statement_lines(bs_lines, is_lines)
    lines = lines.where(~is_blank_or_null_text("code") & ~((F.col("opening") == 0) & (F.col("closing") == 0)))
    f = maybe_broadcast(filings.select("filing_id", "company_id", "state"), filing_rows, 48)
    j = lines.join(f, "filing_id").join(facts.select("filing_id", "code", "nature"), ["filing_id", "code"], "left")
    return j.select("statement", "filing_id", "company_id", "state", "period", "code", "parent_code", "name", "depth",
                    "is_detail", "side", "opening", "opening_dc", "closing", "closing_dc", "nature")


def cross_evidence() -> tuple[Column, Column]:
    """First-level group of a line from its statement side and nature, and a confidence."""
    st, side, nat = F.col("statement"), F.col("side"), F.col("nature")
    bs_side = F.when(side == "A", "asset").when(side == "P", F.when(nat == "03", "equity").otherwise("liability"))
    bs_nat = F.when(nat == "01", "asset").when(nat == "02", "liability").when(nat == "03", "equity")
    bs = F.when(side.isNull(), bs_nat).otherwise(bs_side)
    is_ = F.when(side == "R", "revenue").when(side == "D", "expense")
    group = F.when(st == "BS", bs).otherwise(is_)
    agree = F.when(st == "BS", ((side == "A") & (nat == "01")) | ((side == "P") & nat.isin("02", "03"))).otherwise(
        side.isin("R", "D") & (nat == "04"))
    agree = F.coalesce(agree, F.lit(False))
    conf = (
        F.when(group.isNull(), "low")
        .when(agree, "very_high")
        .when(side.isNull() & (st == "BS"), "high")
        .otherwise("medium")
    )
    return group, conf


def cross_evidence_level1(lines: DataFrame) -> DataFrame:
    """First-level group from statement side and nature, with a confidence."""
    group, conf = cross_evidence()
    return lines.select("statement", "filing_id", "code", "side", "nature", group.alias("group1"),
                        conf.alias("confidence"))


def _reference(reference_chart: DataFrame) -> DataFrame:
    return F.broadcast(reference_chart.select("statement", "code").distinct())


def match_exact_code(lines: DataFrame, reference_chart: DataFrame) -> DataFrame:
    """Reference code identical to the line code within the same statement."""
    ref = _reference(reference_chart).select("statement", F.col("code").alias("matched_code"))
    j = lines.join(ref, (lines["statement"] == ref["statement"]) & (lines["code"] == ref["matched_code"]), "left")
    m = F.col("matched_code").isNotNull()
    return j.select(lines["statement"], "filing_id", "code", "parent_code", "name", "nature", "side", "depth",
                    "matched_code", F.when(m, 1.0).alias("score"), F.when(m, "exact").alias("method"))


def match_code_prefix(exact: DataFrame, reference_chart: DataFrame, lengths=PREFIX_LENGTHS) -> DataFrame:
    """Unmatched lines take the smallest reference code sharing the longest tried prefix (7, 5, then 3)."""
    ref = reference_chart.select("statement", "code").distinct()
    out = exact
    for L in lengths:
        pref = F.broadcast(
            ref.where(F.length("code") >= L).groupBy("statement", F.substring("code", 1, L).alias(f"_p{L}"))
            .agg(F.min("code").alias(f"_m{L}")).withColumnRenamed("statement", f"_s{L}")
        )
        key = F.when(F.length("code") >= L, F.substring("code", 1, L))
        out = out.join(pref, (F.col("statement") == F.col(f"_s{L}")) & (key == F.col(f"_p{L}")), "left")
    m = F.col("matched_code")
    pick, score = m, F.col("score")
    method = F.col("method")
    for L in reversed(lengths):
        hit = m.isNull() & F.col(f"_m{L}").isNotNull()
        pick = F.when(hit, F.col(f"_m{L}")).otherwise(pick)
        score = F.when(hit, F.lit(L / 10.0)).otherwise(score)
        method = F.when(hit, F.lit("prefix")).otherwise(method)
    cols = [c for c in exact.columns if c not in ("matched_code", "score", "method")]
    return out.select(*cols, pick.alias("matched_code"), score.alias("score"), method.alias("method"))


def inherit_from_parent(prefixed: DataFrame) -> DataFrame:
    """Unmatched lines take their parent line's exact or prefix match (one hop, smallest wins)."""
    parents = (
        prefixed.where(F.col("matched_code").isNotNull())
        .groupBy("statement", "filing_id", F.col("code").alias("parent_code"))
        .agg(F.min("matched_code").alias("_pm"))
    )
    j = prefixed.join(parents, ["statement", "filing_id", "parent_code"], "left")
    take = F.col("matched_code").isNull() & F.col("_pm").isNotNull()
    cols = [c for c in prefixed.columns if c not in ("matched_code", "score", "method")]
    return j.select(
        *cols,
        F.when(take, F.col("_pm")).otherwise(F.col("matched_code")).alias("matched_code"),
        F.when(take, F.lit(None).cast("double")).otherwise(F.col("score")).alias("score"),
        F.when(take, F.lit("parent")).otherwise(F.col("method")).alias("method"),
    )


def keyword_priority(inherited: DataFrame, rules: RuleBook) -> DataFrame:
    """Still-unmatched lines: the last dictionary rule whose include word occurs in the name."""
    open_ = inherited.where(F.col("matched_code").isNull())
    norm = normalize_text("name")
    d = open_.withColumn("norm_name", norm)
    m = rules.last_match(F.col("norm_name"))
    return d.withColumn("_m", m).select(
        "statement", "filing_id", "code", "norm_name", F.col("_m.target").alias("class_code"),
        F.col("_m.position").cast("int").alias("rule_position"),
        F.when(F.col("_m").isNotNull(), F.lit(0.8)).alias("confidence"),
    )


def first_word_class(tax: TaxonomyIndex, norm: Column, nature: Column, statement: Column, side: Column) -> Column:
    """Class whose one-word keyword equals the name's first word, among leaves the nature or side allows."""
    fw = first_word(norm)
    expr = None
    for nat, roots in NATURE_ROOTS.items():
        pairs = [(k, n.code) for n in tax.leaves(tuple(roots)) for k in n.keywords if " " not in k]
        if not pairs:
            continue
        m = F.create_map(*[x for k, c in _first_per_key(pairs) for x in (F.lit(k), F.lit(c))])
        cand = F.try_element_at(m, fw)
        expr = F.when(nature == nat, cand) if expr is None else expr.when(nature == nat, cand)
    for sd, roots in (("R", ("4",)), ("D", ("5", "6"))):
        pairs = [(k, n.code) for n in tax.leaves(roots) for k in n.keywords if " " not in k]
        if pairs:
            m = F.create_map(*[x for k, c in _first_per_key(pairs) for x in (F.lit(k), F.lit(c))])
            expr = expr.when(nature.isNull() & (statement == "IS") & (side == sd), F.try_element_at(m, fw))
    return expr


def _first_per_key(pairs: list[tuple[str, str]]) -> list[tuple[str, str]]:
    seen, out = set(), []
    for k, c in pairs:
        if k not in seen:
            seen.add(k)
            out.append((k, c))
    return out


def fallback_class(nature: Column, statement: Column, side: Column, depth: Column) -> Column:
    """Generic class from nature and depth (group at depth <= 2, else its current part); last resort the side."""
    e = None
    for nat, (shallow, deep) in FALLBACK_BY_NATURE.items():
        c = F.when(F.coalesce(depth, F.lit(0)) <= 2, shallow).otherwise(deep)
        e = F.when(nature == nat, c) if e is None else e.when(nature == nat, c)
    e = e.when(nature == "04", F.when(side == "R", "4").otherwise("6"))
    e = e.when((statement == "BS") & (side == "A"), "1").when((statement == "BS") & (side == "P"), "2")
    e = e.when((statement == "IS") & (side == "R"), "4").when((statement == "IS") & (side == "D"), "6")
    return e


def label_reference_chart(reference_chart: DataFrame, tax: TaxonomyIndex) -> DataFrame:
    """Taxonomy class of every standard-chart node by the most specific mapped code prefix."""
    spark = reference_chart.sparkSession
    rules = F.broadcast(spark.createDataFrame(REFERENCE_CLASS_MAP, "r_statement string, prefix string, class_code string"))
    ref = reference_chart.select("statement", "code", "name").distinct()
    x = ref.select("statement", "code", "name", F.explode(dotted_prefixes(F.col("code"))).alias("prefix"))
    j = x.join(rules, (x["statement"] == rules["r_statement"]) & (x["prefix"] == rules["prefix"]))
    best = j.groupBy("statement", "code").agg(
        F.max(F.struct(F.length(x["prefix"]).alias("n"), x["prefix"].alias("p"), F.col("class_code").alias("c")))
        .alias("b"))
    out = ref.join(best, ["statement", "code"], "left")
    anc = tax.ancestors_expr(F.col("b.c"))
    return out.select("statement", "code", "name", F.col("b.c").alias("class_code"),
                      anc["l1"].alias("level1"), anc["l2"].alias("level2"), anc["l3"].alias("level3"),
                      F.col("b.p").alias("matched_prefix"))


def reference_match_flags(bs_lines: DataFrame, is_lines: DataFrame, reference_chart: DataFrame) -> DataFrame:
    """Exact and dot-bounded prefix membership of each line code in both standard charts."""
    lines = statement_lines(bs_lines, is_lines).where(F.col("code").isNotNull()).select(*LINE_KEY).distinct()
    ref = reference_chart.select(F.col("statement").alias("r_st"), F.col("code").alias("r_code")).distinct()
    x = lines.select(*LINE_KEY, F.explode(dotted_prefixes(F.col("code"))).alias("p"))
    j = x.join(F.broadcast(ref), x["p"] == ref["r_code"], "left")
    g = j.groupBy(*LINE_KEY).agg(
        F.max((F.col("r_st") == "BS") & (F.col("p") == F.col("code"))).alias("in_bs"),
        F.max((F.col("r_st") == "IS") & (F.col("p") == F.col("code"))).alias("in_is"),
        F.max(F.col("r_st") == "BS").alias("prefix_bs"),
        F.max(F.col("r_st") == "IS").alias("prefix_is"),
        F.max(F.when(F.col("r_st") == F.col("statement"), F.struct(F.length("p").alias("n"), F.col("p").alias("p"))))
        .alias("own"),
    )
    def f(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(False))

    return g.select(*LINE_KEY, f("in_bs").alias("in_bs"), f("in_is").alias("in_is"), f("prefix_bs").alias("prefix_bs"),
                    f("prefix_is").alias("prefix_is"), F.substring(F.col("own.p"), 1, 1).alias("probable_group"))


def classify_cascade(lines: DataFrame, reference_chart: DataFrame, rules: RuleBook, tax: TaxonomyIndex) -> DataFrame:
    """Every unified line labelled by the first step that decides it.

    Steps: exact code, code prefix, parent match (all mapped to the taxonomy
    through the labelled standard chart), last matching keyword rule, first
    word of the name, generic fallback.  Cross evidence gives the group.
    """
    m = inherit_from_parent(match_code_prefix(match_exact_code(lines, reference_chart), reference_chart))
    ref_cls = label_reference_chart(reference_chart, tax).select(
        F.col("statement").alias("_rs"), F.col("code").alias("_rc"), F.col("class_code").alias("_ref_class"))
    m = m.join(F.broadcast(ref_cls), (F.col("statement") == F.col("_rs")) & (F.col("matched_code") == F.col("_rc")),
               "left")
    norm = normalize_text("name")
    kw = rules.last_match(norm)
    fw = first_word_class(tax, norm, F.col("nature"), F.col("statement"), F.col("side"))
    fb = fallback_class(F.col("nature"), F.col("statement"), F.col("side"), F.col("depth"))
    d = m.select("*", kw.alias("_kw"), fw.alias("_fw"), fb.alias("_fb"))
    matched = F.col("_ref_class").isNotNull()
    cls = (F.when(matched, F.col("_ref_class")).when(F.col("_kw").isNotNull(), F.col("_kw.target"))
           .when(F.col("_fw").isNotNull(), F.col("_fw")).otherwise(F.col("_fb")))
    method = (F.when(matched, F.col("method")).when(F.col("_kw").isNotNull(), "keyword")
              .when(F.col("_fw").isNotNull(), "first_word").when(F.col("_fb").isNotNull(), "fallback"))
    score = (F.when(matched, F.coalesce(F.col("score"), F.lit(0.7))).when(F.col("_kw").isNotNull(), 0.8)
             .when(F.col("_fw").isNotNull(), 0.75).when(F.col("_fb").isNotNull(), 0.6))
    group, evidence = cross_evidence()
    return d.select(*LINE_KEY, "matched_code", cls.alias("class_code"), method.alias("method"), score.alias("score"),
                    group.alias("group1"), evidence.alias("evidence"))
