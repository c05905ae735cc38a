"""Label sources and their resolution: dictionary rules, summary-account
inheritance, reviewer labels, the best label per account and label bands.

Dictionary rules are a small ordered table; they are compiled into one
literal array and evaluated with higher-order functions, so applying them to
every account is a projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalize_words
from ledgerlens.operators.taxonomy import TaxonomyIndex, sql_str

MAX_RULES = 10_000

# Rank of each label source when several propose a class (lower wins).
METHOD_RANK = {"review": 1, "dictionary": 2, "rules": 3, "nature": 4}

# Confidence bands (confidence >= edge), best first.
CONFIDENCE_BANDS = [(0.95, "very_high"), (0.90, "high"), (0.80, "medium"), (0.70, "low")]


class RuleBook:
    """Ordered include/veto word rules compiled from the dictionaries table."""

    def __init__(self, dictionaries: DataFrame):
        rows = (
            dictionaries.select(
                "position", "target_code", "level",
                normalize_words("include").alias("inc"), normalize_words("veto").alias("veto"),
            )
            .limit(MAX_RULES + 1)
            .collect()
        )
        if len(rows) > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} dictionary rules")
        self.rules = sorted(
            (int(r["position"]), r["target_code"], list(r["inc"] or []), list(r["veto"] or [])) for r in rows
        )

    def array_sql(self) -> str:
        if not self.rules:
            return "CAST(NULL AS ARRAY<STRUCT<position:INT,target:STRING,inc:ARRAY<STRING>,veto:ARRAY<STRING>>>)"
        items = []
        for pos, target, inc, veto in self.rules:
            inc_sql = "CAST(array(" + ", ".join(sql_str(w) for w in inc) + ") AS ARRAY<STRING>)"
            veto_sql = "CAST(array(" + ", ".join(sql_str(w) for w in veto) + ") AS ARRAY<STRING>)"
            items.append(
                f"named_struct('position', {pos}, 'target', {sql_str(target)}, 'inc', {inc_sql}, 'veto', {veto_sql})"
            )
        return "array(" + ", ".join(items) + ")"

    def matching(self, norm: Column, use_veto: bool = True) -> Column:
        """Rules (position, target) whose include words hit ``norm`` and, optionally, no veto word."""
        def hit(words: Column) -> Column:
            return F.exists(words, lambda w: F.instr(norm, w) > 0)

        def fires(r: Column) -> Column:
            return hit(r["inc"]) & ~hit(r["veto"]) if use_veto else hit(r["inc"])

        fired = F.filter(F.expr(self.array_sql()), fires)
        return F.transform(fired, lambda r: F.struct(r["position"].alias("position"), r["target"].alias("target")))

    def first_match(self, norm: Column) -> Column:
        """(position, target) of the first rule that fires, with vetoes."""
        return F.array_min(self.matching(norm, use_veto=True))

    def last_match(self, norm: Column) -> Column:
        """(position, target) of the last rule whose include words hit; vetoes ignored."""
        return F.array_max(self.matching(norm, use_veto=False))


def dictionary_classification(classes: DataFrame, rules: RuleBook, tax: TaxonomyIndex) -> DataFrame:
    """Fill open accounts (no class, or only a level-1 group) from the first firing rule."""
    level = tax.level_expr("class_code")
    is_open = F.col("class_code").isNull() | (level == 1)
    m = rules.first_match(F.col("norm_name"))
    d = classes.select("filing_id", "code", "class_code", "confidence", is_open.alias("open"), m.alias("m"))
    use_dict = F.col("open") & F.col("m").isNotNull()
    method = (
        F.when(use_dict, "dictionary")
        .when(~F.col("open"), "rules")
        .when(F.col("class_code").isNotNull(), "nature")
    )
    return d.select(
        "filing_id",
        "code",
        F.when(use_dict, F.col("m.target")).otherwise(F.col("class_code")).alias("class_code"),
        method.alias("method"),
        F.when(use_dict, F.col("m.position")).cast("int").alias("rule_position"),
        F.when(use_dict, F.lit(0.75)).otherwise(F.col("confidence")).alias("confidence"),
    )


def inherit_from_children(classes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Majority class of the classified leaf children of each summary account.

    Ties go to the smallest class code.  The vote is counted per
    (filing, parent, class) first, so the final pick works on at most one row
    per class and parent.
    """
    kids = (
        accounts.where((F.col("is_leaf") == F.lit(True)) & F.col("code").isNotNull() & F.col("parent_code").isNotNull())
        .select("filing_id", "code", "parent_code")
        .distinct()
    )
    labelled = kids.join(classes.where(F.col("class_code").isNotNull()).select("filing_id", "code", "class_code"),
                         ["filing_id", "code"])
    summary = (
        accounts.where((F.col("is_leaf") == F.lit(False)) & F.col("code").isNotNull())
        .select("filing_id", F.col("code").alias("parent_code"))
        .distinct()
    )
    labelled = labelled.join(summary, ["filing_id", "parent_code"], "left_semi")
    votes = labelled.groupBy("filing_id", "parent_code", "class_code").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy("filing_id", "parent_code").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("class_code").alias("c"))).alias("b"),
        F.sum("n").alias("children"),
    )
    return best.select(
        "filing_id",
        F.col("parent_code").alias("code"),
        F.col("b.c").alias("class_code"),
        F.col("children").cast("int").alias("children"),
        (-F.col("b.neg")).cast("int").alias("votes"),
    )


def latest_reviews(reviewed: DataFrame) -> DataFrame:
    """Latest review per (filing_id, code); ties to the smallest label.  One aggregate."""
    key = F.struct((-F.unix_micros("reviewed_at")).alias("neg_t"), F.col("label").alias("label"),
                   F.col("reviewed_at").alias("t"))
    g = reviewed.groupBy("filing_id", "code").agg(F.min(key).alias("k"))
    return g.select("filing_id", "code", F.col("k.label").alias("label"), F.col("k.t").alias("reviewed_at"))


def resolve_best_label(dictionary: DataFrame, reviewed: DataFrame) -> DataFrame:
    """One label per account among reviewer labels and rule labels.

    Lowest method rank wins, then highest confidence, then latest time (nulls
    last), then smallest class code.
    """
    rank_map = F.create_map(*[x for k, v in METHOD_RANK.items() for x in (F.lit(k), F.lit(v))])
    rev = reviewed.select(
        "filing_id", "code", F.col("label").alias("class_code"), F.lit("review").alias("method"),
        F.lit(1.0).alias("confidence"), F.col("reviewed_at").alias("t"),
    )
    rul = dictionary.where(F.col("class_code").isNotNull()).select(
        "filing_id", "code", "class_code", "method", "confidence", F.lit(None).cast("timestamp").alias("t")
    )
    cand = rev.unionByName(rul)
    key = F.struct(
        F.element_at(rank_map, F.col("method")).alias("rank"),
        (-F.coalesce(F.col("confidence"), F.lit(float("-inf")))).alias("negconf"),
        F.col("t").isNull().alias("t_null"),
        (-F.coalesce(F.unix_micros("t"), F.lit(0))).alias("neg_t"),
        F.col("class_code").alias("class_code"),
        F.col("method").alias("method"),
        F.col("confidence").alias("confidence"),
    )
    g = cand.groupBy("filing_id", "code").agg(F.min(key).alias("b"), F.count(F.lit(1)).alias("candidates"))
    return g.select(
        "filing_id", "code", F.col("b.class_code").alias("class_code"), F.col("b.method").alias("method"),
        F.col("b.confidence").alias("confidence"), F.col("candidates").cast("int").alias("candidates"),
    )


def confidence_band(conf: str | Column) -> Column:
    c = F.col(conf) if isinstance(conf, str) else conf
    e = None
    for edge, name in CONFIDENCE_BANDS:
        e = F.when(c >= edge, name) if e is None else e.when(c >= edge, name)
    return F.when(c.isNull(), "none").otherwise(e.otherwise("very_low"))


def finalize_labels(resolved: DataFrame, tax: TaxonomyIndex) -> DataFrame:
    """Deepest class reached, depth reached (0-3) and confidence band."""
    depth = F.when(F.col("class_code").isNull(), F.lit(0)).otherwise(F.coalesce(tax.level_expr("class_code"), F.lit(0)))
    return resolved.select(
        "filing_id", "code", F.col("class_code").alias("final_class"), depth.cast("int").alias("depth_reached"),
        "confidence", confidence_band("confidence").alias("band"),
    )
