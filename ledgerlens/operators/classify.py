"""Rule-based account classification into the taxonomy.

The keyword rules are compiled from the (small, bounded) taxonomy and
dictionary tables into literal arrays evaluated with Spark's higher-order
functions, so classifying the whole chart is one projection with no join,
no Python UDF and no Cartesian product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import normalize_text, normalize_words
from ledgerlens.operators.taxonomy import NATURE_DEFAULT, NATURE_ROOTS, TaxonomyIndex


def _best_leaf(tax: TaxonomyIndex, norm: Column, nature: Column, nature_roots=NATURE_ROOTS) -> Column:
    """Struct (hits, negpos, code) of the allowed leaf with most keyword hits (>= 1)."""
    def best(arr: Column) -> Column:
        scored = F.transform(
            arr,
            lambda leaf: F.struct(
                F.size(F.filter(leaf["kw"], lambda k: F.instr(norm, k) > 0)).alias("hits"),
                leaf["negpos"].alias("negpos"),
                leaf["code"].alias("code"),
            ),
        )
        return F.array_max(F.filter(scored, lambda s: s["hits"] > 0))

    expr = None
    for nat, roots in nature_roots.items():
        cand = best(tax.leaf_array(tuple(roots)))
        expr = F.when(nature == nat, cand) if expr is None else expr.when(nature == nat, cand)
    return expr


def classify_names(names: DataFrame, tax: TaxonomyIndex) -> DataFrame:
    """Class, hits and confidence of each distinct (norm_name, nature) pair."""
    best = _best_leaf(tax, F.col("norm_name"), F.col("nature"))
    default = F.lit(None).cast("string")
    for nat, code in NATURE_DEFAULT.items():
        default = F.when(F.col("nature") == nat, F.lit(code)).otherwise(default)
    with_best = names.withColumn("b", best)
    cls = F.coalesce(F.col("b.code"), default)
    out = with_best.select(
        "norm_name",
        "nature",
        cls.alias("class_code"),
        F.coalesce(F.col("b.hits"), F.lit(0)).cast("int").alias("hits"),
        F.when(F.col("b.code").isNotNull(), F.lit(1.0)).when(cls.isNotNull(), F.lit(0.5)).alias("confidence"),
    )
    anc = tax.ancestors_expr("class_code")
    return out.select("*", anc["l1"].alias("level1"), anc["l2"].alias("level2"), anc["l3"].alias("level3"))


def rule_account_classes(facts: DataFrame, tax: TaxonomyIndex) -> DataFrame:
    """Classify each leaf account from its nature and keyword hits in its name.

    Input is :func:`~ledgerlens.operators.prepare.account_facts`.  The class is
    the allowed leaf with most keyword hits, ties to the smallest position; with
    no hit natures 01/02/03 fall back to their group and others stay open.
    The rules run once per distinct (name, nature) pair, whose number is bound
    by the vocabulary rather than by the number of filings, and the decisions
    are joined back to the accounts.  They leave an aggregate of their own, so
    that a report's filter on the class is not evaluated, rules and all, for
    every account before the pairs are made distinct.
    """
    norm = normalize_text("leaf_name")
    base = facts.where(F.col("has_leaf")).select(
        "filing_id", "code", norm.alias("norm_name"), F.col("leaf_nature").alias("nature")
    )
    decision = F.struct("class_code", "level1", "level2", "level3", "hits", "confidence")
    decided = classify_names(base.select("norm_name", "nature").distinct(), tax).groupBy(
        F.col("norm_name").alias("_n"), F.col("nature").alias("_t")).agg(F.first(decision).alias("d")).select("_n", "_t", "d.*")
    cond = base["norm_name"].eqNullSafe(decided["_n"]) & base["nature"].eqNullSafe(decided["_t"])
    j = base.join(decided, cond, "left")
    return j.select("filing_id", "code", "norm_name", "nature", "class_code", "level1", "level2", "level3",
                    F.coalesce(F.col("hits"), F.lit(0)).cast("int").alias("hits"), "confidence")


def keyword_hits_vector(tax: TaxonomyIndex, norm: Column) -> Column:
    """Array of keyword hit counts per taxonomy leaf, in position order."""
    return F.transform(
        tax.all_leaf_array(),
        lambda leaf: F.size(F.filter(leaf["kw"], lambda k: F.instr(norm, k) > 0)).cast("int"),
    )


def rank_keyword_candidates(names: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Score every taxonomy node against each distinct normalised name.

    2 points per keyword found as whole words, 1 per substring-only hit.
    ``names`` has a ``norm_name`` column; the nodes are a small broadcast
    dimension compiled into a literal array, so no join with the names is
    needed.  Output: norm_name, code, score, rank (best first).
    """
    nodes = (
        taxonomy.select("code", "position", normalize_words("keywords").alias("kw"))
        .orderBy("position")
        .collect()
    )
    arr = F.array(
        *[
            F.struct(
                F.lit(r["code"]).alias("code"),
                F.lit(int(r["position"])).alias("position"),
                F.array(*[F.lit(k) for k in (r["kw"] or [])]).cast("array<string>").alias("kw"),
            )
            for r in nodes
        ]
    )
    d = names.where(F.col("norm_name").isNotNull()).select("norm_name").distinct()
    padded = F.concat(F.lit(" "), F.col("norm_name"), F.lit(" "))

    def kw_score(k: Column) -> Column:
        whole = F.instr(padded, F.concat(F.lit(" "), k, F.lit(" "))) > 0
        return F.when(whole, 2).when(F.instr(F.col("norm_name"), k) > 0, 1).otherwise(0)

    scored = d.select(
        "norm_name",
        F.explode(
            F.filter(
                F.transform(
                    arr,
                    lambda n: F.struct(
                        n["code"].alias("code"),
                        n["position"].alias("position"),
                        F.aggregate(n["kw"], F.lit(0), lambda acc, k: acc + kw_score(k)).alias("score"),
                    ),
                ),
                lambda s: s["score"] > 0,
            )
        ).alias("s"),
    )
    from pyspark.sql.window import Window

    w = Window.partitionBy("norm_name").orderBy(F.col("s.score").desc(), F.col("s.position").asc())
    return scored.select(
        "norm_name",
        F.col("s.code").alias("code"),
        F.col("s.score").cast("int").alias("score"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def natural_sign(level1: str | Column, amount: str | Column) -> Column:
    """Natural-signed amount: debit-positive for groups 1, 5, 6, credit-positive for 2, 3, 4."""
    l1 = F.col(level1) if isinstance(level1, str) else level1
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(l1.isin("1", "5", "6"), a).when(l1.isin("2", "3", "4"), -a)


def classify_balances(yeb: DataFrame, classes: DataFrame) -> DataFrame:
    """Attach each year-end leaf balance to its rule class, keeping misses visible.

    Both sides are keyed by (filing_id, code) and derive from the same account
    aggregate, so the left join runs on co-partitioned inputs.
    """
    c = classes.select("filing_id", "code", "class_code", "level1", "level2", "level3", "confidence")
    j = yeb.join(c, ["filing_id", "code"], "left")
    return j.select(
        "filing_id",
        "company_id",
        "year",
        "code",
        "debit_amount",
        "class_code",
        "level1",
        "level2",
        "level3",
        "confidence",
        natural_sign("level1", "debit_amount").cast("decimal(20,2)").alias("natural_amount"),
    )
