"""Classification quality: coverage, method and class breakdowns, scorecards,
review queues, miss analysis and agreement with reviewer labels.

Every report is one or two grouped aggregates over per-account rows; shares
of a total use a window over the (small) aggregated result, never a join
against a global aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.amounts import TOTAL, ratio
from ledgerlens.functions.ranking import top_k_ranked
from ledgerlens.operators.taxonomy import TaxonomyIndex

# Coverage grades of a filing (coverage % >= edge), best first.
COVERAGE_GRADES = [(95, "A"), (90, "B"), (80, "C"), (70, "D")]


def accounts_with_labels(classes: DataFrame, finalized: DataFrame, filings: DataFrame) -> DataFrame:
    """Rule-classified accounts with depth reached, confidence, year and state of their filing."""
    f = finalized.select("filing_id", "code", "depth_reached", "confidence", "band", "final_class")
    fl = filings.select("filing_id", F.expr("period div 100").cast("int").alias("year"), "state")
    return (
        classes.select("filing_id", "code", "nature", "norm_name")
        .join(f, ["filing_id", "code"], "left")
        .join(fl, "filing_id", "left")
        .withColumn("depth_reached", F.coalesce(F.col("depth_reached"), F.lit(0)))
    )


def coverage(acc: DataFrame) -> DataFrame:
    """Share reaching each taxonomy level: overall, by year and by state."""
    g = acc.groupingSets([[], ["year"], ["state"]], "year", "state").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("depth_reached") >= 1).alias("level1"),
        F.count_if(F.col("depth_reached") >= 2).alias("level2"),
        F.count_if(F.col("depth_reached") >= 3).alias("level3"),
        F.avg("confidence").alias("mean_confidence"),
        F.grouping_id().alias("gid"),
    )
    label = F.when(F.col("gid") == 3, "all").when(F.col("gid") == 1, "year").otherwise("state")
    n = F.col("accounts")
    return g.select(
        label.alias("grouping"), "year", "state", "accounts",
        "level1", (F.col("level1") / n).alias("level1_share"),
        "level2", (F.col("level2") / n).alias("level2_share"),
        "level3", (F.col("level3") / n).alias("level3_share"),
        "mean_confidence",
    )


def coverage_funnel(acc: DataFrame, facts: DataFrame) -> DataFrame:
    """By account depth, the share reaching each class level out of the level before."""
    d = acc.join(facts.select("filing_id", "code", "depth"), ["filing_id", "code"], "left")
    g = d.groupBy("depth").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("depth_reached") >= 1).alias("reached1"),
        F.count_if(F.col("depth_reached") >= 2).alias("reached2"),
        F.count_if(F.col("depth_reached") >= 3).alias("reached3"),
    )
    return g.select(
        "depth", "accounts", "reached1", "reached2", "reached3",
        ratio("reached1", "accounts").alias("step1"),
        ratio("reached2", "reached1").alias("step2"),
        ratio("reached3", "reached2").alias("step3"),
    )


def method_breakdown(resolved: DataFrame, classes: DataFrame) -> DataFrame:
    """Accounts and filings decided by each method; unclassified rule accounts count as 'none'."""
    none = classes.where(F.col("class_code").isNull()).join(
        resolved.select("filing_id", "code"), ["filing_id", "code"], "left_anti"
    ).select("filing_id", "code", F.lit("none").alias("method"), F.lit(None).cast("double").alias("confidence"))
    rows = resolved.select("filing_id", "code", F.coalesce("method", F.lit("none")).alias("method"), "confidence")
    g = rows.unionByName(none).groupBy("method").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("filing_id").alias("filings"),
        F.avg("confidence").alias("mean_confidence"),
    )
    share = F.col("accounts") / F.sum("accounts").over(Window.partitionBy(F.lit(1)))
    return g.select("method", "accounts", "filings", share.alias("share"),
                    F.when(F.col("method") != "none", F.col("mean_confidence")).alias("mean_confidence"))


def class_distribution(resolved: DataFrame, year_end: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per class: accounts, filings, share, mean absolute year-end value, mean confidence, code shapes."""
    r = resolved.where(F.col("class_code").isNotNull()).select("filing_id", "code", "class_code", "confidence")
    j = (
        r.join(year_end.select("filing_id", "code", "debit_amount"), ["filing_id", "code"], "left")
        .join(shapes.select("filing_id", "code", "shape"), ["filing_id", "code"], "left")
    )
    g = j.groupBy("class_code").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("filing_id").alias("filings"),
        F.avg(F.abs(F.col("debit_amount")).cast("double")).alias("mean_abs_value"),
        F.avg("confidence").alias("mean_confidence"),
        F.array_sort(F.collect_set("shape")).alias("shapes"),
    )
    share = F.col("accounts") / F.sum("accounts").over(Window.partitionBy(F.lit(1)))
    return g.select("class_code", "accounts", "filings", share.alias("share"), "mean_abs_value", "mean_confidence",
                    "shapes")


def coverage_grade(cov: Column) -> Column:
    e = None
    for edge, name in COVERAGE_GRADES:
        e = F.when(cov >= edge, name) if e is None else e.when(cov >= edge, name)
    return e.otherwise("E")


def filing_scorecard(acc: DataFrame, current: DataFrame, equation: DataFrame) -> DataFrame:
    """Per filing: accounts by level and band, coverage, max depth, equation result and grade."""
    g = acc.groupBy("filing_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("depth_reached") >= 1).alias("classified"),
        F.count_if(F.col("depth_reached") >= 3).alias("at_level3"),
        F.count_if(F.col("band").isin("very_high", "high")).alias("high_confidence"),
        F.max("depth_reached").cast("int").alias("max_depth"),
    )
    bal = current.select("filing_id", "company_id", "year").join(
        equation.select("company_id", "year", F.col("valid").alias("balanced")), ["company_id", "year"], "left"
    ).select("filing_id", "balanced")
    j = g.join(bal, "filing_id", "left")
    cov = F.col("classified") / F.col("accounts") * 100.0
    return j.select(
        "filing_id", "accounts", "classified", "at_level3", "high_confidence", cov.alias("coverage"), "max_depth",
        "balanced", coverage_grade(cov).alias("grade"),
    )


def scorecard_by_sector(scorecard: DataFrame, filings: DataFrame, companies: DataFrame, bands: DataFrame) -> DataFrame:
    """The filing scorecard summed by registry section and size band; unknown ones form groups of their own.

    ``filings`` gives each filing's company and year, ``bands`` the size band of a company-year.
    """
    section = companies.groupBy("filing_id").agg(F.min("section").alias("section"))
    who = filings.select("filing_id", "company_id", F.expr("period div 100").cast("int").alias("year")).dropDuplicates(["filing_id"])
    rows = (scorecard.join(section, "filing_id", "left").join(who, "filing_id", "left")
            .join(bands.select("company_id", "year", "band"), ["company_id", "year"], "left"))
    sums = rows.groupBy("section", "band").agg(
        F.count(F.lit(1)).alias("filings"), *[F.sum(c).alias(c) for c in ("accounts", "classified", "at_level3", "high_confidence")],
        F.avg("coverage").alias("mean_coverage"), F.count_if("balanced").alias("balanced"), F.count_if(~F.col("balanced")).alias("unbalanced"),
        *[F.count_if(F.col("grade") == g).alias(f"grade_{g.lower()}") for g in "ABCDE"])
    known = F.col("balanced") + F.col("unbalanced")
    return sums.select(
        "section", "band", "filings", "accounts", "classified", "at_level3", "high_confidence",
        (F.col("classified") / F.col("accounts") * 100.0).alias("coverage"), "mean_coverage", "balanced", "unbalanced",
        F.when(known > 0, F.col("balanced") / known * 100.0).alias("balanced_share"), *[f"grade_{g}" for g in "abcde"])


def run_summary(scorecard: DataFrame, current: DataFrame, acc: DataFrame, reviewed: DataFrame) -> DataFrame:
    """Per year and state, the headline measures of a classification run."""
    rev = reviewed.select("filing_id", "code").distinct()
    reviewed_per_filing = (
        acc.select("filing_id", "code").join(rev, ["filing_id", "code"], "left_semi")
        .groupBy("filing_id").agg(F.count(F.lit(1)).alias("reviewed_accounts"))
    )
    j = (
        scorecard.join(current.select("filing_id", "company_id", "year", "state"), "filing_id")
        .join(reviewed_per_filing, "filing_id", "left")
    )
    g = j.groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_distinct("company_id").alias("companies"),
        F.sum("accounts").alias("accounts"),
        F.sum("classified").alias("classified"),
        F.avg("coverage").alias("mean_filing_coverage"),
        F.count_if(F.col("grade") == "A").alias("filings_graded_a"),
        F.count_if(F.col("balanced") == F.lit(True)).alias("balanced_filings"),
        F.count_if(F.col("balanced") == F.lit(False)).alias("unbalanced_filings"),
        F.coalesce(F.sum("reviewed_accounts"), F.lit(0)).cast("bigint").alias("reviewed_accounts"),
    )
    return g.select(
        "year", "state", "filings", "companies", F.col("accounts").cast("bigint").alias("accounts"),
        F.col("classified").cast("bigint").alias("classified"),
        (F.col("classified") / F.col("accounts") * 100.0).alias("coverage"),
        "mean_filing_coverage", "filings_graded_a", "balanced_filings", "unbalanced_filings", "reviewed_accounts",
    )


def review_queue(acc: DataFrame, min_confidence: float = 0.7) -> DataFrame:
    """Accounts to review: no final class, or confidence below the threshold."""
    q = acc.where(
        F.col("final_class").isNull() | F.col("confidence").isNull() | (F.col("confidence") < min_confidence)
    )
    return q.select(
        "filing_id", "code", "norm_name", "nature", "final_class", "confidence",
        F.when(F.col("final_class").isNull(), "unclassified").otherwise("low_confidence").alias("reason"),
    )


def unclassified_patterns(classes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Rule misses by code shape, nature and likely cause."""
    m = classes.where(F.col("class_code").isNull()).select("filing_id", "code", "nature").join(
        shapes.select("filing_id", "code", "shape", "first_char", "has_letter"), ["filing_id", "code"], "left"
    )
    cause = (
        F.when(F.col("has_letter") == F.lit(True), "letters")
        .when(~F.coalesce(F.col("first_char").isin("1", "2", "3"), F.lit(False)), "non_standard_first_digit")
        .otherwise("other")
    )
    g = m.groupBy("shape", "nature", cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("misses"), F.count_distinct("filing_id").alias("filings")
    )
    share = F.col("misses") / F.sum("misses").over(Window.partitionBy(F.lit(1)))
    return g.select("shape", "nature", "cause", "misses", "filings", share.alias("share"))


def unlabelled_balances(year_end: DataFrame, resolved: DataFrame) -> DataFrame:
    """Year-end balances with no resolved label: rows, filings, absolute value by nature and side."""
    lab = resolved.where(F.col("class_code").isNotNull()).select("filing_id", "code")
    u = year_end.join(lab, ["filing_id", "code"], "left_anti")
    side = F.when(F.col("debit_amount") > 0, "D").when(F.col("debit_amount") < 0, "C").otherwise("zero")
    return u.groupBy("nature", side.alias("side")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("filing_id").alias("filings"),
        F.sum(F.abs("debit_amount")).cast(TOTAL).alias("abs_value"),
    )


def accuracy_by_level(truth: DataFrame, predicted: DataFrame, tax: TaxonomyIndex) -> DataFrame:
    """Agreement of predictions with reviewer labels at each taxonomy level."""
    j = truth.select("filing_id", "code", "label").join(
        predicted.select("filing_id", "code", F.col("class_code").alias("pred")), ["filing_id", "code"]
    )
    ta, pa = tax.ancestors_expr("label"), tax.ancestors_expr("pred")
    parts = []
    for lv in (1, 2, 3):
        t_l, p_l = ta[f"l{lv}"], pa[f"l{lv}"]
        parts.append(F.struct(F.lit(lv).alias("level"), t_l.isNotNull().alias("cmp"),
                              (t_l.isNotNull() & F.coalesce(t_l == p_l, F.lit(False))).alias("hit")))
    x = j.select(F.explode(F.array(*parts)).alias("p"))
    g = x.groupBy(F.col("p.level").alias("level")).agg(
        F.count_if(F.col("p.cmp")).alias("compared"), F.count_if(F.col("p.hit")).alias("hits")
    )
    return g.select(F.col("level").cast("int").alias("level"), "compared", "hits",
                    ratio("hits", "compared").alias("accuracy"))


def label_pairs(truth: DataFrame, predicted: DataFrame) -> DataFrame:
    """(truth, prediction) per reviewed account; a missing or null prediction is 'none'."""
    p = predicted.select("filing_id", "code", F.col("class_code").alias("pred"))
    return truth.select("filing_id", "code", F.col("label").alias("truth")).join(
        p, ["filing_id", "code"], "left"
    ).select("filing_id", "code", "truth", F.coalesce(F.col("pred"), F.lit("none")).alias("prediction"))


def per_class_metrics(pairs: DataFrame) -> DataFrame:
    """Support, predicted, hits, precision, recall and F1 per class ('none' excluded)."""
    hit = (F.col("truth") == F.col("prediction")).cast("int")
    x = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("truth").alias("c"), F.lit(1).alias("s"), F.lit(0).alias("p"), hit.alias("h")),
                F.struct(F.col("prediction").alias("c"), F.lit(0).alias("s"), F.lit(1).alias("p"), F.lit(0).alias("h")),
            )
        ).alias("x")
    )
    g = x.groupBy(F.col("x.c").alias("class_code")).agg(
        F.sum("x.s").cast("bigint").alias("support"),
        F.sum("x.p").cast("bigint").alias("predicted"),
        F.sum("x.h").cast("bigint").alias("hits"),
    ).where(F.col("class_code") != "none")
    p = ratio("hits", "predicted")
    r = ratio("hits", "support")
    d = g.select("*", p.alias("precision"), r.alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    f1 = F.when(F.col("precision").isNull() | F.col("recall").isNull(), F.lit(None)).otherwise(f1)
    return d.select("class_code", "support", "predicted", "hits", "precision", "recall", f1.alias("f1"))


def classification_metrics(pairs: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 over truth classes."""
    pc = per_class_metrics(pairs).where(F.col("support") > 0)
    p0 = F.coalesce(F.col("precision"), F.lit(0.0))
    r0 = F.coalesce(F.col("recall"), F.lit(0.0))
    f0 = F.when(p0 + r0 > 0, 2 * p0 * r0 / (p0 + r0)).otherwise(0.0)
    w = pc.select(
        F.col("support").alias("n"), (p0 * F.col("support")).alias("wp"), (r0 * F.col("support")).alias("wr"),
        (f0 * F.col("support")).alias("wf"), F.col("hits").alias("h"),
    ).agg(F.sum("n").alias("n"), F.sum("wp").alias("wp"), F.sum("wr").alias("wr"), F.sum("wf").alias("wf"),
          F.sum("h").alias("h"))
    return w.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("pairs"),
        ratio("h", "n").alias("accuracy"),
        ratio("wp", "n").alias("weighted_precision"),
        ratio("wr", "n").alias("weighted_recall"),
        ratio("wf", "n").alias("weighted_f1"),
    )


def confusion_matrix(pairs: DataFrame, top: int = 15) -> DataFrame:
    """Counts and row shares among the most frequent truth classes."""
    counts = pairs.groupBy("truth", "prediction").agg(F.count(F.lit(1)).alias("count"))
    per_truth = counts.groupBy("truth").agg(F.sum("count").alias("n"))
    top_truth = top_k_ranked(per_truth, [F.col("n").desc(), F.col("truth").asc()], top).select("truth", "n")
    j = counts.join(F.broadcast(top_truth), "truth")  # at most ``top`` rows
    return j.select("truth", "prediction", "count", (F.col("count") / F.col("n")).alias("row_share"))


def top_confusions(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The k most common wrong (truth, prediction) pairs with their share of all errors."""
    wrong = pairs.where(F.col("truth") != F.col("prediction"))
    counts = wrong.groupBy("truth", "prediction").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy(F.lit(1))))
    return top_k_ranked(counts, [F.col("count").desc(), F.col("truth").asc(), F.col("prediction").asc()], k).select(
        "rank", "truth", "prediction", "count", "share"
    )
