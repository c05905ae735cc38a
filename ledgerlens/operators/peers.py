"""Peer groups: decile tables, grades against them, the hybrid score and the
filing-level eligibility chain.

Exact deciles avoid putting a whole peer group in one task: values are
range-partitioned on (group, value), ranked globally with per-partition
offsets, and the k-th decile is picked by an equi-join on its rank
``ceil(k * n / 10)``.  The approximate variant uses ``percentile_approx``,
which combines partial sketches map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import TOTAL
from ledgerlens.functions.ranking import global_rank
from ledgerlens.functions.text import is_under

DECILES = list(range(1, 10))

# Metrics graded against sector-by-size peers, and whether higher is better.
PEER_METRICS = {"current": True, "general": True, "debt_ratio": False, "roa": True, "roe": True}

# Points of each seven-step grade (1 best) in the hybrid score.
GRADE_POINTS = {1: 100, 2: 85, 3: 70, 4: 55, 5: 40, 6: 25, 7: 10}

# Score classes and risk levels of the hybrid score (score >= edge), best first.
SCORE_CLASSES = [(85, "A"), (70, "B"), (55, "C"), (40, "D")]
RISK_LEVELS = [(70, "low"), (50, "moderate"), (30, "high")]

# Decile positions of grade_by_position and their names, worst first when higher is better.
POSITION_GRADES = [(2, "very_low"), (3, "low"), (4, "below"), (5, "middle"), (7, "above"), (8, "high"), (10, "very_high")]


def long_metrics(df: DataFrame, keys: list[str], metrics: list[str]) -> DataFrame:
    """Unpivot metric columns to (keys, metric, value) rows, dropping null values."""
    u = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        keys, metrics, "metric", "value"
    )
    return u.where(F.col("value").isNotNull())


def exact_deciles(values: DataFrame, group: list[str], min_n: int = 1) -> DataFrame:
    """n, mean, sample sd and the nine discrete deciles per group.

    ``values`` has the group columns and ``value`` (non-null).  The k-th decile
    is the smallest value v with at least k * n / 10 values <= v, i.e. the
    value at sorted position ceil(k * n / 10).  Groups under ``min_n`` give no
    row; null group values form their own groups.  Positions are global ranks,
    so the decile rows are found by an equi-join on one unique key.
    """
    order = [*[F.col(g).asc_nulls_first() for g in group], F.col("value").asc()]
    ranked = global_rank(values.select(*group, "value"), order, "pos")
    stats = ranked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("pos").alias("start"),
    ).where(F.col("n") >= min_n)
    targets = stats.select(
        *group, "n", "mean", "sd", "start", F.explode(F.array(*[F.lit(k) for k in DECILES])).alias("k")
    ).select(*group, "n", "mean", "sd", "k",
             (F.col("start") + F.expr("(k * n + 9) div 10") - 1).alias("pos"))
    picked = targets.join(ranked.select("pos", "value"), "pos")
    return picked.groupBy(*group).agg(
        F.first("n").alias("n"), F.first("mean").alias("mean"), F.first("sd").alias("sd"),
        F.transform(F.array_sort(F.collect_list(F.struct("k", "value"))), lambda s: s["value"]).alias("deciles"),
    )


def approx_deciles(values: DataFrame, group: list[str], min_n: int = 1, accuracy: int = 10000) -> DataFrame:
    """As :func:`exact_deciles`, with each decile within n / ``accuracy`` ranks of the exact one."""
    probs = F.array(*[F.lit(k / 10) for k in DECILES])
    g = values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("sd"),
        F.percentile_approx("value", probs, accuracy).alias("deciles"),
    )
    return g.where(F.col("n") >= min_n)


def null_safe_join_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def grade_by_thresholds(values: DataFrame, deciles: DataFrame, keys: list[str], group: list[str],
                        higher_is_better: dict[str, bool] = PEER_METRICS) -> DataFrame:
    """Seven-step grade of each value against its peer group's deciles (1 best).

    ``values`` holds (keys, group, metric, value); a value with no peer row gets
    a null grade.  Group columns may be null and match null.
    """
    d = deciles.select(*[F.col(g).alias(f"_p_{g}") for g in group], F.col("metric").alias("_p_metric"), "deciles")
    cond = F.col("metric") == F.col("_p_metric")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_p_{g}"))
    j = values.join(d, cond, "left")
    v = F.col("value")

    def dk(k: int) -> Column:
        return F.element_at("deciles", k)

    hi = (
        F.when(v >= dk(9), 1).when(v >= dk(8), 2).when(v >= dk(6), 3).when(v >= dk(5), 4)
        .when(v >= dk(3), 5).when(v >= dk(1), 6).otherwise(7)
    )
    lo = (
        F.when(v <= dk(1), 1).when(v <= dk(2), 2).when(v <= dk(4), 3).when(v <= dk(5), 4)
        .when(v <= dk(7), 5).when(v <= dk(9), 6).otherwise(7)
    )
    lower_better = [m for m, h in higher_is_better.items() if not h]
    grade = F.when(F.col("deciles").isNull() | v.isNull(), F.lit(None)).when(
        F.col("metric").isin(*lower_better) if lower_better else F.lit(False), lo
    ).otherwise(hi)
    return j.select(*keys, "metric", "value", grade.cast("int").alias("grade"))


def position_grade(position: Column, higher_is_better: Column) -> Column:
    """Name of a decile position 1-10; mirrored when lower is better."""
    eff = F.when(higher_is_better, position).otherwise(11 - position)
    e = None
    for edge, name in POSITION_GRADES:
        e = F.when(eff <= edge, name) if e is None else e.when(eff <= edge, name)
    return F.when(position.isNull(), F.lit(None).cast("string")).otherwise(e)


def grade_by_position(values: DataFrame, deciles: DataFrame, keys: list[str], group: list[str],
                      lower_is_better: tuple[str, ...] = ("debt",)) -> DataFrame:
    """Decile position (1 + deciles strictly below the value) and its grade name."""
    d = deciles.select(*[F.col(g).alias(f"_p_{g}") for g in group], F.col("metric").alias("_p_metric"), "deciles")
    cond = F.col("metric") == F.col("_p_metric")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_p_{g}"))
    j = values.join(d, cond, "left")
    pos = F.when(
        F.col("value").isNotNull() & F.col("deciles").isNotNull(),
        1 + F.size(F.filter("deciles", lambda x: x < F.col("value"))),
    )
    hib = ~F.col("metric").isin(*lower_is_better)
    return j.select(*keys, *group, "metric", "value", pos.cast("int").alias("position"),
                    position_grade(pos, hib).alias("grade"))


def _banded(score: Column, bands: list[tuple[float, str]], floor: str) -> Column:
    e = None
    for edge, name in bands:
        e = F.when(score >= edge, name) if e is None else e.when(score >= edge, name)
    return e.otherwise(floor)


def hybrid_score(wide: DataFrame, grades: DataFrame, kanitz: DataFrame, sums: DataFrame) -> DataFrame:
    """Composite of peer grades (30%), Kanitz score (40%) and classification confidence (30%).

    ``sums`` is :func:`~ledgerlens.operators.statements.class_sums`.
    """
    pts = F.create_map(*[x for k, v in GRADE_POINTS.items() for x in (F.lit(k), F.lit(float(v)))])
    g = grades.groupBy("company_id", "year").agg(
        (F.sum(F.coalesce(F.element_at(pts, F.col("grade")), F.lit(0.0))) / len(PEER_METRICS)).alias("grade_mean")
    )
    conf = sums.groupBy("company_id", "year").agg((F.sum("confidence") / F.sum("balances")).alias("confidence"))
    k = kanitz.select("company_id", "year", F.col("score").alias("kanitz_score"))
    j = (
        wide.select("company_id", "year")
        .join(g, ["company_id", "year"], "left")
        .join(k, ["company_id", "year"], "left")
        .join(conf, ["company_id", "year"], "left")
    )
    gm = F.coalesce(F.col("grade_mean"), F.lit(0.0))
    cf = F.coalesce(F.col("confidence"), F.lit(0.0))
    score = 0.3 * gm + 0.4 * F.coalesce(F.col("kanitz_score"), F.lit(0.0)) + 0.3 * 100.0 * cf
    d = j.select("company_id", "year", gm.alias("grade_mean"), "kanitz_score", cf.alias("confidence"),
                 score.alias("score"))
    return d.select("*", _banded(F.col("score"), SCORE_CLASSES, "E").alias("score_class"),
                    _banded(F.col("score"), RISK_LEVELS, "critical").alias("risk"))


def critical_companies(hybrid: DataFrame, kanitz: DataFrame) -> DataFrame:
    """High or critical risk, insolvent, or score below 40."""
    j = hybrid.join(kanitz.select("company_id", "year", "zone"), ["company_id", "year"], "left")
    cond = F.col("risk").isin("high", "critical") | (F.col("zone") == "insolvent") | (F.col("score") < 40)
    return j.where(cond).select("company_id", "year", "score", "risk", "zone")


def filing_totals_from_labels(year_end: DataFrame, resolved: DataFrame) -> DataFrame:
    """Assets, liabilities, equity, revenue and expense per filing from its labelled balances."""
    lab = resolved.where(F.col("class_code").isNotNull()).select("filing_id", "code", "class_code")
    j = year_end.select("filing_id", "code", "debit_amount").join(lab, ["filing_id", "code"])

    def s(*roots: str, negate: bool = False) -> Column:
        cond = None
        for r in roots:
            c = is_under("class_code", r)
            cond = c if cond is None else cond | c
        v = F.sum(F.when(cond, F.col("debit_amount")))
        return (-v if negate else v).cast(TOTAL)

    g = j.groupBy("filing_id").agg(
        s("1").alias("assets"), s("2", negate=True).alias("liabilities"), s("3", negate=True).alias("equity"),
        s("4", negate=True).alias("revenue"), s("5", "6").alias("expense"), F.count(F.lit(1)).alias("rows_used"),
    )
    result = (F.abs(F.col("revenue")) - F.abs(F.col("expense"))).cast(TOTAL)
    return g.select("filing_id", "assets", "liabilities", "equity", "revenue", "expense", result.alias("result"),
                    "rows_used")


def asset_band(assets: Column, small: float = 1_000_000, medium: float = 10_000_000) -> Column:
    return F.when(assets <= small, "small").when(assets <= medium, "medium").otherwise("large")
