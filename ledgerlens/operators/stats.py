"""Descriptive statistics over panel measures.

Quantiles are exact and interpolated (position p * (n - 1)); they are taken
from a global rank over range-partitioned values, so no group is gathered in
one task.  Population-wide constants (percentiles, means) are computed in one
aggregate, whose single row is joined to every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.ranking import global_rank

# Band edges of the current and debt ratios, as written in the band labels.
BAND_EDGES = {
    "current": ["0", "0.5", "1", "1.5", "2"],
    "debt_ratio": ["0", "0.3", "0.5", "0.7", "1"],
}

STANDARD_FEATURES = ["current", "debt_ratio", "net_margin", "roa", "roe", "score", "evidence_count", "log_assets"]
Z_NAMES = ["z_current", "z_debt_ratio", "z_net_margin", "z_roa", "z_roe", "z_score", "z_evidence", "z_log_assets"]


def exact_quantiles(values: DataFrame, group: list[str], probs: list[float]) -> DataFrame:
    """Interpolated quantiles per group: one row per (group, p) with ``q``.

    Position p * (n - 1) (0-based) in the sorted values; the two neighbouring
    order statistics are found by an equi-join on their global rank.
    """
    order = [*[F.col(g).asc_nulls_first() for g in group], F.col("value").asc()]
    ranked = global_rank(values.select(*group, "value"), order, "pos")
    stats = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("start"))
    t = stats.select(*group, "n", "start", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    h = F.col("p") * (F.col("n") - 1)
    t = t.select(*group, "p", "start", F.floor(h).cast("long").alias("lo"), F.ceil(h).cast("long").alias("hi"),
                 (h - F.floor(h)).alias("frac"))
    v = ranked.select("pos", "value")
    j = (
        t.join(v.withColumnRenamed("pos", "lo_pos").withColumnRenamed("value", "v_lo"),
               F.col("lo_pos") == F.col("start") + F.col("lo"))
        .join(v.withColumnRenamed("pos", "hi_pos").withColumnRenamed("value", "v_hi"),
              F.col("hi_pos") == F.col("start") + F.col("hi"))
    )
    q = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")
    return j.select(*group, "p", q.alias("q"))


def describe_metrics(df: DataFrame, metrics: list[str], by: str | None = None) -> DataFrame:
    """n, mean, sample sd, min, quartiles and max per metric (and per ``by`` group)."""
    keys = [by] if by else []
    long = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        keys, metrics, "metric", "value"
    ).where(F.col("value").isNotNull())
    if not by:
        long = long.withColumn("section", F.lit(None).cast("string"))
    else:
        long = long.withColumnRenamed(by, "section")
    g = ["section", "metric"]
    basic = long.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_quantiles(long, g, [0.25, 0.5, 0.75]).groupBy(*g).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n) for p, n in ((0.25, "q1"), (0.5, "median"),
                                                                               (0.75, "q3"))]
    )
    b, qq = basic.alias("b"), q.alias("q")
    cond = F.col("b.section").eqNullSafe(F.col("q.section")) & (F.col("b.metric") == F.col("q.metric"))
    return b.join(qq, cond).select(
        "b.section", "b.metric", "n", "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min", "q1", "median",
        "q3", "max",
    )


def band_counts(ratios: DataFrame, closed: str = "below") -> DataFrame:
    """Count and share of company-years per band of the current and debt ratios."""
    parts = []
    for metric, edges in BAND_EDGES.items():
        v = F.col(metric)
        nums = [float(e) for e in edges]
        if closed == "below":
            e = F.when(v.isNull() | (v < nums[0]), "none")
            for lo, hi, a, b in zip(nums, nums[1:], edges, edges[1:]):
                e = e.when(v < hi, f"{a}-{b}")
            e = e.otherwise(f"ge_{edges[-1]}")
        else:
            e = F.when(v.isNull() | (v <= nums[0]), "none")
            for lo, hi, a, b in zip(nums, nums[1:], edges, edges[1:]):
                e = e.when(v <= hi, f"{a}-{b}")
            e = e.otherwise(f"gt_{edges[-1]}")
        parts.append(F.struct(F.lit(metric).alias("metric"), e.alias("band")))
    x = ratios.select(F.explode(F.array(*parts)).alias("x")).select("x.*")
    g = x.groupBy("metric", "band").agg(F.count(F.lit(1)).alias("count"))
    return g.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy("metric")))


def histogram(df: DataFrame, metric: str, bins: int = 50, clip: tuple[float, float] | None = None,
              log: bool = False) -> DataFrame:
    """Equal-width histogram with every bin listed, empty bins included."""
    v = F.col(metric).cast("double")
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    if clip is not None:
        vals = vals.select(F.least(F.greatest(F.col("v"), F.lit(float(clip[0]))), F.lit(float(clip[1]))).alias("v"))
    if log:
        vals = vals.where(F.col("v") > 0).select(F.log10("v").alias("v"))
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    w = (hi - lo) / F.lit(float(bins))
    b = F.when(w == 0, F.lit(1)).otherwise(F.least(F.floor((F.col("v") - lo) / w) + 1, F.lit(bins)))
    counts = vals.select(b.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = spine.join(counts, "bin", "left")
    return out.select(
        "bin", (lo + (F.col("bin") - 1) * w).alias("lower"), (lo + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def winsorize(df: DataFrame, keys: list[str], cols: list[str], lo: float = 0.05, hi: float = 0.95) -> DataFrame:
    """Clamp each column into its [lo, hi] interpolated percentiles; nulls stay null."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "metric", "value").where(
        F.col("value").isNotNull())
    q = exact_quantiles(long, ["metric"], [lo, hi])
    bounds = q.groupBy().agg(*[
        F.max(F.when((F.col("metric") == c) & (F.col("p") == p), F.col("q"))).alias(f"{c}_{tag}")
        for c in cols for p, tag in ((lo, "lo"), (hi, "hi"))
    ])
    bounds = bounds.select(*[F.col(c).alias(f"_{c}") for c in bounds.columns])
    out = []
    for c in cols:
        x = F.col(c).cast("double")
        clamped = F.least(F.greatest(x, F.col(f"_{c}_lo")), F.col(f"_{c}_hi"))
        out.append(F.when(x.isNotNull(), clamped).alias(c))
    return df.crossJoin(F.broadcast(bounds)).select(*keys, *out)


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair (both orders and the diagonal)."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs
    ])).alias("p")).select("p.*").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    g = x.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("a").alias("va"), F.var_pop("b").alias("vb"), F.corr("a", "b").alias("r")
    )
    r = F.when((F.col("n") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0), F.least(F.greatest("r", F.lit(-1.0)), F.lit(1.0)))
    one = g.select("x", "y", "n", r.alias("r"))
    mirror = one.where(F.col("x") != F.col("y")).select(F.col("y").alias("x"), F.col("x").alias("y"), "n", "r")
    spine = df.sparkSession.createDataFrame([(a, b) for a in cols for b in cols], "x string, y string")
    return spine.join(one.unionByName(mirror), ["x", "y"], "left").select(
        "x", "y", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "r")


def group_profiles(df: DataFrame, by: str, metrics: list[str]) -> DataFrame:
    """Group size and mean per metric, rescaled 0-1 across groups."""
    g = df.groupBy(F.col(by).cast("string").alias("group_value")).agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(m).alias(m) for m in metrics]
    )
    long = g.unpivot(["group_value", "size"], metrics, "metric", "mean")
    w = Window.partitionBy("metric")
    mn, mx = F.min("mean").over(w), F.max("mean").over(w)
    scaled = F.when(mx - mn == 0, 0.0).otherwise((F.col("mean") - mn) / (mx - mn))
    return long.select("group_value", "metric", "size", "mean", scaled.alias("scaled"))


def standardize(panel: DataFrame) -> DataFrame:
    """Z-scores (population sd) of the eight risk and ratio features; rows with any null or non-finite dropped."""
    feats = panel.select(
        "company_id", "year", *[F.col(c).cast("double").alias(c) for c in STANDARD_FEATURES[:-1]],
        F.log10(1 + F.col("assets").cast("double")).alias("log_assets"),
    )
    ok = None
    for c in STANDARD_FEATURES:
        good = F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))
        ok = good if ok is None else ok & good
    kept = feats.where(ok)
    st = kept.agg(*[F.avg(c).alias(f"m_{c}") for c in STANDARD_FEATURES],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in STANDARD_FEATURES])
    zs = [F.when(F.col(f"s_{c}") == 0, 0.0).otherwise((F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).alias(z)
          for c, z in zip(STANDARD_FEATURES, Z_NAMES)]
    return kept.crossJoin(F.broadcast(st)).select("company_id", "year", *zs)
