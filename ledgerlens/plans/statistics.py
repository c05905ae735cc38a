"""Descriptive statistics of the company panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import stats
from ledgerlens.plans import sql_common as S
from ledgerlens.plans.audit import panel_of
from ledgerlens.plans.ledger import Ledger

PANEL_METRICS = ["assets", "net_revenue", "net_income", "current", "debt_ratio", "net_margin", "roa", "roe", "score"]
WINSOR_COLUMNS = ["current", "debt_ratio", "net_margin", "roa", "roe"]
PROFILE_METRICS = ["current", "debt_ratio", "net_margin", "roa", "roe", "score"]

_PANEL = S.with_ctes(*S.AUDIT)


def _q(c: str) -> str:
    return f'"{c}"'


def describe_metrics(spark: SparkSession, path: str, by: str | None = None) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the panel's measures."""
    return stats.describe_metrics(panel_of(Ledger.of(spark, path).stored()), PANEL_METRICS, by)


DESCRIBE_METRICS_SQL = _PANEL + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{m}' AS metric, CAST({_q(m)} AS DOUBLE) AS value FROM panel" for m in PANEL_METRICS
) + """)
SELECT CAST(NULL AS VARCHAR) AS section, metric, count(*) AS n, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM long WHERE value IS NOT NULL GROUP BY metric
"""


def band_counts(spark: SparkSession, path: str, closed: str = "below") -> DataFrame:
    """Company-years per band of the current and debt ratios."""
    return stats.band_counts(Ledger.of(spark, path).bs_ratios, closed)


def _band_sql() -> str:
    parts = []
    for metric, edges in stats.BAND_EDGES.items():
        whens = " ".join(f"WHEN {_q(metric)} < {b} THEN '{a}-{b}'" for a, b in zip(edges, edges[1:]))
        parts.append(
            f"SELECT '{metric}' AS metric, CASE WHEN {_q(metric)} IS NULL OR {_q(metric)} < {edges[0]} THEN 'none' "
            f"{whens} ELSE 'ge_{edges[-1]}' END AS band FROM bsr"
        )
    return S.with_ctes(*S.STATEMENTS, S.RATIOS) + ", x AS (" + " UNION ALL ".join(parts) + """)
SELECT metric, band, count(*) AS count, count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY metric) AS share
FROM x GROUP BY metric, band
"""


BAND_COUNTS_SQL = _band_sql()


def histogram(spark: SparkSession, path: str, metric: str = "current", bins: int = 50,
              clip: tuple[float, float] | None = None, log: bool = False) -> DataFrame:
    """Equal-width histogram of a panel measure after optional clipping or log scale."""
    return stats.histogram(panel_of(Ledger.of(spark, path)), metric, bins, clip, log)


HISTOGRAM_SQL = _PANEL + """
, v AS (SELECT CAST("current" AS DOUBLE) AS v FROM panel WHERE "current" IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT CASE WHEN (r.hi - r.lo) / 50.0 = 0 THEN 1
                  ELSE least(CAST(floor((v.v - r.lo) / ((r.hi - r.lo) / 50.0)) AS INTEGER) + 1, 50) END AS bin
      FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
s AS (SELECT CAST(unnest(range(1, 51)) AS INTEGER) AS bin)
SELECT s.bin, r.lo + (s.bin - 1) * ((r.hi - r.lo) / 50.0) AS lower, r.lo + s.bin * ((r.hi - r.lo) / 50.0) AS upper,
       coalesce(c.n, 0) AS count
FROM s CROSS JOIN r LEFT JOIN c USING (bin)
"""


def winsorize(spark: SparkSession, path: str, cols: list[str] | None = None, lo: float = 0.05,
              hi: float = 0.95) -> DataFrame:
    """Panel measures clamped to their 5th and 95th percentiles."""
    return stats.winsorize(panel_of(Ledger.of(spark, path).stored()), ["company_id", "year"], cols or WINSOR_COLUMNS, lo, hi)


WINSORIZE_SQL = _PANEL + """
, q AS (SELECT """ + ", ".join(
    f"quantile_cont({_q(c)}, 0.05) AS {c}_lo, quantile_cont({_q(c)}, 0.95) AS {c}_hi" for c in WINSOR_COLUMNS
) + """ FROM panel)
SELECT company_id, year, """ + ", ".join(
    f"CASE WHEN {_q(c)} IS NULL THEN NULL ELSE least(greatest(CAST({_q(c)} AS DOUBLE), q.{c}_lo), q.{c}_hi) END AS {_q(c)}"
    for c in WINSOR_COLUMNS
) + " FROM panel, q\n"


def correlation_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Pairwise Pearson correlation of the panel's measures."""
    return stats.correlation_matrix(panel_of(Ledger.of(spark, path)), PANEL_METRICS)


CORRELATION_MATRIX_SQL = _PANEL + ", pairs AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, count(*) AS n, CASE WHEN count(*) >= 2 AND var_pop(CAST({_q(a)} AS DOUBLE)) > 0 "
    f"AND var_pop(CAST({_q(b)} AS DOUBLE)) > 0 THEN greatest(least(corr(CAST({_q(a)} AS DOUBLE), CAST({_q(b)} AS DOUBLE)),"
    f" 1.0), -1.0) END AS r FROM panel WHERE {_q(a)} IS NOT NULL AND {_q(b)} IS NOT NULL"
    for a in PANEL_METRICS for b in PANEL_METRICS
) + ")\nSELECT * FROM pairs\n"


def group_profiles(spark: SparkSession, path: str, by: str = "section") -> DataFrame:
    """Size and mean measures per group, also rescaled 0 to 1 across groups."""
    return stats.group_profiles(panel_of(Ledger.of(spark, path)), by, PROFILE_METRICS)


GROUP_PROFILES_SQL = _PANEL + """
, g AS (SELECT CAST(section AS VARCHAR) AS group_value, count(*) AS size, """ + ", ".join(
    f"avg({_q(m)}) AS {_q(m)}" for m in PROFILE_METRICS
) + """ FROM panel GROUP BY section),
l AS (""" + " UNION ALL ".join(f"SELECT group_value, size, '{m}' AS metric, {_q(m)} AS mean FROM g"
                              for m in PROFILE_METRICS) + """)
SELECT group_value, metric, size, mean,
       CASE WHEN max(mean) OVER (PARTITION BY metric) - min(mean) OVER (PARTITION BY metric) = 0 THEN 0.0
            ELSE (mean - min(mean) OVER (PARTITION BY metric))
                 / (max(mean) OVER (PARTITION BY metric) - min(mean) OVER (PARTITION BY metric)) END AS scaled
FROM l
"""


def standardize_of(led: Ledger) -> DataFrame:
    return stats.standardize(panel_of(led))


def standardize(spark: SparkSession, path: str) -> DataFrame:
    """Z-scores of the panel's risk and ratio features with the population deviation."""
    return standardize_of(Ledger.of(spark, path))


def _standardize_sql() -> str:
    feats = {
        "current": '"current"', "debt_ratio": "debt_ratio", "net_margin": "net_margin", "roa": "roa", "roe": "roe",
        "score": "score", "evidence_count": "evidence_count", "log_assets": "log10(1 + CAST(assets AS DOUBLE))",
    }
    sel = ", ".join(f"CAST({e} AS DOUBLE) AS f_{k}" for k, e in feats.items())
    ok = " AND ".join(f"f_{k} IS NOT NULL AND isfinite(f_{k})" for k in feats)
    st = ", ".join(f"avg(f_{k}) AS m_{k}, stddev_pop(f_{k}) AS s_{k}" for k in feats)
    zs = ", ".join(
        f"CASE WHEN s_{k} = 0 THEN 0.0 ELSE (f_{k} - m_{k}) / s_{k} END AS {z}"
        for k, z in zip(feats, stats.Z_NAMES)
    )
    return _PANEL + f""", f AS (SELECT company_id, year, {sel} FROM panel),
kept AS (SELECT * FROM f WHERE {ok}),
st AS (SELECT {st} FROM kept)
SELECT company_id, year, {zs} FROM kept, st
"""


STANDARDIZE_SQL = _standardize_sql()
