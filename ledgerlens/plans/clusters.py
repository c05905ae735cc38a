"""Clusters, projections and anomaly ranking of standardised company-years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import top_k_ranked
from ledgerlens.operators import clustering, density
from ledgerlens.operators.stats import Z_NAMES
from ledgerlens.plans import statistics as st
from ledgerlens.plans.audit import panel_of
from ledgerlens.plans.ledger import Ledger

# Anomaly bonus and priority bands (lower edge exclusive, upper inclusive).
ANOMALY_BONUS = 5.0
PRIORITY_BANDS = [(0, 5, "low"), (5, 8, "medium"), (8, 11, "high"), (11, 100, "critical")]


def _z(led: Ledger) -> DataFrame:
    return st.standardize_of(led)


def cluster_companies(spark: SparkSession, path: str, k: int = 4) -> DataFrame:
    """K-means cluster and distance to centre of each standardised company-year."""
    return clustering.cluster_companies(_z(Ledger.of(spark, path)), Z_NAMES, k)


def choose_k(spark: SparkSession, path: str) -> DataFrame:
    """Inertia and silhouette for k = 2..10 and the best k."""
    return clustering.choose_k(_z(Ledger.of(spark, path)), Z_NAMES)


def cluster_quality(spark: SparkSession, path: str) -> DataFrame:
    """Davies-Bouldin and Calinski-Harabasz indices of the sector labels on standardised features."""
    led = Ledger.of(spark, path).stored()
    pts = _z(led).join(panel_of(led).select("company_id", "year", "section"), ["company_id", "year"])
    return clustering.cluster_quality(pts, Z_NAMES, "section")


def density_clusters(spark: SparkSession, path: str, eps: float = 0.5, min_points: int = 10) -> DataFrame:
    """Density-based cluster of every standardised company-year; -1 marks noise."""
    return density.density_clusters(_z(Ledger.of(spark, path)), Z_NAMES, eps, min_points)


def pca_projection(spark: SparkSession, path: str, k: int = 2) -> DataFrame:
    """Principal components of the standardised features and each row's projection."""
    return clustering.pca_projection(_z(Ledger.of(spark, path)), Z_NAMES, k)


def isolation_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """Isolation-forest anomaly score of each company-year; the most isolated tenth flagged."""
    return clustering.isolation_scores(_z(Ledger.of(spark, path)), Z_NAMES)


def anomaly_priority_of(panel: DataFrame, flags: DataFrame, k: int = 50) -> DataFrame:
    j = panel.select("company_id", "year", "score").join(
        flags.select("company_id", "year", "anomalous"), ["company_id", "year"])
    ps = F.col("score") + F.when(F.col("anomalous"), ANOMALY_BONUS).otherwise(0.0)
    band = F.when(F.col("priority_score") <= 0, "none")
    for lo, hi, name in PRIORITY_BANDS:
        band = band.when((F.col("priority_score") > lo) & (F.col("priority_score") <= hi), name)
    d = j.withColumn("priority_score", ps).withColumn("band", band)
    r = top_k_ranked(d, [F.col("priority_score").desc(), F.col("company_id").asc(), F.col("year").asc()], k)
    return r.select("rank", "company_id", "year", "score", "anomalous", "priority_score", "band")


def anomaly_priority(spark: SparkSession, path: str, k: int = 50) -> DataFrame:
    """Audit ranking with an anomaly bonus on the risk score, banded, top 50."""
    led = Ledger.of(spark, path).stored()
    return anomaly_priority_of(panel_of(led), clustering.isolation_scores(_z(led), Z_NAMES), k)


CLUSTER_QUALITY_SQL = st.STANDARDIZE_SQL.replace(
    "SELECT company_id, year, CASE WHEN s_current", "SELECT company_id, year, section, CASE WHEN s_current", 1
).replace("f AS (SELECT company_id, year,", "f AS (SELECT company_id, year, section,", 1).replace(
    "\nSELECT company_id, year, section, CASE", "\n, z AS (SELECT company_id, year, section, CASE", 1
)

CLUSTER_QUALITY_SQL += """)
, p AS (SELECT coalesce(section, '<null>') AS l, * FROM z),
cen AS (SELECT l, count(*) AS n, """ + ", ".join(f"avg({z}) AS m_{z}" for z in Z_NAMES) + """ FROM p GROUP BY l),
d AS (SELECT p.l, sqrt(""" + " + ".join(f"pow(p.{z} - c.m_{z}, 2)" for z in Z_NAMES) + """) AS dist
      FROM p JOIN cen c USING (l)),
s AS (SELECT l, avg(dist) AS s, sum(dist * dist) AS w FROM d GROUP BY l),
pair AS (SELECT a.l AS i, b.l AS j, sqrt(""" + " + ".join(f"pow(a.m_{z} - b.m_{z}, 2)" for z in Z_NAMES) + """) AS dij
         FROM cen a JOIN cen b ON a.l <> b.l),
db AS (SELECT avg(worst) AS db FROM (SELECT pair.i, max((si.s + sj.s) / pair.dij) AS worst
                                     FROM pair JOIN s si ON si.l = pair.i JOIN s sj ON sj.l = pair.j GROUP BY pair.i) x),
tot AS (SELECT sum(n) AS npts, count(*) AS k, """ + ", ".join(f"sum(n * m_{z}) / sum(n) AS o_{z}" for z in Z_NAMES) + """
        FROM cen),
bt AS (SELECT sum(c.n * (""" + " + ".join(f"pow(c.m_{z} - t.o_{z}, 2)" for z in Z_NAMES) + """)) AS between
       FROM cen c, tot t)
SELECT t.k AS labels, t.npts AS points,
       CASE WHEN t.k >= 2 AND t.npts > t.k THEN db.db END AS davies_bouldin,
       CASE WHEN t.k >= 2 AND t.npts > t.k THEN (bt.between / (t.k - 1)) / ((SELECT sum(w) FROM s) / (t.npts - t.k)) END
         AS calinski_harabasz
FROM tot t, db, bt
"""
