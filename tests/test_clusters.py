"""Clustering, projection and anomaly laws on the standardised panel."""

import math

import pytest

from ledgerlens.plans import clusters as cl
from ledgerlens.plans import statistics as st
from tests.conftest import assert_same_rows


def test_cluster_quality_matches_sql(spark, sf001):
    assert_same_rows(cl.cluster_quality(spark, sf001), cl.CLUSTER_QUALITY_SQL, sf001, rel=1e-7)


def test_kmeans_laws(spark, sf001):
    z = {(r.company_id, r.year): r for r in st.standardize(spark, sf001).collect()}
    out = cl.cluster_companies(spark, sf001, k=4).collect()
    assert len(out) == len(z)
    members = {}
    for r in out:
        members.setdefault(r.cluster, []).append(z[(r.company_id, r.year)])
    assert set(members) == {0, 1, 2, 3}
    names = [c for c in z[next(iter(z))].asDict() if c.startswith("z_")]
    centres = {c: [sum(p[n] for p in ps) / len(ps) for n in names] for c, ps in members.items()}
    for r in out:
        p = z[(r.company_id, r.year)]
        d = {c: math.sqrt(sum((p[n] - v) ** 2 for n, v in zip(names, cen))) for c, cen in centres.items()}
        assert abs(d[r.cluster] - r.distance) < 1e-6
        assert d[r.cluster] <= min(d.values()) + 1e-9


def test_choose_k(spark, sf001):
    rows = cl.choose_k(spark, sf001).collect()
    assert [r.k for r in sorted(rows)] == list(range(2, 11))
    assert sum(r.best for r in rows) == 1
    assert all(-1 <= r.silhouette <= 1 for r in rows)
    inertia = {r.k: r.inertia for r in rows}
    for k in (2, 4, 9):
        alone = sum(r.distance**2 for r in cl.cluster_companies(spark, sf001, k).collect())
        assert inertia[k] == pytest.approx(alone, rel=0.01)


def test_kmeans_is_as_good_as_other_starts(spark, sf001):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from ledgerlens.operators.stats import Z_NAMES

    data = VectorAssembler(inputCols=Z_NAMES, outputCol="features").transform(st.standardize(spark, sf001)).cache()
    other = min(KMeans(k=4, seed=s, maxIter=100).fit(data).summary.trainingCost for s in range(3))
    assert sum(r.distance**2 for r in cl.cluster_companies(spark, sf001, 4).collect()) <= 1.01 * other


def test_pca(spark, sf001):
    rows = cl.pca_projection(spark, sf001).collect()
    assert rows
    assert 0 < rows[0].explained1 <= 1 and rows[0].explained2 <= rows[0].explained1
    n = len(rows)
    m1 = sum(r.pc1 for r in rows) / n
    v1 = sum((r.pc1 - m1) ** 2 for r in rows) / n
    v2 = sum((r.pc2 - sum(x.pc2 for x in rows) / n) ** 2 for x in [0] for r in rows) / n
    assert v1 >= v2 - 1e-9


def test_isolation_forest(spark, sf001):
    rows = cl.isolation_anomalies(spark, sf001).collect()
    n = len(rows)
    assert n >= 10
    assert all(0 < r.score < 1 for r in rows)
    assert sum(r.anomalous for r in rows) == math.ceil(0.1 * n)
    top = sorted(rows, key=lambda r: -r.score)[: math.ceil(0.1 * n)]
    assert all(r.anomalous for r in top)


def test_isolation_forest_finds_planted_outlier(spark):
    """A made-up extreme row among regular rows is flagged."""
    from ledgerlens.operators.clustering import isolation_scores

    cols = ["a", "b"]
    data = [(f"c{i:03d}", 2020, float(i % 7) / 7, float(i % 5) / 5) for i in range(200)]
    data.append(("outlier", 2020, 40.0, -40.0))
    df = spark.createDataFrame(data, "company_id string, year int, a double, b double")
    flags = {r.company_id: r.anomalous for r in isolation_scores(df, cols).collect()}
    assert flags["outlier"]


def test_anomaly_priority(spark, sf001):
    rows = cl.anomaly_priority(spark, sf001).collect()
    assert 0 < len(rows) <= 50
    ps = [r.priority_score for r in sorted(rows, key=lambda r: r.rank)]
    assert ps == sorted(ps, reverse=True)
    for r in rows:
        assert r.priority_score == pytest.approx(r.score + (5 if r.anomalous else 0))
