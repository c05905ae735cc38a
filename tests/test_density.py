"""Density clusters against brute force."""

import time

import numpy as np
import pytest

from ledgerlens.operators import density
from ledgerlens.operators.density import density_clusters
from ledgerlens.operators.stats import Z_NAMES
from ledgerlens.plans import clusters
from ledgerlens.plans import statistics as st


def check(points, found, eps=0.5, min_points=10):
    """``found`` holds (core, cluster) of each point; cluster ids are free, but border points take the lowest."""
    near = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2)) <= eps
    core = near.sum(axis=1) >= min_points
    assert [bool(c) for c, _ in found] == core.tolist()
    label = np.array([k for _, k in found])
    group = np.arange(len(points))
    while True:
        least = np.where(near & core[None] & core[:, None], group[None], len(points)).min(axis=1)
        moved = np.where(core, np.minimum(group, least), group)
        if (moved == group).all():
            break
        group = moved
    pairs = {(g, k) for g, k, c in zip(group, label, core) if c}
    assert len(pairs) == len({g for g, _ in pairs}) == len({k for _, k in pairs})
    assert {k for _, k in pairs} == set(range(len(pairs)))
    for i in np.flatnonzero(~core):
        assert label[i] == min((label[j] for j in np.flatnonzero(near[i] & core)), default=-1)
    return len(pairs), int((label == -1).sum())


def run(spark, points, **options):
    cols = [f"x{i}" for i in range(points.shape[1])]
    rows = [(f"c{i}", 2020, *map(float, p)) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "company_id string, year int, " + ", ".join(f"{c} double" for c in cols))
    found = {r.company_id: (r.is_core, r.cluster) for r in density_clusters(table, cols, **options).collect()}
    return [found[f"c{i}"] for i in range(len(points))]


@pytest.mark.parametrize("dims", [2, 8])
def test_matches_brute_force(spark, dims):
    rng = np.random.default_rng(dims)
    blobs = [rng.normal(c, s, (n, dims)) for c, s, n in ((0, 0.02, 1000), (0.45, 0.05, 200), (3, 0.2, 400), (-2, 1.0, 380))]
    points = np.concatenate([*blobs, np.tile([[0.5] * dims], (12, 1)), [[1000.0] * dims], np.zeros((7, dims))])
    groups, noise = check(points, run(spark, points))
    assert groups > 1 and noise > 0


def test_spread_points_take_no_longer_than_dense_ones(spark):
    """Hardly any of these points share a cell of the clustering radius, so cells alone save no comparison."""
    points = np.random.default_rng(5).normal(0, 1, (8000, 8))
    began = time.monotonic()
    found = run(spark, points)
    assert time.monotonic() - began < 60
    some = np.arange(0, len(points), 40)
    near = np.sqrt(((points[some, None] - points[None]) ** 2).sum(axis=2)) <= 0.5
    assert [found[i][0] for i in some] == (near.sum(axis=1) >= 10).tolist()


@pytest.mark.parametrize("block", [64, 500])
def test_many_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(density, "BLOCK", block)
    rng = np.random.default_rng(block)
    points = np.concatenate([rng.normal(c, s, (n, 3)) for c, s, n in ((0, 0.3, 900), (2.5, 0.6, 500), (-3, 2.0, 300))])
    groups, noise = check(points, run(spark, points))
    assert groups > 1 and noise > 0


def test_company_years(spark, sf001):
    z = {(r.company_id, r.year): [r[c] for c in Z_NAMES] for r in st.standardize(spark, sf001).collect()}
    found = {(r.company_id, r.year): (r.is_core, r.cluster) for r in clusters.density_clusters(spark, sf001).collect()}
    assert found.keys() == z.keys()
    check(np.array([z[k] for k in found], float), list(found.values()))


def test_no_points(spark):
    assert run(spark, np.empty((0, 3))) == []
