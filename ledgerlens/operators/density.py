"""Density clusters of points (DBSCAN), exact on the whole input and without a list of all close pairs.

Space is cut into blocks of a few thousand points by a tree of medians.  Two
blocks meet in one group, to which each sends only its points within ``eps`` of
the other's extent, so a task holds two blocks at most, and points far apart are
never compared.

* A first meeting counts the neighbours of every point, which tells the core points.
* The core points of one block fall into few connected sets; a second meeting
  names the sets that touch, and the sets that a border point touches.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_rank
from ledgerlens.operators.clustering import KEYS, stage

#: Points of a block, and the sample that places the cuts; the sample decides balance only, never a result.
BLOCK, SAMPLE = 4096, 16_384
#: Rows compared at once with a whole block.
TILE = 512


def _cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and cut of each inner node of a binary tree, in heap order; each halves its points on their widest axis."""
    axis, cut, parts = [], [], [sample]
    for _ in range(depth):
        halves = []
        for part in parts:
            spread = np.subtract(*np.percentile(part, [90, 10], axis=0)) if len(part) else np.zeros(sample.shape[1])
            axis.append(int(spread.argmax()))
            cut.append(float(np.median(part[:, axis[-1]])) if len(part) else 0.0)
            upper = part[:, axis[-1]] >= cut[-1]
            halves += [part[~upper], part[upper]]
        parts = halves
    return np.array(axis, int), np.array(cut)


def _blocks(points: DataFrame, cols: list[str]) -> DataFrame:
    """Points with the ``block`` they belong to."""
    sample = points.select(*cols).orderBy(F.xxhash64(*cols)).limit(SAMPLE).toPandas().to_numpy(float)
    depth = max(0, math.ceil(math.log2(min(points.count() / BLOCK, SAMPLE / 16))))
    axis, cut = _cuts(sample, depth)

    def place(batches):
        for pdf in batches:
            x, node = pdf[cols].to_numpy(float), np.zeros(len(pdf), int)
            for _ in range(depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), axis[node]] >= cut[node])
            yield pdf.assign(leaf=node)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)
    placed = stage(points.mapInPandas(place, f"{fields}, leaf long"))
    # A leaf with more points than the sample foretold is several blocks.
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / (2 * BLOCK)).alias("parts"))
    return placed.join(F.broadcast(sizes), "leaf").withColumn(
        "block", F.struct("leaf", F.pmod(F.xxhash64("id"), "parts").alias("part"))).drop("leaf", "parts")


def _meetings(points: DataFrame, cols: list[str], eps: float) -> DataFrame:
    """Each point once for its own block and for every other within ``eps``; ``low, high`` name the two blocks."""
    extent = points.groupBy(F.col("block").alias("other")).agg(
        *(f(c).alias(f"{name}_{c}") for c in cols for name, f in (("min", F.min), ("max", F.max))))
    gaps = [F.greatest(F.lit(0.0), F.col(f"min_{c}") - F.col(c), F.col(c) - F.col(f"max_{c}")) for c in cols]
    near = F.sqrt(reduce(lambda a, b: a + b, (g * g for g in gaps))) <= eps * (1 + 1e-9)
    met = points.join(F.broadcast(extent), near)
    return met.select(*points.columns, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _within(x: np.ndarray, y: np.ndarray, eps: float) -> np.ndarray:
    """Which rows of ``x`` and ``y`` are at most ``eps`` apart."""
    xx, yy = (x * x).sum(axis=1), (y * y).sum(axis=1)
    square = xx[:, None] + yy - 2 * x @ y.T
    near = square <= eps * eps
    # The quick form rounds; distances near eps are taken again from the differences.
    i, j = np.nonzero(np.abs(square - eps * eps) <= 1e-13 * (eps * eps + xx.max(initial=0) + yy.max(initial=0)))
    near[i, j] = np.sqrt(((x[i] - y[j]) ** 2).sum(axis=1)) <= eps
    return near


def _sides(pdf: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    """The points of a meeting against those that they meet: both ways, or a block with itself."""
    own = pdf["own"].to_numpy()
    if own.all() and pdf["alone"].iloc[0]:
        return [(pdf, pdf)]
    return [(pdf[own], pdf[~own]), (pdf[~own], pdf[own])]


def _tiles(left: pd.DataFrame, right: pd.DataFrame, cols: list[str], eps: float):
    """Slices of ``left`` with their closeness to all of ``right``."""
    x, y = left[cols].to_numpy(float), right[cols].to_numpy(float)
    for at in range(0, len(x), TILE):
        yield slice(at, at + TILE), _within(x[at:at + TILE], y, eps)


def _met(points: DataFrame, cols: list[str], eps: float, compare, schema: str) -> DataFrame:
    """Rows that ``compare`` finds in each meeting of two blocks."""
    met = _meetings(points, cols, eps).withColumns(
        {"own": F.col("block") == F.col("low"), "alone": F.col("low") == F.col("high")}).drop("block")

    def both(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([compare(left, right) for left, right in _sides(pdf)])

    return met.groupBy("low", "high").applyInPandas(both, schema)


def _connected(core: DataFrame, cols: list[str], eps: float) -> DataFrame:
    """``id, node``: the least core point among those of the same block that a core point is connected with."""
    def sets(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id")
        near = np.concatenate([tile for _, tile in _tiles(pdf, pdf, cols, eps)])
        first, open = np.zeros(len(pdf), int), np.ones(len(pdf), bool)
        for start in range(len(pdf)):
            front = np.array([start]) if open[start] else np.array([], int)
            while len(front):
                first[front], open[front] = start, False
                front = np.flatnonzero(near[front].any(axis=0) & open)
        ids = pdf["id"].to_numpy()
        return pd.DataFrame({"id": ids, "node": ids[first]})

    return core.groupBy("block").applyInPandas(sets, "id long, node long")


def least_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, root``: the least node that ``edges`` (``a, b``, both ways) lead to.

    Each round takes the least root among a node's neighbours and then that root's
    own root, so the way still to go about halves.
    """
    found = stage(nodes.select("node", F.col("node").alias("root")))
    while True:
        around = edges.join(found.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("root").alias("_near"))
        least = found.join(around, "node", "left").select("node", "root", F.least("root", "_near").alias("_up"))
        further = least.select(F.col("node").alias("_up"), F.col("_up").alias("_top"))
        moved = stage(least.join(further, "_up").select("node", F.col("_top").alias("root"), (F.col("_top") != F.col("root")).alias("moved")))
        found = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return found


def density_clusters(z: DataFrame, cols: list[str], eps: float = 0.5, min_points: int = 10) -> DataFrame:
    """Cluster of every row of ``z``, -1 for noise, and whether the row is a core point.

    A row is core if at least ``min_points`` rows, itself included, lie within
    ``eps``; core rows within ``eps`` share a cluster, and other rows within
    ``eps`` of a core row take the lowest such cluster.  An empty table gives an
    empty result.
    """
    rows = stage(z.select(*KEYS, *(F.col(c).cast("double").alias(c) for c in cols)))
    if rows.isEmpty():
        return rows.select(*KEYS, F.lit(False).alias("is_core"), F.lit(-1).alias("cluster"))
    # Equal points are one with a weight.
    points = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("weight"))
    points = stage(_blocks(stage(points.withColumn("id", F.monotonically_increasing_id())), cols))

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        weight = right["weight"].to_numpy()
        sums = [near @ weight for _, near in _tiles(left, right, cols, eps)]
        return pd.DataFrame({"id": left["id"], "n": np.concatenate([*sums, np.array([], int)])})

    counts = _met(points, cols, eps, count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    points = stage(points.join(counts, "id").withColumn("core", F.col("n") >= min_points).drop("n", "weight"))
    nodes = _connected(points.where("core"), cols, eps)
    points = stage(points.join(nodes, "id", "left").withColumn("node", F.coalesce("node", "id")))

    def touch(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        right = right[right["core"]]
        a, b, core = left["node"].to_numpy(), right["node"].to_numpy(), left["core"].to_numpy()
        found = []
        for part, near in _tiles(left, right, cols, eps):
            i, j = np.nonzero(near)
            found.append(pd.DataFrame({"a": a[part][i], "core": core[part][i], "b": b[j]}).drop_duplicates())
        return pd.concat([pd.DataFrame({"a": a[:0], "core": core[:0], "b": b[:0]}), *found]).query("a != b").drop_duplicates()

    links = stage(_met(points, cols, eps, touch, "a long, core boolean, b long").distinct())
    roots = least_reachable(points.where("core").select("node").distinct(), links.where("core").select("a", "b"))
    numbers = global_rank(roots.select("root").distinct(), [F.col("root")], "cluster")
    clusters = stage(roots.join(numbers, "root").select("node", (F.col("cluster") - 1).cast("int").alias("cluster")))
    border = links.where("not core").join(clusters.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
        F.min("cluster").alias("cluster"))
    known = points.join(clusters.unionByName(border), "node", "left").select(
        *cols, F.col("core").alias("is_core"), F.coalesce("cluster", F.lit(-1)).alias("cluster"))
    return rows.join(known, cols).select(*KEYS, "is_core", "cluster")
