"""Clustering, projection and anomaly scoring of standardised company-years.

PCA is MLlib's distributed implementation.  K-means advances all starts of
all numbers of clusters in one aggregate a round.  The isolation
forest samples at most 256 rows per tree by key hash, grows each tree in its
own task (``applyInPandas``; a group is bounded by the sample size), gathers
the small trees and scores every row in Arrow batches (``mapInPandas``).
Silhouettes use a bounded uniform sample that is broadcast to the scoring
tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_rank
from ledgerlens.sources.workspace import work_dir

KEYS = ["company_id", "year"]
MAX_CENTRES = 10_000
SILHOUETTE_SAMPLE = 10_000
SILHOUETTE_BLOCK = 256
MAX_ROUNDS = 300


def _vector(df: DataFrame, cols: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol="features").transform(df)


def stage(df: DataFrame) -> DataFrame:
    """Cut the lineage of an input that iterative fits read many times (reliable checkpoint)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _sample(z: DataFrame, cols: list[str]) -> DataFrame:
    """At most ``SILHOUETTE_SAMPLE`` rows, drawn evenly by a hash of their keys."""
    h = F.xxhash64(*[F.col(c) for c in KEYS])
    return global_rank(z.select(*KEYS, *cols, h.alias("_h")), [F.col("_h").asc(), *[F.col(c) for c in KEYS]],
                       "_r").where(F.col("_r") <= SILHOUETTE_SAMPLE).drop("_h", "_r")


def _totals(x: np.ndarray, models: list[np.ndarray]) -> np.ndarray:
    """For each centre of each model, the sum and the number of the rows nearest to it, and their squared distances."""
    out = []
    for centres in models:
        square = np.maximum((x**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * x @ centres.T, 0)
        own = square.argmin(axis=1)
        member = np.eye(len(centres))[own]
        out.append(np.column_stack([member.T @ x, member.sum(axis=0), member.T @ square[np.arange(len(x)), own]]))
    return np.concatenate(out)


def _moved(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The mean of each centre's rows; a centre without rows stays."""
    n = totals[:, -2:-1]
    return np.where(n > 0, totals[:, :-2] / np.maximum(n, 1), centres)


def _seeded(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Centres for the first round: rows drawn far from each other, then settled on the sample itself."""
    centres = x[rng.integers(len(x))][None]
    while len(centres) < k:
        far = ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, x[rng.choice(len(x), p=far / far.sum() if far.sum() else None)]])
    for _ in range(MAX_ROUNDS):
        before, centres = centres, _moved(_totals(x, [centres]), centres)
        if np.allclose(before, centres, rtol=0, atol=1e-9):
            break
    return centres


def kmeans(z: DataFrame, cols: list[str], ks: list[int], starts: int = 10, seed: int = 17,
           sample: np.ndarray | None = None) -> dict[int, tuple[np.ndarray, float]]:
    """For each k the centres with the lowest within-cluster sum of squares of ``starts`` runs, and that sum.

    All runs for all k advance together: one aggregate a round over the whole
    input, until no centre moves.  First centres come from a bounded sample.
    """
    if sample is None:
        sample = _sample(z, cols).select(*cols).toPandas().to_numpy(dtype=float)
    runs = [(k, _seeded(sample, k, np.random.default_rng([seed, k, s]))) for k in ks for s in range(starts)] if len(sample) else []
    sizes = ", ".join(f"t{i} double" for i in range(len(cols) + 2))
    best: dict[int, tuple[np.ndarray, float]] = {}
    for turn in range(MAX_ROUNDS):
        if not runs:
            break
        models = [centres for _, centres in runs]

        def add(batches, models=models):
            total = 0
            for pdf in batches:
                total = total + _totals(pdf.to_numpy(dtype=float), models)
            if np.ndim(total):
                yield pd.DataFrame(total, columns=[f"t{i}" for i in range(total.shape[1])]).rename_axis("centre").reset_index()

        sums = z.select(*cols).mapInPandas(add, f"centre long, {sizes}").groupBy("centre").sum().orderBy("centre")
        totals = sums.toPandas().iloc[:, 2:].to_numpy()  # a row for each centre of each run
        left, at = [], 0
        for k, centres in runs:
            mine, at = totals[at:at + k], at + k
            moved = _moved(mine, centres)
            if turn + 1 < MAX_ROUNDS and not np.allclose(moved, centres, rtol=0, atol=1e-9):
                left.append((k, moved))
            elif k not in best or mine[:, -1].sum() < best[k][1]:
                best[k] = moved, float(mine[:, -1].sum())
        runs = left
    return best


def _nearest(centres: np.ndarray, cols: list[str]) -> tuple[Column, Column]:
    """The nearest centre of a row (ties: the lowest) and its distance."""
    square = lambda c: sum((F.pow(F.col(col) - float(v), 2) for col, v in zip(cols, c)), F.lit(0.0))
    squares = F.array(*map(square, centres))
    least = F.array_min(squares)
    return (F.array_position(squares, least) - 1).cast("int"), F.sqrt(least)


def cluster_companies(z: DataFrame, cols: list[str], k: int = 4, starts: int = 10) -> DataFrame:
    """Cluster id (0..k-1) and distance to its centre for every standardised company-year."""
    z = stage(z.select(*KEYS, *cols))
    found = kmeans(z, cols, [k], starts)
    if not found:
        return z.select(*KEYS, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    cluster, distance = _nearest(found[k][0], cols)
    return z.select(*KEYS, cluster.alias("cluster"), distance.alias("distance"))


def _silhouette(points: pd.DataFrame, labels: np.ndarray, sample_x: np.ndarray, sample_l: np.ndarray) -> np.ndarray:
    """Silhouette of each point against the sample (mean Euclidean distances per cluster)."""
    x = points.to_numpy(dtype=float)
    clusters, which = np.unique(sample_l, return_inverse=True)
    member = np.eye(len(clusters))[which]
    sizes = member.sum(axis=0)
    own = np.searchsorted(clusters, labels)
    out = np.zeros(len(x))
    for at in range(0, len(x), SILHOUETTE_BLOCK):
        some, mine = x[at:at + SILHOUETTE_BLOCK], own[at:at + SILHOUETTE_BLOCK]
        rows = np.arange(len(some))
        square = (some**2).sum(axis=1)[:, None] + (sample_x**2).sum(axis=1) - 2 * some @ sample_x.T
        total = np.sqrt(np.maximum(square, 0)) @ member
        a = total[rows, mine] / np.maximum(sizes[mine] - 1, 1)
        mean = total / sizes
        mean[rows, mine] = np.inf
        b = mean.min(axis=1)
        most = np.maximum(a, b)
        known = (sizes[mine] > 1) & np.isfinite(b) & (most > 0)
        out[at + rows[known]] = (b[known] - a[known]) / most[known]
    return out


def choose_k(z: DataFrame, cols: list[str], ks=range(2, 11), starts: int = 10) -> DataFrame:
    """Inertia and silhouette (on a bounded uniform sample) per k; best k by silhouette, ties to the smaller."""
    spark = z.sparkSession
    z = stage(z.select(*KEYS, *cols))
    sample = stage(_sample(z, cols))
    points = sample.select(*cols).toPandas().to_numpy(dtype=float)  # bounded by the sample size
    models = kmeans(z, cols, list(ks), starts, sample=points)
    own = {k: ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) for k, (centres, _) in models.items()}

    def score(batches):
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            for k, (centres, _) in models.items():
                mine = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
                yield pd.DataFrame({"k": k, "s": _silhouette(pdf, mine, points, own[k])})

    found = sample.select(*cols).mapInPandas(score, "k int, s double").groupBy("k").agg(F.avg("s").alias("s")).collect()
    silhouette = {r["k"]: r["s"] for r in found}
    best = max(silhouette, key=lambda k: (silhouette[k], -k), default=None)
    return spark.createDataFrame([(k, models[k][1], silhouette[k], k == best) for k in sorted(models)],
                                 "k int, inertia double, silhouette double, best boolean")


def cluster_quality(points: DataFrame, cols: list[str], label: str) -> DataFrame:
    """Davies-Bouldin and Calinski-Harabasz indices of given labels (null is its own label)."""
    spark = points.sparkSession
    lab = F.coalesce(F.col(label).cast("string"), F.lit("\u0000null"))
    p = points.select(lab.alias("_l"), *cols)
    cen = p.groupBy("_l").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in cols])
    centres = cen.limit(MAX_CENTRES + 1).collect()
    if len(centres) > MAX_CENTRES:
        raise ValueError("too many labels")
    n_pts = sum(r["n"] for r in centres)
    K = len(centres)
    if K < 2 or n_pts <= K:
        return spark.createDataFrame([(K, n_pts, None, None)],
                                     "labels bigint, points bigint, davies_bouldin double, calinski_harabasz double")
    j = p.join(F.broadcast(cen), "_l")
    d2 = None
    for c in cols:
        t = F.pow(F.col(c) - F.col(f"m_{c}"), 2)
        d2 = t if d2 is None else d2 + t
    per = j.groupBy("_l").agg(F.avg(F.sqrt(d2)).alias("s"), F.sum(d2).alias("w")).collect()
    s = {r["_l"]: r["s"] for r in per}
    within = sum(r["w"] for r in per)
    C = {r["_l"]: np.array([r[f"m_{c}"] for c in cols], dtype=float) for r in centres}
    sizes = {r["_l"]: r["n"] for r in centres}
    overall = sum(C[l] * sizes[l] for l in C) / n_pts
    db = 0.0
    for i in C:
        worst = 0.0
        for j2 in C:
            if i == j2:
                continue
            dij = float(np.sqrt(((C[i] - C[j2]) ** 2).sum()))
            v = (s[i] + s[j2]) / dij if dij > 0 else math.inf
            worst = max(worst, v)
        db += worst
    db /= K
    between = sum(sizes[l] * float(((C[l] - overall) ** 2).sum()) for l in C)
    ch = (between / (K - 1)) / (within / (n_pts - K)) if within > 0 else None
    return spark.createDataFrame([(K, n_pts, float(db), ch)],
                                 "labels bigint, points bigint, davies_bouldin double, calinski_harabasz double")


def pca_projection(z: DataFrame, cols: list[str], k: int = 2) -> DataFrame:
    """Top-k principal components (largest loading positive), explained variance and projections."""
    z = stage(z.select(*KEYS, *cols))
    data = _vector(z, cols)
    model = PCA(k=k, inputCol="features", outputCol="pca").fit(data)
    comps = model.pc.toArray()  # columns are components
    signs = [1.0 if comps[np.argmax(np.abs(comps[:, j])), j] >= 0 else -1.0 for j in range(k)]
    explained = [float(x) for x in model.explainedVariance.toArray()]
    proj = []
    for j in range(k):
        e = None
        for i, c in enumerate(cols):
            t = F.col(c) * float(comps[i, j] * signs[j])
            e = t if e is None else e + t
        proj.append(e.alias(f"pc{j + 1}"))
    return z.select(*KEYS, *proj, *[F.lit(explained[j]).alias(f"explained{j + 1}") for j in range(k)])


# ---- isolation forest ----------------------------------------------------------------

EULER = 0.5772156649015329


def c_factor(n: int) -> float:
    """Average unsuccessful search length in a binary search tree of n items."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


TREE_SCHEMA = "tree int, node int, feature int, split double, left int, right int, size int"


def _grow(pdf: pd.DataFrame, cols: list[str], max_depth: int) -> pd.DataFrame:
    tree = int(pdf["tree"].iloc[0])
    rng = np.random.default_rng(1_000_003 * (tree + 1))
    x = pdf[cols].to_numpy(dtype=float)
    nodes = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([tree, me, -1, 0.0, -1, -1, int(len(idx))])
        if depth >= max_depth or len(idx) <= 1:
            return me
        sub = x[idx]
        spans = sub.max(axis=0) - sub.min(axis=0)
        usable = np.flatnonzero(spans > 0)
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        lo, hi = sub[:, f].min(), sub[:, f].max()
        s = float(rng.uniform(lo, hi))
        left = idx[sub[:, f] < s]
        right = idx[sub[:, f] >= s]
        nodes[me][2], nodes[me][3] = f, s
        nodes[me][4] = build(left, depth + 1)
        nodes[me][5] = build(right, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return pd.DataFrame(nodes, columns=["tree", "node", "feature", "split", "left", "right", "size"])


def _path_lengths(x: np.ndarray, tree: pd.DataFrame) -> np.ndarray:
    feat = tree["feature"].to_numpy()
    split = tree["split"].to_numpy()
    left = tree["left"].to_numpy()
    right = tree["right"].to_numpy()
    size = tree["size"].to_numpy()
    node = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x))
    active = feat[node] >= 0
    while active.any():
        i = np.flatnonzero(active)
        n = node[i]
        go_left = x[i, feat[n]] < split[n]
        node[i] = np.where(go_left, left[n], right[n])
        depth[i] += 1
        active = feat[node] >= 0
    return depth + np.array([c_factor(int(s)) for s in size[node]])


def isolation_scores(z: DataFrame, cols: list[str], trees: int = 100, sample: int = 256,
                     contamination: float = 0.1) -> DataFrame:
    """Isolation-forest score of every row and the flag for the top ``contamination`` share."""
    spark = z.sparkSession
    z = stage(z.select(*KEYS, *cols))
    n = z.count()
    if n < 10:
        return spark.createDataFrame([], "company_id string, year int, score double, anomalous boolean")
    psi = min(sample, n)
    keep = min(1.0, 4.0 * psi / n)
    key = F.xxhash64(*[F.col(c) for c in KEYS])
    h = (F.abs(F.xxhash64(key, F.col("t"))) % 1_000_000_007) / 1_000_000_007.0
    picks = z.select(*KEYS, *cols, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("t")) if keep >= 1.0 else \
        z.select(*KEYS, *cols, F.explode(F.filter(
            F.sequence(F.lit(0), F.lit(trees - 1)),
            lambda t: (F.abs(F.xxhash64(key, t)) % 1_000_000_007) / 1_000_000_007.0 < keep)).alias("t"))
    from pyspark.sql.window import Window

    w = Window.partitionBy("t").orderBy(h, *[F.col(c) for c in KEYS])
    samp = picks.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).drop("_r")
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    grown = samp.withColumnRenamed("t", "tree").groupBy("tree").applyInPandas(
        lambda pdf: _grow(pdf, cols, max_depth), TREE_SCHEMA)
    forest = grown.toPandas()  # trees x at most 2 * sample nodes: bounded
    cn = c_factor(psi)
    groups = [g for _, g in forest.groupby("tree")]

    def score(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            total = np.zeros(len(x))
            for g in groups:
                total += _path_lengths(x, g)
            s = np.power(2.0, -(total / len(groups)) / cn)
            yield pd.DataFrame({"company_id": pdf["company_id"], "year": pdf["year"], "score": s})

    scored = z.select(*KEYS, *cols).mapInPandas(score, "company_id string, year int, score double")
    flagged = math.ceil(contamination * n)
    ranked = global_rank(scored, [F.col("score").desc(), *[F.col(c).asc() for c in KEYS]], "_r")
    return ranked.select(*KEYS, "score", (F.col("_r") <= flagged).alias("anomalous"))
