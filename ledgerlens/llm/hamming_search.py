"""Nearest vectors by multi-index hashing: binary codes, probed by substring, then ranked by distance.

Codes are signs of the vectors under learned rotations (iterative
quantisation), several rotations side by side until a code has ``BITS`` bits.
If two codes differ in at most R bits, then by the pigeonhole principle they
differ in at most r_i bits of some substring i, where the r_i + 1 add up to
R + 1.  Each substring is a table of 256 buckets; probing the buckets within
r_i of the query's retrieves every code within R.  These are ranked by exact
Euclidean distance.

The rotations and R are fitted on a bounded sample; every row is indexed.  R
covers ``COVER`` of the sample's own neighbour pairs.  In a larger table true
neighbours lie nearer, so recall only rises.  A query that finds fewer than k
is searched again without a radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.staging import stored

SAMPLE = 4096
BITS = 256
COVER = 0.98
BLOCK = 4096
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def usable(v: Column) -> Column:
    """False for vectors that are null, zero, or hold a null or a number that is not finite."""
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def _rotation(x: np.ndarray, rng: np.random.Generator, rounds: int = 30) -> np.ndarray:
    turn = np.linalg.qr(rng.normal(size=(x.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(x @ turn > 0, 1.0, -1.0).T @ x)
        turn = (u @ v).T
    return turn


class Coder:
    """Codes of ``BITS`` bits or more, and the radius within which neighbours are expected."""

    def __init__(self, sample: np.ndarray, k: int, bits: int = BITS):
        rng = np.random.default_rng(0)
        self.mean = sample.mean(axis=0)
        near = sample - self.mean
        self.turns = np.hstack([_rotation(near, rng) for _ in range(-(-bits // sample.shape[1]))])
        self.turns = self.turns[:, :max(8, self.turns.shape[1] // 8 * 8)]
        codes, apart = self(sample), []
        for i in range(0, len(sample), max(1, len(sample) // 256)):
            distance = ((sample - sample[i]) ** 2).sum(axis=1)
            distance[i] = np.inf
            nearest = np.argsort(distance)[:min(k, len(sample) - 1)]
            apart.append(np.bitwise_count(codes[nearest] ^ codes[i]).sum(axis=1, dtype=int))
        self.radius = int(np.quantile(np.concatenate(apart), COVER)) if len(sample) > 1 else self.turns.shape[1]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return np.packbits((x - self.mean) @ self.turns > 0, axis=1)


def within(codes: np.ndarray, code: np.ndarray, radius: int) -> np.ndarray:
    """Rows whose code differs from ``code`` in at most ``radius`` bits, by probing each substring's buckets."""
    m = len(code)
    share, more = divmod(radius + 1, m)
    probed = np.zeros(len(codes), bool)
    for i in range(m):
        reach = share + (i < more) - 1
        if reach >= 0:
            probed |= (_APART[code[i]] <= reach)[codes[:, i]]
    rows = np.flatnonzero(probed)
    return rows[np.bitwise_count(codes[rows] ^ code).sum(axis=1, dtype=int) <= radius]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _scan(block, coder, k: int, radius: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = block.value
        model = coder.value
        codes = model(vectors)
        best = [(np.empty(0), np.empty(0, np.int64))] * len(ids)
        for batch in filter(len, batches):
            own, x = batch.column(0).to_numpy(), _matrix(batch.column(1))
            index = model(x)
            for q, (id, v) in enumerate(zip(ids, vectors)):
                rows = within(index, codes[q], radius if radius is not None else index.shape[1] * 8)
                rows = rows[own[rows] != id]
                score = np.sqrt(((x[rows] - v) ** 2).sum(axis=1))
                score, found = np.concatenate([best[q][0], score]), np.concatenate([best[q][1], own[rows]])
                first = np.lexsort((found, score))[:k]
                best[q] = score[first], found[first]
        sizes = [len(s) for s, _ in best]
        yield pa.record_batch([pa.array(np.repeat(ids, sizes)), pa.array(np.concatenate([f for _, f in best])),
                               pa.array(np.concatenate([s for s, _ in best]))], ["query_id", "vec_id", "score"])
    return run


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = queries.toLocalIterator()
    while block := list(islice(rows, BLOCK)):
        yield np.array([r[0] for r in block], np.int64), np.array([r[1] for r in block], float)


def nearest(table: DataFrame, queries: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k nearest rows found for each row that ``queries`` selects.

    A row is no neighbour of its own id.  Rows without an id, and vectors that
    are null, zero or not finite, take no part, nor do those of another length
    than most of the sample.  Repeated rows are neighbours each; a repeated
    query id is searched once.  Queries are sent to the index in blocks of
    ``BLOCK``, so what a task holds does not grow with the table.
    """
    spark = table.sparkSession
    rows = table.where(F.col(id).isNotNull() & usable(F.col(vector))).select(
        F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    drawn = [r[0] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").collect()]
    if not drawn:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lengths = [len(v) for v in drawn]
    size = max(set(lengths), key=lengths.count)
    model = Coder(np.array([v for v in drawn if len(v) == size]), k)
    coder = spark.sparkContext.broadcast(model)
    rows = rows.where(F.size("v") == size)
    asked = stored(rows.where(queries).groupBy("vec_id").agg(F.min("v").alias("v")), "queries")

    def search(some: DataFrame, radius: int | None) -> DataFrame | None:
        found = None
        for block in _blocks(some):
            part = rows.mapInArrow(_scan(spark.sparkContext.broadcast(block), coder, k, radius),
                                   "query_id long, vec_id long, score double")
            found = part if found is None else found.unionByName(part)
        if found is None:
            return None
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                      .select("query_id", "rank", "vec_id", "score"), "found")

    found = search(asked, model.radius)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    full = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
    short = search(asked.join(full, "vec_id", "left_anti"), None)
    if short is None:
        return found
    return found.join(short.select("query_id").distinct(), "query_id", "left_anti").unionByName(short)
