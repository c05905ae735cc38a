"""A training mixture that meets target shares of several groupings at once.

Iterative proportional fitting: tokens are summed by cell (a combination of
source, language and topic), and the cells' weights are scaled to the targets of
one grouping after another until all hold.  Each document is then drawn with
a probability in proportion to its cell's weight per token.

Only cell sums are shuffled, combined beforehand, so a source with a third of
all documents is one more cell.  Draws depend on the document's id alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored

POWER = 0.7
KEEP = 0.8
TOLERANCE = 0.001
ROUNDS = 50

TOPICS = 8
WIDTH = 64


def _profile(text: str | None) -> tuple[int, np.ndarray]:
    """Word count, and the direction of the word counts hashed to ``WIDTH`` places."""
    words = (text or "").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    counts = np.sqrt(np.bincount((hashes % np.uint64(WIDTH)).astype(int), minlength=WIDTH))
    return len(words), counts / max(1.0, np.linalg.norm(counts))


def with_topics(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with ``topic`` and ``n_tokens`` (its words) added, replacing columns of these names.

    Topics are clusters of word use within a language: word profiles less their
    language's mean, grouped by k-means over all documents.
    """
    profile = F.pandas_udf(lambda s: s.map(lambda x: _profile(x)[1].tolist(), na_action=None), "array<double>")
    language = F.coalesce(F.col(lang).cast("string"), F.lit(""))
    profiles = stored(docs.select(language.alias("lang"), profile(text).alias("v")), "profiles")
    mean = vector_to_array(Summarizer.mean(array_to_vector("v"))).alias("mean")
    by_language = stored(profiles.groupBy("lang").agg(mean), "language-means")
    means = {r["lang"]: np.array(r["mean"]) for r in by_language.collect()}
    if not means:
        return docs.withColumn("topic", F.lit(0)).withColumn("n_tokens", F.lit(0).cast("long"))
    centred = profiles.join(F.broadcast(by_language), "lang").select(F.zip_with("v", "mean", lambda x, m: x - m).alias("v"))
    if centred.select(F.xxhash64("v")).distinct().limit(TOPICS + 1).count() > TOPICS:
        model = KMeans(k=TOPICS, seed=0).fit(centred.select(array_to_vector("v").alias("features")))
        centres = np.array(model.clusterCenters())
    else:
        centres = np.array([r["v"] for r in centred.distinct().collect()])

    @F.pandas_udf("topic int, n_tokens long")
    def assign(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, langs in parts:
            found = [(n, v - means[k or ""]) for (n, v), k in zip(map(_profile, texts), langs)]
            yield pd.DataFrame({"topic": [int(((centres - v) ** 2).sum(axis=1).argmin()) for _, v in found],
                                "n_tokens": [n for n, _ in found]})

    return (docs.withColumn("_of", assign(F.col(text), F.col(lang).cast("string")))
            .withColumn("topic", F.col("_of.topic")).withColumn("n_tokens", F.col("_of.n_tokens")).drop("_of"))


def repeated(drawn: DataFrame, id: str = "doc_id") -> DataFrame:
    """Each row of ``drawn`` as often as its ``weight`` says; a hashed draw decides on the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id), F.lit("repeats")), 11) / float(1 << 53)
    copies = F.floor("weight") + (draw < F.col("weight") % 1).cast("int")
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), copies))).drop("_copy")


def tempered(cells: DataFrame, by: str, power: float = POWER) -> DataFrame:
    """``by, target``: shares in proportion to a power of each value's tokens, which lifts the smaller ones."""
    sums = cells.groupBy(by).agg(F.pow(F.sum("n_tokens"), F.lit(power)).alias("_p"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("_p").alias("_all")))).select(by, (F.col("_p") / F.col("_all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with a column ``share``: token shares that meet the targets of each grouping.

    ``targets`` maps a column of ``cells`` to a table ``column, target``.  Targets
    that contradict each other have no solution; then rounds end when they no
    longer bring the shares closer, and the last grouping's targets hold.
    """
    fitted = cells.withColumn("share", F.col("n_tokens").cast("double"))
    before = float("inf")
    for _ in range(ROUNDS):
        off = F.lit(0.0)
        for by, target in targets.items():
            scale = fitted.groupBy(by).agg(F.sum("share").alias("_sum")).join(target, by)
            scale = scale.select(F.col(by).alias("_by"), (F.col("target") / F.col("_sum")).alias(f"_{by}"))
            fitted = fitted.join(scale, fitted[by] == scale["_by"]).drop("_by")
            fitted = fitted.withColumn("share", F.col("share") * F.col(f"_{by}"))
            off = F.greatest(off, F.abs(F.col(f"_{by}") - 1))
        fitted = stored(fitted.withColumn("_off", off).drop(*[f"_{by}" for by in targets]), "shares")
        now = fitted.agg(F.max("_off")).first()[0] or 0.0
        fitted = fitted.drop("_off")
        if now < TOLERANCE or now > 0.99 * before:
            break
        before = now
    return fitted


def sample_mixture(docs: DataFrame, by: tuple[str, ...] = ("source", "lang", "topic"), tokens: str = "n_tokens",
                   id: str = "doc_id", keep: float = KEEP, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """The drawn rows of ``docs``, with ``probability`` and ``weight`` added.

    About ``keep`` of all tokens are drawn.  A cell that would need a probability
    above 1 is taken whole, and ``weight`` says how often to repeat it, so that
    weighted tokens meet the targets in expectation.  Nulls form a group of their
    own.  Rows without an id share one draw within a cell.  Documents without tokens are drawn like the rest of their cell; a cell
    without any tokens has no share and is left out.
    """
    keys = {f"_{c}": F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in by}
    wide = docs.withColumns(keys)
    cells = stored(wide.groupBy(*keys).agg(F.sum(tokens).alias("n_tokens")).where("n_tokens > 0"), "cells")
    targets = {f"_{c}": t.select(F.coalesce(F.col(c).cast("string"), F.lit("\0")).alias(f"_{c}"), "target")
               for c, t in targets.items()} if targets else {c: tempered(cells, c) for c in keys}
    # Every round reads the targets, so they are computed once.
    shares = rake(cells, {c: stored(t, "targets") for c, t in targets.items()})
    total = cells.agg(F.sum("n_tokens")).first()[0] or 0
    rates = shares.select(*keys, (F.col("share") * keep * total / F.col("n_tokens")).alias("_rate"))
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id), F.lit("mixture")), 11) / float(1 << 53)
    return (wide.join(stored(rates, "rates"), list(keys)).withColumn("probability", F.least(F.lit(1.0), "_rate"))
            .withColumn("weight", F.greatest(F.lit(1.0), "_rate"))
            .where(draw < F.col("probability")).drop(*keys, "_rate"))
