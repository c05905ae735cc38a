"""Document quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled texts; every path from a root to a node is a
rule, a conjunction of comparisons.  A logistic regression with an L1 penalty
gives most rules no weight, and the rest become one Spark column expression.

Only statistics of the text itself enter a score.  Fitting uses at most
``SAMPLE`` labelled documents, chosen by a hash of their id; scoring covers
every row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from math import log

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored

SAMPLE = 20_000
TREES = 20
DEPTH = 3
PENALTY = 0.002

STATISTICS = ("words", "word_length", "distinct_words", "distinct_pairs", "commonest_word", "lines", "distinct_lines",
              "capitals", "digits", "marks", "odd_marks", "compression")
CAPITALS, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
MARKS, ODD_MARKS = b"!\"'(),-.:;?", b"#$%&*+/<=>@[\\]^_`{|}~"


def statistics(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one text; shares lie between 0 and 1, and are 0 for an empty text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), len(raw)
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    lines = raw.splitlines()
    share = lambda some: (size - len(raw.translate(None, some))) / size
    # Long texts repeat words without being worse, so distinct words are set against the logarithm of the length.
    return (log(n), sum(map(len, words)) / n, log(len(counts)) / log(n) if n > 1 else 1.0,
            len(set(zip(words, words[1:]))) / (n - 1) if n > 1 else 1.0, max(counts.values()) / n,
            log(len(lines)), len(set(lines)) / len(lines), share(CAPITALS), share(DIGITS), share(MARKS), share(ODD_MARKS),
            len(zlib.compress(raw, 1)) / size)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``_stats``, an array of the statistics of each whole text."""
    @F.pandas_udf("array<double>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(statistics, na_action=None).map(list)

    return docs.withColumn("_stats", of(F.col(text)))


def _paths(node, path=()) -> Iterator[tuple]:
    """Every path below a tree node, as comparisons (statistic, at most or above, threshold)."""
    if path:
        yield path
    if node.subtreeDepth():
        split = node.split()
        for child, below in ((node.leftChild(), True), (node.rightChild(), False)):
            yield from _paths(child, (*path, (split.featureIndex(), below, split.threshold())))


def _holds(path: tuple) -> Column:
    tests = (F.col("_stats")[i] <= t if below else F.col("_stats")[i] > t for i, below, t in path)
    return reduce(lambda a, b: a & b, tests)


def fit(labelled: DataFrame) -> Column:
    """The score, as an expression over ``_stats``, learnt from ``labelled`` with columns ``_stats`` and ``label``.

    Labels are 0 and 1.  Where only one of them occurs the score is that label;
    without any label it is one half.
    """
    kinds = [r[0] for r in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        return F.lit(float(kinds[0]) if kinds else 0.5)
    rows = labelled.select("_stats", F.col("label").cast("double"), array_to_vector("_stats").alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=0, maxBins=64, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted({p for tree in forest.trees for p in _paths(tree._java_obj.rootNode())})
    held = rows.select("label", array_to_vector(F.array(*[_holds(r).cast("double") for r in rules])).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(stored(held, "rules"))
    weights = [(w, r) for w, r in zip(model.coefficients.toArray().tolist(), rules) if w]
    total = reduce(lambda a, b: a + b, [F.when(_holds(r), w).otherwise(0.0) for w, r in weights], F.lit(model.intercept))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, id: str = "doc_id", text: str = "text",
                  label: str = "quality") -> DataFrame:
    """``docs`` with a column ``score`` between 0 and 1, higher where label 1 is likelier.

    ``learn`` selects the rows of ``labels`` that may be learnt from.  Null labels
    are ignored; of repeated ones the greatest counts.  Every row of ``docs`` gets
    a score, also with a null or empty text.  An existing ``score`` is replaced.
    """
    chosen = (labels.where(learn & F.col(label).isin(0, 1)).groupBy(F.col(id).alias("_id")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE))
    texts = docs.select(F.col(id).alias("_id"), text).join(stored(chosen, "labels"), "_id")
    model = fit(stored(with_statistics(texts, text).select("_stats", "label"), "labelled"))
    return with_statistics(docs, text).withColumn("score", model).drop("_stats")
