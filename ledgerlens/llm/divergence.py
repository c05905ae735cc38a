"""How sources of one language differ in their words: every pair of sources, and each source's own terms.

A term's rate in a group is an integer, parts of a thousand million with one
occurrence added to every term, and a difference (p - q)^2 / q is cut to an
integer too, so results are the same for any order of summing.

Rates depend on counts alone.  So terms with the same pair of counts form one
cell, the difference is worked out once for each cell, and a source's cells
are ranked by their number of terms before any term is looked at: only terms
of the leading cells are sorted.  A pair of sources needs the terms that both
have; cells in which one count is zero follow from the totals of either.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.staging import stored

#: Letters A-Z in lower case, and all bytes of characters beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
PARTS = 1_000_000_000
#: A task passes its counts on once it holds so many.
HELD = 500_000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; a null term stands for the group itself."""
    def rows():
        keys, terms, counts, docs = [], [], [], []
        for key, n in seen.items():
            keys += [key] * (len(n) + 1)
            terms += [None, *n]
            counts += [0, *n.values()]
            docs += [0, *map(held[key].__getitem__, n)]
        langs, sources = zip(*keys)
        return pa.record_batch([
            pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
            pa.array(counts, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])

    seen, held = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            terms = TERM.findall(text.as_buffer().to_pybytes().lower())
            seen[lang, source].update(terms)
            held[lang, source].update(set(terms))
        if sum(map(len, seen.values())) > HELD:
            yield rows()
            seen.clear(), held.clear()
    if seen:
        yield rows()


def _exact(name: str | Column) -> Column:
    return (F.col(name) if isinstance(name, str) else name).cast("decimal(18,0)")


def _rate(n: str, total: str) -> Column:
    """Parts of a thousand million that a term with ``n`` occurrences has among ``total``, those added included."""
    scaled = (_exact(n) + 1) * F.lit(PARTS).cast("decimal(10,0)")
    return F.when(F.col(total) > 0, 1 + F.call_function("div", scaled, _exact(total)))


def _difference(p: str, q: str) -> Column:
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(q))


def _ranked(df: DataFrame, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = df.withColumn("rank", F.row_number().over(order))
    ranked = ranked.where(F.col("rank") <= most) if most else ranked
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Every other source of the language, by the difference summed over all kept terms."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"),
                          F.col("own").alias("item_own"))
    pairs = groups.join(other, "lang").where("source != item")
    cell = lambda i, j, terms: F.struct(*(x.cast("long").alias(name) for x, name in ((i, "i"), (j, "j"), (terms, "terms"))))
    zero, one = F.lit(0), F.lit(1)

    sides = terms.groupBy("lang", "source", "n").agg(F.count(one).alias("terms"))
    names = pairs.select("lang", "source", "item")
    first = names.join(sides, ["lang", "source"]).select(*names.columns, F.col("n").alias("i"), zero.cast("long").alias("j"), "terms")
    second = names.join(sides.withColumnRenamed("source", "item"), ["lang", "item"]).select(
        *names.columns, zero.cast("long").alias("i"), F.col("n").alias("j"), "terms")
    none = pairs.select(*names.columns, F.inline(F.array(cell(zero, zero, F.col("kept") - F.col("own") - F.col("item_own")))))

    held = terms.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("held"))
    held = held.where(F.size("held") > 1).select("lang", "held", F.posexplode("held").alias("at", "a"))
    both = held.select("lang", "a", F.explode(F.slice("held", F.col("at") + 2, F.size("held"))).alias("b"))
    both = both.groupBy("lang", F.col("a.source").alias("a"), F.col("b.source").alias("b"),
                        F.col("a.n").alias("i"), F.col("b.n").alias("j")).agg(F.count(one).alias("terms"))
    ways = F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), F.col("i"), F.col("j")),
                   F.struct(F.col("b").alias("source"), F.col("a").alias("item"), F.col("j").alias("i"), F.col("i").alias("j")))
    both = both.select("lang", "terms", F.inline(ways))
    i, j, n = F.col("i"), F.col("j"), F.col("terms")
    both = both.select(*names.columns, F.inline(F.array(
        cell(i, j, n), cell(i, zero, -n), cell(zero, j, -n), cell(zero, zero, n))))

    cells = first.unionByName(second).unionByName(none).unionByName(both).groupBy(*names.columns, "i", "j").agg(
        F.sum("terms").alias("terms"))
    rated = cells.join(pairs.select(*names.columns, "total", "item_total"), names.columns).select(
        *names.columns, "terms", _rate("i", "total").alias("p"), _rate("j", "item_total").alias("q"))
    value = F.sum((F.col("terms") * _difference("p", "q")).cast("decimal(38,0)")).cast("long")
    return rated.groupBy(*names.columns).agg(F.coalesce(value, F.lit(0).cast("long")).alias("value")).withColumn(
        "part", F.lit("pair"))


def _leading_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms of each source's leading cells: those that the first ``top`` terms can come from."""
    group, cell = ["lang", "source"], ["lang", "source", "n", "lang_n"]
    cells = terms.groupBy(*cell).agg(F.count(F.lit(1)).alias("terms")).join(groups, group).select(
        *cell, "terms", _rate("n", "total").alias("p"), _rate("lang_n", "lang_total").alias("q"))
    cells = stored(cells.where("p > q").select(*cell, "terms", _difference("p", "q").alias("value")), "cells")
    values = cells.groupBy(*group, "value").agg(F.sum("terms").alias("terms"))
    falling = Window.partitionBy(*group).orderBy(F.col("value").desc())
    values = values.withColumn("at", F.row_number().over(falling)).where(F.col("at") <= top)
    before = F.sum("terms").over(falling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("terms")
    leading = values.withColumn("before", before).where(F.col("before") < top).select(*group, "value")
    return terms.join(cells.join(leading, [*group, "value"]).select(*cell, "value"), cell).select(
        *group, F.lit("term").alias("part"), F.col("term").alias("item"), "value")


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Rank, for each source of each language, the other sources and its own overused terms.

    Returns ``lang, source, part, item, value, rank``.  Part ``pair`` has every
    other source of the language, part ``term`` the ``top`` terms that are more
    frequent in the source than in the whole language.  Terms in fewer than
    ``min_docs`` documents of a language don't count.  Nulls in ``text``,
    ``lang`` and ``source`` are read as empty; repeated rows count each time; a
    source without terms still has its pairs.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    kept = counts.where("term is not null").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs")
    terms = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")

    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("own"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_n"))
    known = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    groups = stored(
        counts.where("term is null").select("lang", "source").join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", known("own").alias("own"), known("kept").alias("kept"),
                (known("n") + known("kept")).alias("total"), (known("lang_n") + known("kept")).alias("lang_total")), "groups")
    return _ranked(_pairs(terms, groups)).unionByName(_ranked(_leading_terms(terms, groups, top), top))
