"""For each name the most widely used name that a few edits turn it into.

Two names within ``t`` edits share one of ``t + 1`` segments of the shorter
one, moved by no more than the edits left.  So names meet in equi-joins on
segments, and only those that meet are compared letter by letter.

Names are looked up from the most to the least used, in steps of a factor: a
name that finds a partner leaves at once, as no later one is used more.  So a
common name's many variants meet that name, not each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.clustering import stage

STEP = 4


def _div(a: Column, b: Column | int) -> Column:
    return F.floor(a / b).cast("int")


def _edits(longer: Column, percent: int) -> Column:
    """Most edits that leave names similar, given the length of the longer one."""
    return _div(longer * (100 - percent), 100)


def _segment(size: Column, parts: Column, i: Column) -> tuple[Column, Column]:
    """Start and length of the ``i``-th of ``parts`` about equal segments; the last ones are one longer."""
    short, longer = _div(size, parts), F.pmod(size, parts)
    extra = F.greatest(F.lit(0), i - (parts - longer))
    return i * short + extra, short + F.when(i >= parts - longer, 1).otherwise(0)


def _as_shorter(names: DataFrame, percent: int) -> DataFrame:
    """Segments of each name, for every number of edits that a partner at least as long allows."""
    size = F.length("name")
    allowed = F.sequence(_edits(size, percent), _edits(_div(size * 100, percent), percent))
    each = names.select("name", "filings", size.alias("short"), F.explode(allowed).alias("edits"))
    each = each.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("i"))
    start, length = _segment(F.col("short"), F.col("edits") + 1, F.col("i"))
    return each.select("name", "filings", "short", "edits", "i", F.substring("name", start + 1, length).alias("text"))


def _as_longer(names: DataFrame, percent: int) -> DataFrame:
    """Places in each name where a segment of a partner at most as long can be."""
    size = F.length("name")
    each = names.select("name", "filings", size.alias("long"), _edits(size, percent).alias("edits"))
    each = each.select("*", F.explode(F.sequence(F.col("long") - F.col("edits"), F.col("long"))).alias("short"))
    each = each.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("i"))
    i, left, gap = F.col("i"), F.col("edits") - F.col("i"), F.col("long") - F.col("short")
    start, length = _segment(F.col("short"), F.col("edits") + 1, i)
    # Edits before a segment are at most i, if it is the first that stays; those after it at most the rest.
    first = F.greatest(F.lit(0), start - i, start + gap - left)
    last = F.least(F.col("long") - length, start + i, start + gap + left)
    each = each.select("name", "filings", "short", "edits", "i", length.alias("length"), first.alias("first"), last.alias("last"))
    return each.where("first <= last").select(
        "name", "filings", "short", "edits", "i",
        F.explode(F.transform(F.sequence("first", "last"), lambda at: F.substring(F.col("name"), at + 1, F.col("length")))).alias("text"))


def _similar(names: DataFrame, used: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``names`` and more widely ``used`` ones that are similar enough."""
    keys = ["short", "edits", "i", "text"]
    other = lambda df: df.withColumnsRenamed({"name": "similar_name", "filings": "similar_filings"})
    met = [_as_shorter(names, percent).join(other(_as_longer(used, percent)), keys),
           _as_longer(names, percent).join(other(_as_shorter(used, percent)), keys)]
    pairs = reduce(DataFrame.unionByName, met).where("similar_filings > filings").select(
        "name", "filings", "similar_name", "similar_filings").distinct()
    longer = F.greatest(F.length("name"), F.length("similar_name"))
    pairs = pairs.withColumn("distance", F.levenshtein("name", "similar_name"))
    return pairs.where(F.col("distance") * 100 <= longer * (100 - percent)).withColumn(
        "similarity", 1 - F.col("distance") / longer)


def similar_names(names: DataFrame, percent: int = 80) -> DataFrame:
    """The best partner of each distinct ``name``, given the number of ``filings`` that use it.

    A partner has more filings, and the edits between the two are at most
    ``100 - percent`` percent of the longer name.  Of several the most used one
    is taken, then the most similar, then the first in order.  Names without a
    partner give no row.
    """
    names = stage(names.select("name", "filings"))
    top, found = names.agg(F.max("filings")).first()[0] or 0, []
    while top:
        tier = names.where((F.col("filings") <= top) & (F.col("filings") > top // STEP))
        seeking = names.where(F.col("filings") < top)
        for done in found:
            seeking = seeking.join(done.select("name"), "name", "left_anti")
        best = F.min_by(F.struct("filings", "similar_name", "similar_filings", "distance", "similarity"),
                        F.struct(-F.col("similar_filings"), -F.col("similarity"), "similar_name"))
        found.append(stage(_similar(seeking, tier, percent).groupBy("name").agg(best.alias("best")).select("name", "best.*")))
        top //= STEP
    return reduce(DataFrame.unionByName, found) if found else _similar(names, names, percent)
