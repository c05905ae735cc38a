"""Removal of a site's boilerplate lines, by how many of its pages carry them.

A line is boilerplate on a host when the share of the host's pages that hold it
exceeds ``ratio`` and it stands on at least ``min_pages`` of them (so that a
host of one page keeps its text).  Lines compare without outer white space;
blank lines are never boilerplate.

Counting combines before it shuffles, so a host with a third of all pages costs
no task more than another.  A host has fewer boilerplate lines than its mean
lines per page divided by ``ratio``; that short list is joined back to the
pages, by broadcast where its stored size allows, else by a join whose large
partitions are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import stored

LINE_BREAK = "\\r?\\n"
#: Menus and notices of one section recur on a few per cent of a site's pages; this lies well below.
RATIO = 0.005


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, host: str, text: str, ratio: float, min_pages: int) -> DataFrame:
    """``host, lines``: for each host that has any, the keys of its boilerplate lines."""
    site = F.coalesce(F.col(host).cast("string"), F.lit("")).alias("_site")
    lines = F.filter(F.split(F.col(text), LINE_BREAK), lambda x: F.trim(x) != "")
    held = pages.select(site, F.explode(F.array_distinct(F.transform(lines, _line_key))).alias("line"))
    total = pages.groupBy(site).agg(F.count(F.lit(1)).alias("pages"))
    on = held.groupBy("_site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    return (on.join(total, "_site").where(F.col("n") > ratio * F.col("pages"))
            .groupBy("_site").agg(F.collect_set("line").alias("_lines")))


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text",
                     ratio: float = RATIO, min_pages: int = 3) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``, and ``n_lines``, ``n_dropped`` added.

    A null host counts as the empty host.  A null text stays null with zero
    lines; a text of boilerplate only becomes empty.  Every row is returned,
    repeated ones too.  Existing columns named as the added ones are replaced.
    """
    found = stored(boilerplate_lines(pages, host, text, ratio, min_pages), "boilerplate")
    keyed = pages.withColumn("_site", F.coalesce(F.col(host).cast("string"), F.lit("")))
    wide = keyed.join(found, "_site", "left").withColumn("_split", F.split(F.col(text), LINE_BREAK))
    kept = F.when(F.col("_lines").isNull(), F.col("_split")).otherwise(
        F.filter("_split", lambda x: ~F.array_contains("_lines", _line_key(x)) | (F.trim(x) == "")))
    out = wide.withColumn("_kept", kept)
    return (out.withColumn("n_lines", F.coalesce(F.size("_split"), F.lit(0)).cast("long"))
            .withColumn("n_lines", F.greatest("n_lines", F.lit(0).cast("long")))
            .withColumn("n_dropped", F.when(F.col(text).isNull(), 0).otherwise(F.size("_split") - F.size("_kept")).cast("long"))
            .withColumn(text, F.when(F.col("n_dropped") == 0, F.col(text)).otherwise(F.array_join("_kept", "\n")))
            .drop("_site", "_lines", "_split", "_kept"))
