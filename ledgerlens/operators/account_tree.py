"""Labels carried along the tree of accounts of each filing, over any number of levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.clustering import stage

NATURE_CLASS = {"01": "1", "02": "2", "03": "3"}


def charts(accounts: DataFrame) -> DataFrame:
    """One row per filing and code with its parent and nature; repeated rows count once."""
    return accounts.where("code is not null").groupBy("filing_id", "code").agg(
        F.min("parent_code").alias("parent"), F.min("nature").alias("nature"))


def ancestors(tree: DataFrame) -> DataFrame:
    """``filing_id, code, above, steps``: every account above each one that has some.

    Only accounts that are parents are followed: each round doubles the steps
    known, and leaves take over what their parent has.  A parent that is not in
    the chart ends the way; in a loop no account is above itself.
    """
    codes = tree.select("filing_id", F.col("code").alias("parent"))
    up = tree.join(codes, ["filing_id", "parent"]).select("filing_id", "code", F.col("parent").alias("above"), F.lit(1).alias("steps"))
    up = stage(up.where("code != above"))
    inner = stage(up.join(up.select("filing_id", F.col("above").alias("code")).distinct(), ["filing_id", "code"], "left_semi"))
    count = inner.count()
    further = lambda paths: paths.join(
        inner.select("filing_id", F.col("code").alias("above"), F.col("above").alias("_top"), F.col("steps").alias("_more")),
        ["filing_id", "above"]).select("filing_id", "code", F.col("_top").alias("above"), (F.col("steps") + F.col("_more")).alias("steps"))
    shortest = lambda paths: paths.where("code != above").groupBy("filing_id", "code", "above").agg(F.min("steps").alias("steps"))
    while True:
        inner = stage(shortest(inner.unionByName(further(inner))))
        before, count = count, inner.count()
        if count == before:
            return shortest(up.unionByName(further(up)))


def merge_label_sources(accounts: DataFrame, labels: DataFrame) -> DataFrame:
    """A class for every account: its own label, else one from below or above it, else one from its nature.

    ``labels`` holds ``filing_id, code, class_code``.  From below comes the most
    frequent own label at any depth (ties: the smallest), from above the class of
    the nearest account that has one of its own or from below.  Accounts that
    nothing decides have a null class and source.
    """
    key = ["filing_id", "code"]
    tree = stage(charts(accounts))
    own = labels.where("class_code is not null").select(*key, F.col("class_code").alias("own"))
    over = stage(ancestors(tree))
    counts = over.join(own, key).groupBy("filing_id", F.col("above").alias("code"), "own").agg(F.count(F.lit(1)).alias("n"))
    below = counts.groupBy(*key).agg(F.min_by("own", F.struct(-F.col("n"), "own")).alias("below"))
    near = stage(tree.join(own, key, "left").join(below, key, "left"))
    known = near.select("filing_id", F.col("code").alias("above"), F.coalesce("own", "below").alias("class")).where("class is not null")
    above = over.join(known, ["filing_id", "above"]).groupBy(*key).agg(
        F.min_by("class", F.struct("steps", "above")).alias("above"))
    nature = F.create_map(*(F.lit(x) for pair in NATURE_CLASS.items() for x in pair))[F.col("nature")]
    sources = near.join(above, key, "left").withColumn("nature", nature)
    names = ("own", "below", "above", "nature")
    source = F.coalesce(*(F.when(F.col(c).isNotNull(), F.lit(c)) for c in names))
    return sources.select(*key, F.coalesce(*names).alias("class_code"), source.alias("source"))
