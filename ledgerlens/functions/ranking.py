"""Ranking helpers that never funnel a whole table through one task.

``top_k_ranked`` is a distributed top-k (each task keeps k rows) followed by a
window over at most k rows.  ``global_rank`` numbers every row of an
unbounded result: rows are range-partitioned on the (total) order, numbered
within their partition, and shifted by the row counts of the partitions
before them, which is a tiny aggregate.  The partitioned rows are stored
first: range boundaries are sampled anew in every plan that partitions, and
numbers and counts must come from the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.sources.workspace import work_dir


def top_k_ranked(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows by ``order`` (a total order) with their rank 1..k."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w).cast("int"))


def _ranged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """``df`` range-partitioned by ``order`` and stored, with its partition as ``_pid``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    work_dir(df.sparkSession)
    return df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n by ``order`` (must be a total order) without a single-task window."""
    ranged = _ranged(df, order, partitions)
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    cw = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(cw), F.lit(0)).alias("_off"))
    out = local.join(offsets, "_pid")
    return out.withColumn(name, (F.col("_rn") + F.col("_off")).cast("long")).drop("_pid", "_rn", "_off")


def prefix_sum(df: DataFrame, group: list[str], order: list[Column], col: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Running sum of ``col`` within each group, in ``order`` (a total order within the group).

    Rows are range-partitioned on (group, order), summed within each task, and
    shifted by the totals of the same group in earlier tasks (a small table
    of one row per task and group), so a hot group is spread over many tasks.
    """
    ranged = _ranged(df, [F.col(g).asc_nulls_first() for g in group] + order, partitions)
    w = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_run", F.sum(col).over(w))
    totals = ranged.groupBy("_pid", *group).agg(F.sum(col).alias("_tot"))
    tw = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(tw), F.lit(0))).drop("_tot")
    cond = F.col("_pid") == F.col("_o_pid")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    o = offsets.select(F.col("_pid").alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group], "_off")
    return local.join(o, cond).withColumn(name, F.col("_run") + F.col("_off")).drop(
        "_pid", "_run", "_off", "_o_pid", *[f"_o_{g}" for g in group])
