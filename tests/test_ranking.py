"""Global ranks, running sums and quantiles on more rows than range boundaries are sampled from."""

import tempfile

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.functions.ranking import global_rank, prefix_sum
from ledgerlens.operators.peers import exact_deciles
from ledgerlens.operators.stats import exact_quantiles

N = 300_000


def _rows(spark):
    return spark.range(N, numPartitions=16).select(
        "id", (F.xxhash64("id") % 1000).cast("double").alias("value"), F.repeat(F.lit("wide"), 20).alias("text"),
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("g"))


def test_ranks_of_stored_rows_are_one_to_n(spark):
    out = tempfile.mkdtemp(prefix="ledgerlens-test-") + "/ranked"
    global_rank(_rows(spark), [F.col("value").desc(), F.col("id").asc()], partitions=16).write.parquet(out)
    ranked = spark.read.parquet(out).select("rank", "value", "id").toPandas().sort_values("rank")
    assert ranked["rank"].tolist() == list(range(1, N + 1))
    assert ranked.equals(ranked.sort_values(["value", "id"], ascending=[False, True]))


def test_running_sums_by_group(spark):
    rows = prefix_sum(_rows(spark).withColumn("one", F.lit(1)), ["g"], [F.col("id").asc()], "one", "upto", 16)
    found = rows.groupBy("g").agg(F.count_distinct("upto"), F.min("upto"), F.max("upto")).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {"a": (N // 3, 1, N // 3), "b": (2 * N // 3, 1, 2 * N // 3)}


def test_quartiles_and_deciles_match_brute_force(spark):
    data = _rows(spark).select("g", "value").toPandas()
    for r in exact_quantiles(_rows(spark), ["g"], [0.25, 0.5, 0.9]).collect():
        assert r.q == np.quantile(data.loc[data["g"] == r.g, "value"], r.p)
    for r in exact_deciles(_rows(spark), ["g"]).collect():
        values = np.sort(data.loc[data["g"] == r.g, "value"])
        assert list(r.deciles) == [values[-(-k * len(values) // 10) - 1] for k in range(1, 10)]
