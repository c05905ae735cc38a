"""Distinct balance rows come from parts of bounded size, whatever the size of an input split."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import distinct
from ledgerlens.operators import prepare
from ledgerlens.sources.tables import SCHEMAS

N = 20_000


@pytest.mark.parametrize("query", [prepare.signed_balances, prepare.drop_immaterial])
def test_no_task_holds_a_whole_split(spark, monkeypatch, query):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 1000)
    made = {"filing_id": F.col("id"), "closing": F.lit(5), "code": F.when(F.col("id") % 2 == 0, "1.01")}
    rows = spark.range(N, numPartitions=1).select(
        *[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["balances"].fields])
    found = query(rows.unionByName(rows.limit(N // 2)))
    parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == N == found.select("filing_id").distinct().count()
    assert max(parts) < 2000
