"""Schema and size profile of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.tables import table_path

PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("exists", T.BooleanType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("rows", T.LongType()),
    T.StructField("companies", T.LongType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def profile_tables(spark: SparkSession, root: str, names) -> tuple[DataFrame, DataFrame]:
    """One row per table name (present or not) and up to 10 sample rows per table.

    Each present table is reduced by one aggregate; the per-table results are
    stacked, so the work is one scan per table.  The sample is returned as
    (table_name, row as JSON text).
    """
    parts, samples = [], []
    for name in names:
        p = table_path(root, name)
        if not _exists(spark, p):
            parts.append(
                spark.createDataFrame([(name, False, None, None, None)], PROFILE_SCHEMA)
            )
            continue
        df = spark.read.parquet(p)
        cols = [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields]
        if "company_id" in df.columns:
            comp = F.count_distinct("company_id")
        elif "filing_id" in df.columns:
            comp = F.count_distinct("filing_id")
        else:
            comp = F.lit(None).cast("bigint")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), comp.cast("bigint").alias("companies")).select(
                F.lit(name).alias("table_name"),
                F.lit(True).alias("exists"),
                F.array(*[F.lit(c) for c in cols]).alias("columns"),
                "rows",
                "companies",
            )
        )
        samples.append(df.limit(10).select(F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    sample = samples[0] if samples else spark.createDataFrame([], "table_name string, row string")
    for s in samples[1:]:
        sample = sample.unionByName(s)
    return out, sample


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else os.path.abspath(path)
