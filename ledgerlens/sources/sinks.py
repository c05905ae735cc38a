"""Sinks: partitioned Parquet tables, single-partition replacement and CSV exports.

Partitioned writes use dynamic partition overwrite, so a run replaces only
the partitions present in its output and a failed run leaves the committed
partitions as they were (the commit moves staged files at the end).
Replacing one partition explicitly, even with no rows, goes through an
``INSERT OVERWRITE ... PARTITION`` statement on a table over the folder, so
Spark itself clears the old files of that partition.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.workspace import scoped_dir


def write_table(df: DataFrame, target: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet; with ``partition_by`` and overwrite, only written partitions are replaced."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(target)
    return target


def new_result_dir(spark: SparkSession, kind: str, source: str) -> str:
    """A folder of its own in the shared working space for one run's results."""
    return f"{scoped_dir(spark, kind, source)}/{uuid.uuid4().hex}"


def stored_by_year(df: DataFrame, source: str, kind: str, out: str | None = None) -> DataFrame:
    """Write ``df`` partitioned by year, to ``out`` or a new result folder, and read the stored table."""
    spark = df.sparkSession
    target = write_table(df, out or new_result_dir(spark, kind, source), partition_by=["year"])
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def _table_name(target: str) -> str:
    """A table name of its own for every folder."""
    return "ledgerlens_" + hashlib.sha256(target.rstrip("/").encode()).hexdigest()


def replace_partition(df: DataFrame, target: str, column: str, value) -> str:
    """Replace the rows of one partition value with ``df`` (which may be empty); others stay."""
    spark = df.sparkSession
    name = _table_name(target)
    cols = [c for c in df.columns if c != column]
    schema_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet PARTITIONED BY (`{column}`) "
        f"LOCATION '{target}'"
    )
    spark.catalog.recoverPartitions(name)
    view = f"{name}_src"
    df.select(*cols).createOrReplaceTempView(view)
    lit = f"'{value}'" if isinstance(value, str) else str(value)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {lit}) SELECT {', '.join(f'`{c}`' for c in cols)} "
              f"FROM {view}")
    return target


def export_csv(df: DataFrame, target: str) -> str:
    """Export a report as CSV files with a header row (one folder, written in parallel)."""
    df.write.mode("overwrite").option("header", True).csv(target)
    return target
