"""Intermediate tables of one job, written to the cluster's shared folder and read back.

Writing a table cuts its lineage (a lost executor costs only the unfinished
stage), and the written size lets the planner broadcast it exactly when it is
below the session's threshold.  Each call takes a folder of its own; the
folders belong to the job's shared working space and can be cleared with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.workspace import work_dir


def new_folder(df: DataFrame, name: str) -> str:
    return f"{work_dir(df.sparkSession)}/ledgerlens/{name}-{uuid.uuid4().hex}"


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Python workers get batches of about ``size``: rows hold whole texts and sets, and some are very long."""
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES) if before is None else spark.conf.set(BATCH_BYTES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table."""
    path = new_folder(df, name)
    with small_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
