"""Shared working folder for checkpoints, staged tables and saved models.

The folder is the cluster's ``spark.checkpoint.dir`` read from the session.
Only a local session without that setting gets a private temporary folder;
a cluster session without it is an error, since a machine-local folder is not
visible to every executor.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="ledgerlens-work-")
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def scoped_dir(spark: SparkSession, kind: str, source: str) -> str:
    """A stable sub-folder of the working folder for one input folder and purpose."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/ledgerlens/{kind}/{digest}"
