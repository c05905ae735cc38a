"""Join helpers that broadcast only sides of a checked size.

A side is broadcast when its row count, times a per-row byte estimate, fits
under the session's broadcast threshold; otherwise the join is left to the
planner, where adaptive execution picks the strategy at run time and splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 10 * 1024 * 1024


def broadcast_threshold(spark: SparkSession) -> int:
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", str(DEFAULT_THRESHOLD))
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def fits_broadcast(spark: SparkSession, rows: int, row_bytes: int = 64) -> bool:
    limit = broadcast_threshold(spark)
    return limit > 0 and rows * row_bytes <= limit


def maybe_broadcast(df: DataFrame, rows: int, row_bytes: int = 64) -> DataFrame:
    """Hint a broadcast when ``rows`` (a proven upper bound) fits the threshold."""
    if fits_broadcast(df.sparkSession, rows, row_bytes):
        return F.broadcast(df)
    return df


class RowBound:
    """Memoised row count of a dimension table, used as a broadcast size bound."""

    def __init__(self, df: DataFrame):
        self._df = df
        self._n: int | None = None

    @property
    def rows(self) -> int:
        if self._n is None:
            self._n = self._df.count()
        return self._n
