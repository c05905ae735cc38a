"""Distinct whole rows of large tables in tasks of bounded memory.

``DataFrame.distinct`` first collects the rows of each input split in a hash
table.  Where few rows repeat, that table holds the whole split: several
gigabytes for a well compressed file.  Here rows are first dealt by their
values into parts of about ``ROWS_PER_TASK`` rows, so no task holds more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def distinct_rows(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """The distinct rows of ``df``; ``at_most`` bounds its rows where counting them would cost a scan."""
    rows = df.count() if at_most is None else at_most
    return df.repartition(rows // ROWS_PER_TASK + 1, *df.columns).distinct()
