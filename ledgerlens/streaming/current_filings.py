"""Current filing of each company, period and book, kept as filings arrive.

Filings, balances and accounts arrive together, in partitions named by their
``arrival``.  Filings are read as a file stream.  Each micro-batch writes one row
for each key that it holds: the key's newest filing in the batch (greatest
received_at, then filing_id) with its totals, and the number of filings.  It reads
the balances and accounts of its own arrivals only, and writes to its own folder
(the same one if the batch is replayed), so a restart neither loses nor repeats any.

The newest of a key's rows is its current filing, and their numbers add up, so a
late filing of any age still counts.  At the end of a run all rows are folded into
one for each key, and later runs and readers start from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ledgerlens.functions.amounts import TOTAL
from ledgerlens.operators import prepare
from ledgerlens.sources.tables import SCHEMAS

KEY = ["company_id", "period", "book_id"]
TOTALS = ("assets", "liabilities_equity")


def filing_totals(filings: DataFrame, balances: DataFrame, accounts: DataFrame, filing_rows: int) -> DataFrame:
    """Assets (nature 01) and liabilities plus equity (natures 02, 03) of the given filings' year-end balances."""
    facts = prepare.account_facts(accounts)
    yeb = prepare.year_end_balances(balances, facts, filings, filing_rows)
    return yeb.groupBy("filing_id").agg(
        F.coalesce(F.sum(F.when(F.col("nature") == "01", F.col("debit_amount"))), F.lit(0)).cast(TOTAL)
        .alias("assets"),
        F.coalesce(-F.sum(F.when(F.col("nature").isin("02", "03"), F.col("debit_amount"))), F.lit(0)).cast(TOTAL)
        .alias("liabilities_equity"),
    )


def _arrived(name: str) -> StructType:
    return StructType([*SCHEMAS[name].fields]).add("arrival", IntegerType())


def run_current_filing_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                              filing_rows: int = 1_000_000) -> DataFrame:
    """Process everything that has arrived under ``source`` and return the current result.

    ``source`` holds the folders ``filings``, ``balances`` and ``accounts``, each partitioned by ``arrival``.
    """
    stream = spark.readStream.schema(_arrived("filings")).option("maxFilesPerTrigger", 1).parquet(f"{source}/filings")

    def write_batch(filings: DataFrame, batch_id: int) -> None:
        arrivals = [r[0] for r in filings.select("arrival").distinct().collect()]
        part = lambda name: spark.read.schema(_arrived(name)).parquet(f"{source}/{name}").where(
            F.col("arrival").isin(arrivals)).drop("arrival")
        newest = filings.groupBy(*KEY).agg(
            F.max(F.struct("received_at", "filing_id")).alias("r"), F.count("*").cast("int").alias("versions")).select(
            *KEY, "r.filing_id", "r.received_at", "versions")
        totals = filing_totals(newest.select("filing_id", "company_id", "period"), part("balances"), part("accounts"),
                               filing_rows)
        rows = newest.join(totals, "filing_id", "left").select(
            *newest.columns, *[F.coalesce(c, F.lit(0).cast(TOTAL)).alias(c) for c in TOTALS])
        rows.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}/folded=0")

    q = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    _fold(spark, out)
    return current_result(spark, out)


def _changes(spark: SparkSession, out: str) -> DataFrame:
    """The last folded result and all changes after it."""
    rows = spark.read.parquet(f"{out}/updates")
    last = rows.where("folded = 1").agg(F.max("batch_id")).first()[0]
    return rows if last is None else rows.where((F.col("batch_id") > last) | ((F.col("batch_id") == last) & (F.col("folded") == 1)))


def _latest(changes: DataFrame) -> DataFrame:
    """One row for each key: its newest filing with that filing's totals, and the number of all its filings."""
    newest = F.max(F.struct("received_at", "filing_id", *TOTALS)).alias("r")
    return changes.groupBy(*KEY).agg(newest, F.sum("versions").alias("versions")).select(
        *KEY, "r.filing_id", "r.received_at", F.col("versions").cast("int").alias("versions"), *(f"r.{c}" for c in TOTALS))


def _fold(spark: SparkSession, out: str) -> None:
    changes = _changes(spark, out)
    last = changes.agg(F.max("batch_id")).first()[0]
    if not changes.where("folded = 0").isEmpty():
        _latest(changes).write.mode("overwrite").parquet(f"{out}/updates/batch_id={last}/folded=1")


def current_result(spark: SparkSession, out: str) -> DataFrame:
    """The current filing of every key with its totals."""
    return _latest(_changes(spark, out))
