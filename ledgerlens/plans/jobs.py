"""Batch jobs that store their results: the company profile job, peer and
filing grading jobs, account classification and scoring, raw-table ingest and
the partition rerun.  Each returns its main result as a DataFrame read back
from storage, plus the paths it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from ledgerlens.functions.amounts import flag_known
from ledgerlens.functions.distinct import distinct_rows
from ledgerlens.functions.text import is_blank_or_null_text
from ledgerlens.operators import quality, validate
from ledgerlens.operators.clustering import stage
from ledgerlens.plans import audit, learning, lines, peers
from ledgerlens.plans.classification import _acc
from ledgerlens.plans.ledger import Ledger
from ledgerlens.sources.sinks import export_csv, new_result_dir, replace_partition, write_table
from ledgerlens.sources.tables import SCHEMAS, check_columns, load_tables, table_path
from ledgerlens.sources.workspace import scoped_dir



def year_col():
    return F.expr("period div 100").cast("int").alias("year")


def _filings(led: Ledger) -> DataFrame:
    """Year of every filing, current or replaced, within the ledger's year and state."""
    filings = led.t.filings.select("filing_id", "state", year_col()).dropDuplicates(["filing_id"])
    if led.year is not None:
        filings = filings.where(F.col("year") == led.year)
    if led.state is not None:
        filings = filings.where(F.col("state") == led.state)
    return filings.drop("state")


def run_financial_profile(spark: SparkSession, path: str, out: str, year: int | None = None,
                          state: str | None = None) -> dict:
    """Classify, build both statements, check the books, compute ratios and grades, and store them.

    Inputs are checked against their declared columns when read.  Statements
    and ratios are written partitioned by year with dynamic overwrite, so a run
    for one year replaces only that year.  Results of one state are kept in a
    folder of their own, ``state=..`` under ``out``, and leave all others as
    they are.
    """
    out = f"{out}/state={state}" if state is not None else out
    led = Ledger.of(spark, path, year=year, state=state)
    for name in ("filings", "accounts", "balances", "taxonomy"):
        check_columns(led.t.get(name), SCHEMAS[name], name)
    paths = {
        "classified_accounts": write_table(
            led.classes.join(_filings(led), "filing_id"), f"{out}/classified_accounts",
            partition_by=["year"]),
        "balance_sheet": write_table(led.balance_sheet, f"{out}/balance_sheet", partition_by=["year"]),
        "income_statement": write_table(led.income, f"{out}/income_statement", partition_by=["year"]),
        "ratios": write_table(led.profile, f"{out}/ratios", partition_by=["year"]),
    }
    summary = validate.equation_summary(led.equation(), led.classified)
    queue = quality.review_queue(_acc(led))
    paths["review_queue_csv"] = export_csv(queue, f"{out}/review_queue_csv")
    return {"paths": paths, "equation_summary": summary,
            "profile": spark.read.parquet(paths["ratios"]) if year is None else
            spark.read.parquet(paths["ratios"]).where(F.col("year") == year)}


def run_sector_peer_grading(spark: SparkSession, path: str, out: str) -> dict:
    """Peer deciles, graded company-years (by year) and the critical list as CSV."""
    led = Ledger.of(spark, path)
    graded = peers.sector_peer_grading_of(led)
    paths = {
        "peer_deciles": write_table(peers.peer_deciles(spark, path), f"{out}/peer_deciles"),
        "graded": write_table(graded, f"{out}/graded", partition_by=["year"]),
    }
    paths["critical_csv"] = export_csv(graded.where(F.col("critical")), f"{out}/critical_csv")
    return {"paths": paths, "graded": spark.read.parquet(paths["graded"])}


def run_audit_priority(spark: SparkSession, path: str, out: str, k: int = 500) -> dict:
    """The audit ranking, stored and exported as CSV with a header."""
    ranked = audit.audit_priority(spark, path, k)
    paths = {"ranking": write_table(ranked, f"{out}/ranking")}
    stored = spark.read.parquet(paths["ranking"])
    paths["ranking_csv"] = export_csv(stored.coalesce(1).orderBy("rank"), f"{out}/ranking_csv")
    return {"paths": paths, "ranking": stored}


def cascade_line_classification(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """The whole cascade over filed statement lines, stored by year and read back."""
    labelled = lines.cascade_line_classification_of(Ledger.of(spark, path))
    target = write_table(labelled, out or scoped_dir(spark, "line-classes", path), partition_by=["year"])
    return spark.read.parquet(target).select(*labelled.columns)


def run_filing_grading(spark: SparkSession, path: str, out: str) -> dict:
    """Filing eligibility table, tolerance sweep report and graded eligible filings."""
    led = Ledger.of(spark, path)
    paths = {
        "eligibility": write_table(peers._eligibility(led), f"{out}/eligibility"),
        "graded_filings": write_table(peers.company_eligibility_grading(spark, path), f"{out}/graded_filings"),
    }
    return {"paths": paths, "tolerance_sweep": validate.tolerance_sweep(led.equation()),
            "graded": spark.read.parquet(paths["graded_filings"])}


def run_account_classification(spark: SparkSession, path: str, out: str) -> dict:
    """Rules plus model fill for every leaf account, stored, with coverage by method."""
    led = Ledger.of(spark, path)
    classified = learning.classify_chart_accounts_of(led, learning.account_model(led))
    target = write_table(classified, f"{out}/classified_accounts")
    stored = spark.read.parquet(target)
    coverage = stored.groupBy("method").agg(F.count(F.lit(1)).alias("accounts"))
    coverage = coverage.withColumn("share", F.col("accounts") / F.sum("accounts").over(Window.partitionBy(F.lit(1))))
    return {"paths": {"classified_accounts": target}, "classified": stored, "coverage": coverage}


def run_line_scoring(spark: SparkSession, path: str, out: str) -> dict:
    """Predictions of the saved account model for every leaf account, stored by year."""
    led = Ledger.of(spark, path)
    scored = learning.score_all_lines_of(led, learning.account_model(led)).join(led.t.filings.select("filing_id", year_col()), "filing_id")
    target = write_table(scored, f"{out}/predictions", partition_by=["year"])
    return {"paths": {"predictions": target}, "predictions": spark.read.parquet(target)}


# ---- ingest -----------------------------------------------------------------------

INGEST_TABLES = ("filings", "accounts", "balances", "bs_lines", "is_lines", "companies", "risk_scores")


def _quality_rule(name: str):
    """(bad-row condition, reason) of a raw table; tables without a rule have no bad rows."""
    if name == "accounts":
        code_bad = is_blank_or_null_text("code") | (F.length(F.trim("code")) < 3)
        name_bad = is_blank_or_null_text("name")
        return code_bad | name_bad, F.when(code_bad, "code").otherwise("name")
    if name == "balances":
        return ~(flag_known("opening_dc") & flag_known("closing_dc")), F.lit("flag")
    if name in ("bs_lines", "is_lines"):
        return F.col("code").isNull() | F.col("side").isNull(), F.when(F.col("code").isNull(), "code").otherwise("side")
    return F.lit(False), F.lit(None).cast("string")


def _clean(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, Observation]:
    """The distinct rows of one raw table with ``year`` and ``reason`` (null: a good row), and the count of rows read.

    The rows are stored once; the clean and the quarantined table, and all counts, come from them.
    """
    raw = spark.read.parquet(table_path(path, name))
    check_columns(raw, SCHEMAS[name], name)
    seen = Observation()
    n = raw.count()
    raw = raw.select(*[f.name for f in SCHEMAS[name].fields]).observe(seen, F.count(F.lit(1)).alias("rows"))
    cond, reason = _quality_rule(name)
    return stage(distinct_rows(raw, at_most=n).select("*", year_col(), F.when(cond, reason).alias("reason"))), seen


def load_filing_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Ingest the raw tables with declared schemas, drop repeats, quarantine bad rows, store by year.

    A missing column or a changed type fails the job.  Clean and quarantined
    rows are written partitioned by year with dynamic overwrite, so a rerun
    replaces whole years and a stopped run leaves no partly written year.
    """
    out = out or scoped_dir(spark, "clean-tables", path)
    counts = []
    for name in INGEST_TABLES:
        rows, seen = _clean(spark, path, name)
        write_table(rows.where("reason is null").drop("reason"), f"{out}/{name}", partition_by=["year"])
        write_table(rows.where("reason is not null"), f"{out}/quarantine/{name}", partition_by=["year"])
        distinct, bad = rows.agg(F.count(F.lit(1)), F.count("reason")).first()
        read = seen.get["rows"]
        counts.append((name, read, read - distinct, bad, distinct - bad))
    return spark.createDataFrame(
        counts, "table_name string, rows_read long, duplicates_removed long, quarantined long, written long")


def clean_period(spark: SparkSession, stored: str, filings: DataFrame, year: int, state: str | None = None) -> DataFrame:
    """One year of the clean balances below ``stored``, optionally of the filings of one state only.

    The year is a partition of the stored table, so files of other years aren't read.
    """
    fields = SCHEMAS["balances"].fields
    rows = spark.read.schema(StructType([*fields, StructField("year", IntegerType())])).parquet(stored)
    rows = rows.where(F.col("year") == year).select(*[f.name for f in fields])
    if state is None:
        return rows
    return rows.join(filings.where(F.col("state") == state).select("filing_id"), "filing_id", "left_semi").select(*rows.columns)


def scan_period(spark: SparkSession, path: str, year: int = 2020, state: str | None = None, stored: str | None = None) -> DataFrame:
    """One year of the clean balances: those stored below ``stored``, else those of ``path``, which are stored first."""
    if stored is None:
        stored = new_result_dir(spark, "clean-balances", path)
        rows, _ = _clean(spark, path, "balances")
        write_table(rows.where("reason is null").drop("reason"), stored, partition_by=["year"])
    return clean_period(spark, stored, load_tables(spark, path).filings, year, state)


SCAN_PERIOD_SQL = """
SELECT DISTINCT * FROM balances
WHERE period // 100 = 2020 AND upper(trim(opening_dc)) IN ('D', 'C') AND upper(trim(closing_dc)) IN ('D', 'C')
"""


def rerun_year_partition(spark: SparkSession, path: str, year: int = 2020, out: str | None = None) -> DataFrame:
    """Store the balance sheet by year, rerun one year twice, and read the table back."""
    out = out or scoped_dir(spark, "balance-sheet-by-year", path)
    full = Ledger.of(spark, path).balance_sheet
    write_table(full, out, partition_by=["year"])
    led = Ledger.of(spark, path, year=year)
    one_year = led.of_accounts(led.current.select("filing_id")).balance_sheet
    for _ in range(2):
        replace_partition(one_year, out, "year", year)
    return spark.read.parquet(out).select(*full.columns)
