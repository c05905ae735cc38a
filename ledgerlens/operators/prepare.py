"""Preparation of the raw filing tables: current filings, year-end balances,
account facts, description and code features, cleaning and duplicate counts.

Facts are reduced by aggregation (with map-side partial aggregation) before
any join, and the two big fact tables, balances and accounts, are brought
together on the same ``(filing_id, code)`` hash partitioning so each is
shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.amounts import clean_flag, debit_signed, flag_known
from ledgerlens.functions.distinct import distinct_rows
from ledgerlens.functions.joins import maybe_broadcast
from ledgerlens.functions.text import code_shape, first_word, is_blank_or_null_text, normalize_text

FILING_KEY = ["company_id", "period", "book_id"]


def current_filings(filings: DataFrame) -> DataFrame:
    """Newest filing of each (company_id, period, book_id); a null book is the main book.

    The newest is the greatest ``received_at``, ties to the greatest ``filing_id``.
    ``replaced`` counts the other filings of the group.  One aggregation with a
    struct maximum, so a company with many submissions is combined map-side.
    """
    newest = F.max(F.struct("received_at", "filing_id", "state", "is_large")).alias("n")
    g = filings.groupBy(*FILING_KEY).agg(newest, F.count(F.lit(1)).alias("cnt"))
    return g.select(
        F.col("n.filing_id").alias("filing_id"),
        "company_id",
        "period",
        F.expr("period div 100").cast("int").alias("year"),
        "book_id",
        F.col("n.state").alias("state"),
        F.col("n.is_large").alias("is_large"),
        F.col("n.received_at").alias("received_at"),
        (F.col("cnt") - 1).cast("int").alias("replaced"),
    )


def account_facts(accounts: DataFrame) -> DataFrame:
    """One row per (filing_id, code) of the chart with the facts later steps need.

    ``has_leaf``: some row marks the code as a leaf; ``nature``: smallest
    non-null nature over all rows; ``leaf_name``/``leaf_nature``: smallest
    name and nature over the leaf rows only; ``depth``: smallest depth;
    ``has_parent``: some row has a parent code.
    """
    leaf = F.col("is_leaf") == F.lit(True)
    return (
        accounts.where(F.col("code").isNotNull())
        .groupBy("filing_id", "code")
        .agg(
            F.max(F.when(leaf, F.lit(True)).otherwise(F.lit(False))).alias("has_leaf"),
            F.min("nature").alias("nature"),
            F.min(F.when(leaf, F.col("name"))).alias("leaf_name"),
            F.min(F.when(leaf, F.col("nature"))).alias("leaf_nature"),
            F.min("depth").alias("depth"),
            F.max(F.col("parent_code").isNotNull()).alias("has_parent"),
        )
    )


def last_sub_period(balances: DataFrame) -> DataFrame:
    """Greatest sub_period of each filing (one small row per filing)."""
    return balances.groupBy("filing_id").agg(F.max("sub_period").alias("last_sub_period"))


def year_end_balances(
    balances: DataFrame,
    facts: DataFrame,
    current: DataFrame,
    filing_rows: int,
    keep_opening: bool = False,
    keep_closing: bool = False,
    only: DataFrame | None = None,
) -> DataFrame:
    """Signed year-end balance of every leaf account of every current filing.

    ``filing_rows`` bounds the number of filings and decides whether the
    per-filing tables are broadcast.  Rows of one account at one sub-period are
    copies, so an aggregate per (filing_id, code) with fixed-width buffers
    collapses them in a hash aggregate; its shuffle is the same
    (filing_id, code) partitioning the account facts use, so the join with
    the chart adds no exchange.  ``keep_closing`` adds the unsigned amount and
    its flag as filed.  ``only`` (filing_id, code) limits the result to some accounts.
    """
    cur = maybe_broadcast(current.select("filing_id", "company_id", "period"), filing_rows, 64)
    b = balances.join(cur.select("filing_id"), "filing_id", "left_semi")
    last = maybe_broadcast(last_sub_period(b), filing_rows, 16)
    at_end = b.join(last, (b["filing_id"] == last["filing_id"]) & (b["sub_period"] == last["last_sub_period"]), "left_semi")
    if only is not None:
        at_end = at_end.join(only, ["filing_id", "code"], "left_semi")
    aggs = [
        F.max("sub_period").alias("sub_period"),
        F.max(debit_signed("closing", "closing_dc")).alias("debit_amount"),
        F.min(flag_known("closing_dc")).alias("flag_known"),
    ]
    if keep_opening:
        aggs.append(F.max(debit_signed("opening", "opening_dc")).alias("opening_amount"))
    if keep_closing:
        aggs += [F.max("closing").alias("closing"), F.max(clean_flag("closing_dc")).alias("closing_flag")]
    per_account = at_end.groupBy("filing_id", "code").agg(*aggs)
    leaf = facts.where(F.col("has_leaf")).select("filing_id", "code", "nature")
    out = per_account.join(leaf, ["filing_id", "code"]).join(cur, "filing_id")
    cols = [
        "filing_id",
        "company_id",
        F.expr("period div 100").cast("int").alias("year"),
        "period",
        "sub_period",
        "code",
        "nature",
        "debit_amount",
        "flag_known",
    ]
    if keep_opening:
        cols.append("opening_amount")
    if keep_closing:
        cols += ["closing", "closing_flag"]
    return out.select(*cols)


def closing_balances(balances: DataFrame, filing_rows: int) -> DataFrame:
    """All balance rows of each filing's last sub-period, repeated rows kept."""
    last = maybe_broadcast(last_sub_period(balances), filing_rows, 16)
    return (
        balances.join(last, "filing_id")
        .where(F.col("sub_period") == F.col("last_sub_period"))
        .select(*balances.columns)
    )


def signed_balances(balances: DataFrame) -> DataFrame:
    """Debit-positive opening and closing with a movement consistency check."""
    d = distinct_rows(balances)
    known = flag_known("opening_dc") & flag_known("closing_dc")
    opening = debit_signed("opening", "opening_dc")
    closing = debit_signed("closing", "closing_dc")
    movement = (F.col("debits") - F.col("credits")).cast(T.DecimalType(21, 2))
    return d.select(
        "filing_id",
        "sub_period",
        "code",
        opening.alias("opening_signed"),
        closing.alias("closing_signed"),
        movement.alias("movement"),
        (~known).alias("unknown_flag"),
        F.when(known, (opening + movement) == closing).alias("consistent"),
    )


def normalize_descriptions(accounts: DataFrame) -> DataFrame:
    """Normalised name and first word for every chart row (repeats kept)."""
    norm = normalize_text("name")
    return accounts.select("filing_id", "code", "name", norm.alias("norm_name")).withColumn(
        "first_word", first_word("norm_name")
    )


def code_features(accounts: DataFrame) -> DataFrame:
    """Shape features of every distinct (filing_id, code)."""
    c = F.col("code")
    return (
        accounts.where(c.isNotNull())
        .select("filing_id", "code")
        .distinct()
        .select(
            "filing_id",
            "code",
            F.substring(c, 1, 1).alias("first_char"),
            F.substring(c, 1, 2).alias("prefix2"),
            F.length(c).alias("code_length"),
            (F.length(c) - F.length(F.regexp_replace(c, r"\.", ""))).cast("int").alias("dot_count"),
            (F.length(c) - F.length(F.regexp_replace(c, "[0-9]", ""))).cast("int").alias("digit_count"),
            c.rlike("[A-Za-z]").alias("has_letter"),
            code_shape(c).alias("shape"),
        )
    )


def clean_accounts(accounts: DataFrame, min_code_len: int = 3) -> tuple[DataFrame, DataFrame]:
    """Split the chart into distinct valid rows and dropped rows with a reason.

    Returns ``(kept, dropped)``; ``dropped`` has the accounts columns plus
    ``reason`` ('code' when the code fails, else 'name').
    """
    code_bad = is_blank_or_null_text("code") | (F.length(F.trim("code")) < min_code_len)
    name_bad = is_blank_or_null_text("name")
    d = distinct_rows(accounts)
    reason = F.when(code_bad, "code").when(name_bad, "name")
    tagged = d.withColumn("reason", reason)
    kept = tagged.where(F.col("reason").isNull()).drop("reason")
    dropped = tagged.where(F.col("reason").isNotNull())
    return kept, dropped


def dropped_counts(dropped: DataFrame) -> DataFrame:
    return dropped.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_key_stats(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Rows, distinct keys and repeats per table; null key parts compare equal."""
    parts = []
    for name, (df, keys) in tables.items():
        key = F.struct(*[F.col(k) for k in keys])
        whole = F.struct(*[F.col(c) for c in df.columns])
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct(key.alias("k"))).alias("distinct_keys"),
                F.count_distinct(F.struct(whole.alias("w"))).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "rows",
        "distinct_keys",
        (F.col("rows") - F.col("distinct_keys")).alias("surplus_rows"),
        F.when(F.col("rows") > 0, (F.col("rows") - F.col("distinct_keys")) / F.col("rows"))
        .otherwise(F.lit(0.0))
        .alias("surplus_share"),
        (F.col("rows") - F.col("distinct_rows")).alias("identical_repeats"),
    )


AMOUNTS = ("opening", "debits", "credits", "closing")


def drop_immaterial(balances: DataFrame, eps: float = 0.01) -> DataFrame:
    """Distinct balance rows with at least one amount further than ``eps`` from zero."""
    material = balances.where(F.greatest(*(F.abs(c) for c in AMOUNTS)) > F.lit(str(eps)).cast("decimal(20,10)"))
    return distinct_rows(material, at_most=balances.count())
