"""Declared schemas of the filing tables and a loader that checks them.

Every input is a flat Parquet table, one file or folder per table under a
common root.  Reading goes through :func:`read_table`, which verifies that the
declared columns are present with the declared types before any plan is built,
so a job fails early and by name instead of deep inside an aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(20, 2)

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
_D = T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "filings": _schema(
        ("filing_id", _L), ("period", _I), ("company_id", _S), ("book_id", _S),
        ("name", _S), ("state", _S), ("is_large", _B), ("received_at", T.TimestampType()),
    ),
    "accounts": _schema(
        ("filing_id", _L), ("period", _I), ("code", _S), ("parent_code", _S),
        ("name", _S), ("nature", _S), ("depth", _I), ("is_leaf", _B),
    ),
    "balances": _schema(
        ("filing_id", _L), ("period", _I), ("sub_period", _I), ("period_end", T.DateType()),
        ("company_id", _S), ("code", _S), ("reference_code", _S),
        ("opening", MONEY), ("opening_dc", _S), ("debits", MONEY), ("credits", MONEY),
        ("closing", MONEY), ("closing_dc", _S),
    ),
    "bs_lines": _schema(
        ("filing_id", _L), ("period", _I), ("code", _S), ("parent_code", _S), ("name", _S),
        ("depth", _I), ("is_detail", _B), ("side", _S), ("opening", MONEY),
        ("opening_dc", _S), ("closing", MONEY), ("closing_dc", _S),
    ),
    "companies": _schema(
        ("company_id", _S), ("filing_id", _L), ("period", _I), ("name", _S), ("state", _S),
        ("section", _S), ("division", _S), ("is_large", _B),
    ),
    "risk_scores": _schema(
        ("company_id", _S), ("period", _I), ("score", _D), ("equation_score", _D),
        ("evidence_score", _D), ("financial_score", _D), ("evidence_count", _I),
        ("risk_class", _S),
    ),
    "reviewed_labels": _schema(
        ("filing_id", _L), ("code", _S), ("label", _S), ("reviewed_at", T.TimestampType()),
    ),
    "taxonomy": _schema(
        ("code", _S), ("name", _S), ("kind", _S), ("parent_code", _S), ("level", _I),
        ("keywords", T.ArrayType(_S)), ("position", _I),
    ),
    "reference_chart": _schema(
        ("statement", _S), ("code", _S), ("name", _S), ("is_leaf", _B),
        ("parent_code", _S), ("depth", _I), ("nature", _S),
    ),
    "dictionaries": _schema(
        ("position", _I), ("target_code", _S), ("level", _I),
        ("include", T.ArrayType(_S)), ("veto", T.ArrayType(_S)),
    ),
}
SCHEMAS["is_lines"] = SCHEMAS["bs_lines"]

FILING_TABLES = (
    "filings", "accounts", "balances", "bs_lines", "is_lines", "companies",
    "risk_scores", "reviewed_labels", "taxonomy", "reference_chart", "dictionaries",
)


class SchemaError(ValueError):
    """A required column is missing or has an unexpected type."""


def check_columns(df: DataFrame, required: T.StructType | list[str], table: str = "input") -> None:
    """Fail when ``df`` lacks a required column or holds it with another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    if isinstance(required, T.StructType):
        for f in required.fields:
            if f.name not in have:
                raise SchemaError(f"{table}: missing column {f.name!r}")
            if have[f.name] != f.dataType:
                raise SchemaError(
                    f"{table}: column {f.name!r} is {have[f.name].simpleString()}, "
                    f"expected {f.dataType.simpleString()}"
                )
    else:
        missing = [c for c in required if c not in have]
        if missing:
            raise SchemaError(f"{table}: missing columns {missing}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table and check it against its declared schema.

    Only the declared columns are kept, in declared order, so later projections
    prune against a known layout and the Parquet scan reads just what is used.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    check_columns(df, schema, name)
    return df.select(*[f.name for f in schema.fields])


@dataclass
class Tables:
    """Lazy accessor for the filing tables under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
