"""Money and ratio expressions.

Amounts stay exact ``decimal`` until a ratio is taken; ratios divide doubles and
are null when the denominator is zero or null, which also keeps ANSI mode from
raising on a zero division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOTAL = T.DecimalType(38, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_flag(c: str | Column) -> Column:
    """Debit/credit flag trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def flag_known(flag: str | Column) -> Column:
    f = clean_flag(flag)
    return f.isNotNull() & f.isin("D", "C")


def debit_signed(amount: str | Column, flag: str | Column) -> Column:
    """Debit-positive amount: +amount for 'D', -amount for 'C', 0 otherwise."""
    f = clean_flag(flag)
    a = _col(amount)
    return F.when(f == "D", a).when(f == "C", -a).otherwise(F.lit(0).cast(T.DecimalType(20, 2))).cast(T.DecimalType(20, 2))


def total(c: str | Column) -> Column:
    """Exact sum widened to decimal(38,2)."""
    return F.sum(_col(c)).cast(TOTAL)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is zero or null."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d != 0, n / d)


def pct(num: str | Column, den: str | Column) -> Column:
    """Ratio in percent, null at a zero denominator."""
    return ratio(num, den) * 100.0


def pct_or_zero(num: str | Column, den: str | Column) -> Column:
    """Ratio in percent, 0 at a zero denominator (used for margins)."""
    return F.coalesce(pct(num, den), F.lit(0.0))
