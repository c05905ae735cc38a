"""Column expressions for account names and codes.

All of them are built from Spark's native string functions, so they stay inside
whole-stage code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and the base letter each folds to, in matching order.
ACCENTED = "áàâãéêíóôõúüç"
FOLDED = "aaaaeeiooouuc"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Lower-case, fold accents, keep only a-z and 0-9 separated by single spaces.

    A null input, an empty result or the literal text ``null`` gives null.
    The function is idempotent.
    """
    folded = F.translate(F.lower(_col(c)), ACCENTED, FOLDED)
    cleaned = F.trim(F.regexp_replace(folded, "[^a-z0-9]+", " "))
    return F.when((cleaned == "") | (cleaned == "null"), F.lit(None)).otherwise(cleaned)


def first_word(norm: str | Column) -> Column:
    """Text before the first space of an already normalised name."""
    return F.split_part(_col(norm), F.lit(" "), F.lit(1))


def normalize_words(c: str | Column) -> Column:
    """Normalise every element of a word array, dropping those that become null."""
    return F.filter(F.transform(_col(c), lambda w: normalize_text(w)), lambda w: w.isNotNull())


def is_blank_or_null_text(c: str | Column) -> Column:
    """True for null, empty-after-trim, or the text NULL in any case."""
    t = F.trim(_col(c))
    return _col(c).isNull() | (t == "") | (F.upper(t) == "NULL")


def code_shape(code: str | Column) -> Column:
    """'dotted', 'bp', 'dre', 'digits' or 'other', tested in that order."""
    c = _col(code)
    return (
        F.when(c.rlike(r"^[0-9]+(\.[0-9]+){2,}$"), "dotted")
        .when(c.startswith("BP"), "bp")
        .when(c.startswith("DRE"), "dre")
        .when(c.rlike(r"^[0-9]+$"), "digits")
        .otherwise("other")
    )


def is_under(code: str | Column, node: str) -> Column:
    """True when a dotted class code is ``node`` or one of its descendants."""
    c = _col(code)
    return (c == F.lit(node)) | c.startswith(node + ".")
