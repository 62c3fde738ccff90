"""Column helpers shared by the operators.

All helpers return Catalyst expressions, so they run inside the JVM and stay in
whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from catqual.policy import CADENCE_DAYS, DEFAULT_CADENCE_DAYS

# A decimal number: optional sign, digits, optional point and fraction,
# optional exponent, surrounding whitespace allowed.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(a: Column | int, b: Column | int) -> Column:
    """Integer division truncating toward zero (SQL ``div``), exact on longs."""
    a = a if isinstance(a, Column) else F.lit(a)
    b = b if isinstance(b, Column) else F.lit(b)
    return F.call_function("div", a.cast("long"), b.cast("long"))


def decimal_count(text: str | Column) -> Column:
    """Read a count written as a decimal number, truncated toward zero.

    NULL when the text is NULL, blank, or not a plain decimal number
    (``'N/D'``, ``'12,345'``), or when it does not fit a long.
    """
    t = col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double").try_cast("long"))


def count_problem(text: str | Column) -> Column:
    """Why a declared count cannot be read: 'missing', 'blank', 'unreadable' or NULL."""
    t = col(text)
    return (F.when(t.isNull(), "missing")
            .when(F.trim(t, F.lit(" ")) == "", "blank")
            .when(~t.rlike(DECIMAL_TEXT), "unreadable"))


def iso_date_prefix(text: str | Column) -> Column:
    """The first ten characters as a valid ``yyyy-MM-dd`` date, else NULL."""
    head = F.substring(col(text), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def cadence_map(limits: dict[str, int] | None = None) -> Column:
    limits = CADENCE_DAYS if limits is None else limits
    pairs = []
    for label, days in limits.items():
        pairs += [F.lit(label), F.lit(int(days))]
    return F.create_map(*pairs)


def cadence_days(label: str | Column, limits: dict[str, int] | None = None,
                 default: int = DEFAULT_CADENCE_DAYS) -> Column:
    """Freshness limit in days of an update-cadence label.

    The label is lower-cased but not trimmed; unknown labels and NULL get
    ``default``.
    """
    key = F.lower(col(label))
    return F.coalesce(F.try_element_at(cadence_map(limits), key), F.lit(int(default))).cast("int")


def known_cadence(label: str | Column, limits: dict[str, int] | None = None) -> Column:
    key = F.lower(col(label))
    return F.coalesce(F.try_element_at(cadence_map(limits), key).isNotNull(), F.lit(False))


def as_date(value: str | dt.date | Column | None) -> Column:
    """A run date as a DateType Column; ``None`` means today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def non_null_count(columns: list[str]) -> Column:
    """Number of non-NULL values among ``columns``; an empty string counts."""
    flags = F.array(*[F.col(f"`{c}`").isNotNull().cast("int") for c in columns])
    return F.aggregate(flags, F.lit(0), lambda acc, x: acc + x).cast("int")


def mean_of(columns: list[str]) -> Column:
    """Mean of the non-NULL values among ``columns``; NULL when all are NULL."""
    total = sum((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns), F.lit(0.0))
    present = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    return F.when(present > 0, total / present)
