"""Digits-only numeric conversion.

A value counts as a number only when it is one or more ASCII digits and nothing
else: ``"007"`` is 7, while NULL, ``""``, ``"-9"``, ``"1.5"``, ``"+3"``,
``"1e3"``, ``" 4"``, ``"12\\n"``, ``"NaN"`` and non-ASCII digits are not.
Missing or invalid values become -1 so that one ``>= 0`` test removes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole string; $ would also accept a trailing newline.
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_digits(c: str | Column) -> Column:
    """True when the value is one or more ASCII digits; NULL input gives False."""
    return F.coalesce(_col(c).rlike(DIGITS_PATTERN), F.lit(False))


def to_number(c: str | Column, lower_limit: int = 0) -> Column:
    """The value as a double when it is digits only and at least ``lower_limit``, else -1.0."""
    n = _col(c).try_cast("double")
    return F.when(all_digits(c) & (n >= F.lit(lower_limit)), n).otherwise(F.lit(-1.0))


def all_valid(columns: Sequence[str]) -> Column:
    """True when every listed text column holds digits only."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & all_digits(c)
    return cond


def first_invalid(columns: Sequence[str]) -> Column:
    """Name of the first listed column that is not digits only, or NULL if all are."""
    expr = F.lit(None).cast("string")
    for c in reversed(columns):
        expr = F.when(~all_digits(c), F.lit(c)).otherwise(expr)
    return expr


def first_invalid_value(columns: Sequence[str]) -> Column:
    """Raw text of the first listed column that is not digits only (NULL if that value is NULL)."""
    expr = F.lit(None).cast("string")
    for c in reversed(columns):
        expr = F.when(~all_digits(c), F.col(c)).otherwise(expr)
    return expr
