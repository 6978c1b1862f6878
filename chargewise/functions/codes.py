"""Tests on diagnosis and procedure codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargewise import presets as P


def single_code(
    dx1: str = P.FIRST_DIAGNOSIS,
    dx2: str = P.SECOND_DIAGNOSIS,
    pr1: str = P.FIRST_PROCEDURE,
    pr2: str = P.SECOND_PROCEDURE,
) -> Column:
    """A first diagnosis and first procedure, and no second of either.

    Only the first two slots are read; later slots and the count columns are not.
    A value holding only a tab is present, not NULL.
    """
    return F.col(dx1).isNotNull() & F.col(dx2).isNull() & F.col(pr1).isNotNull() & F.col(pr2).isNull()


def contains_code(text: str, column: str = P.FIRST_DIAGNOSIS) -> Column:
    """Case-sensitive substring test: ``'Z38'`` matches ``'Z3800'``, ``'XZ389'`` and
    ``'Z38.00'`` but not ``'z3800'``; an empty text matches every non-NULL code. NULL gives
    NULL, which a filter takes as false; left plain, the test reaches the table scan."""
    return F.col(column).contains(text)


def category(column: str = P.FIRST_DIAGNOSIS) -> Column:
    """Three-character category of a code as stored (case kept)."""
    return F.substring(F.col(column), 1, 3)
