"""Column expressions for dates stored as ``yyyyMMdd`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col


def int_date_text(c: ColumnOrName) -> Column:
    """The decimal text of an integer date, a minus sign included."""
    return _col(c).cast("string")


def is_malformed_int_date(c: ColumnOrName) -> Column:
    """The raw date check: at most 0, or not exactly eight characters long.

    NULL gives NULL, so an unknown value is never flagged.
    """
    col = _col(c)
    return (col <= 0) | (F.length(int_date_text(col)) != 8)


def int_to_date(c: ColumnOrName) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    NULL, 0 and values whose text is not eight characters long give NULL, and
    so do eight characters that spell no calendar date (``20230230``,
    ``-2020101``).
    """
    text = int_date_text(c)
    return F.when(
        text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd")
    )
