"""Column expressions that check and repair order-line amounts.

Both repairs read the raw row, so they must be evaluated in one projection
over the bronze columns, never chained.  Products are taken on 64-bit integers
so no factor overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col


def _long(c: ColumnOrName) -> Column:
    return _col(c).cast("bigint")


def is_inconsistent_amount(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """sales differs from quantity x price, or any of the three is at most 0 or NULL."""
    s, q, p = _long(sales), _long(qty), _long(price)
    return (
        (s != q * p)
        | (s <= 0) | (q <= 0) | (p <= 0)
        | s.isNull() | q.isNull() | p.isNull()
    )


def repair_amount(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """The repaired line amount as a 64-bit integer.

    quantity x |price| replaces an amount that is NULL or at most 0, or one that
    disagrees with quantity x |price| while both factors are positive.
    Otherwise, an unknown condition included, the amount stays.
    """
    s, q, p = _long(sales), _long(qty), _long(price)
    derived = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | ((s != derived) & (q > 0) & (p > 0))
    return F.when(bad, derived).otherwise(s)


def _half_away(x: Column, scale: int) -> Column:
    # Spark rounds decimals half away from zero (HALF_UP on magnitude).
    return F.round(x, scale)


def derived_price(sales: ColumnOrName, qty: ColumnOrName) -> Column:
    """raw sales / quantity rounded half away from zero to four places.

    NULL when quantity is 0 or NULL or sales is NULL.  The operands are widened
    to decimal(20,0) so the quotient carries 18 places before rounding, which
    is exact for 32-bit inputs.
    """
    s = _col(sales).cast("decimal(20,0)")
    q = F.nullif(_col(qty).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return _half_away(F.try_divide(s, q), 4).cast("decimal(14,4)")


def repair_price(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """The repaired unit price as decimal(14,4).

    A NULL or zero price is derived from the raw amount and quantity; a
    negative price becomes positive; other prices stay.
    """
    p = _col(price)
    return (
        F.when(p.isNull() | (p == 0), derived_price(sales, qty))
        .when(p < 0, F.abs(p.cast("bigint")).cast("decimal(14,4)"))
        .otherwise(p.cast("decimal(14,4)"))
    )


def repair_price_whole(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """The repaired unit price stored as an integer: four places, then rounded to whole."""
    return _half_away(repair_price(sales, qty, price), 0).cast("int")
