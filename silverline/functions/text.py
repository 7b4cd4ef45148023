"""Column expressions for text: trimming, code decoding and key splitting.

Trimming removes only the space character U+0020; tabs, carriage returns and
no-break spaces are data and stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Decoding tables of the silver load: trimmed, upper-cased code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
UNKNOWN_CODE = "N/A"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(" "))


def is_padded(c: ColumnOrName) -> Column:
    """True when the text starts or ends with a space; NULL for NULL."""
    col = _col(c)
    return col != trim_spaces(col)


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: str = UNKNOWN_CODE) -> Column:
    """Map a raw code to its label after trimming spaces and upper-casing.

    Anything not in ``mapping``, NULL and '' included, gives ``default``.
    """
    code = F.upper(trim_spaces(c))
    out = None
    for raw, label in mapping.items():
        out = (F.when(code == raw, label) if out is None else out.when(code == raw, label))
    return out.otherwise(default) if out is not None else F.lit(default)


def category_key(c: ColumnOrName) -> Column:
    """The first five characters of a raw product key, dashes turned into underscores."""
    return F.translate(F.substring(_col(c), 1, 5), "-", "_")


def product_key(c: ColumnOrName) -> Column:
    """The raw product key from its seventh character on; '' when it is shorter."""
    return F.substr(_col(c), F.lit(7))
