"""Column expressions that split raw extract lines and coerce their fields.

The raw load binds comma-separated fields by position and never rejects a
row.  A field that does not fit its declared type is replaced and recorded as
a load warning instead:

* ``\\N`` is NULL for every type;
* integer columns: blank gives 0; an optional sign and ASCII digits within the
  32-bit range give that number; anything else gives 0;
* text columns keep their value, spaces and case included, cut to 50
  characters;
* date columns accept exactly ``yyyy-MM-dd`` naming a real date, else NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TEXT_LIMIT
from .text import ColumnOrName, _col

NULL_MARKER = "\\N"
INT_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Reasons a field was altered or filled by the raw load.
MISSING_FIELD = "missing_field"
BLANK_NUMBER = "blank_number"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"
TOO_LONG = "too_long"
EXTRA_FIELDS = "extra_fields"


def strip_final_cr(line: ColumnOrName) -> Column:
    """Drop one carriage return at the very end of a line."""
    col = _col(line)
    return F.when(col.endswith("\r"), col.substr(F.lit(1), F.length(col) - 1)).otherwise(col)


def split_fields(line: ColumnOrName) -> Column:
    """The comma-separated pieces of a line, after its final carriage return is dropped.

    Quotes are ordinary characters and blank pieces are kept as ''.
    """
    return F.split(strip_final_cr(line), ",", -1)


def field(fields: ColumnOrName, position: int) -> Column:
    """The 1-based ``position``-th piece, or NULL when the line is shorter."""
    return F.get(_col(fields), position - 1)


def _parse_int(raw: Column) -> Column:
    return F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))


def _parse_date(raw: Column) -> Column:
    return F.when(raw.rlike(DATE_PATTERN), F.try_to_date(raw, "yyyy-MM-dd"))


def coerce(raw: ColumnOrName, data_type: T.DataType) -> Column:
    """Coerce one raw field (NULL when missing) to ``data_type`` as the raw load does."""
    r = F.coalesce(_col(raw), F.lit(""))
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)):
        value = F.coalesce(_parse_int(r), F.lit(0))
    elif isinstance(data_type, T.DateType):
        value = _parse_date(r)
    elif isinstance(data_type, T.StringType):
        value = F.substring(r, 1, TEXT_LIMIT)
    else:
        raise TypeError(f"no raw coercion for {data_type.simpleString()}")
    return F.when(r == NULL_MARKER, F.lit(None).cast(data_type)).otherwise(value.cast(data_type))


def coerced_columns(fields: ColumnOrName, schema: T.StructType) -> list[Column]:
    """One coerced column per schema field, bound by position."""
    return [
        coerce(field(fields, i + 1), f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]


def field_warning(raw: Column, data_type: T.DataType) -> Column:
    """The warning reason for one present field, or NULL when the field loads unchanged."""
    not_marker = raw != NULL_MARKER
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType)):
        return (
            F.when(raw == "", F.lit(BLANK_NUMBER))
            .when(not_marker & _parse_int(raw).isNull(), F.lit(BAD_NUMBER))
        )
    if isinstance(data_type, T.DateType):
        return F.when((raw != "") & not_marker & _parse_date(raw).isNull(), F.lit(BAD_DATE))
    if isinstance(data_type, T.StringType):
        return F.when(not_marker & (F.length(raw) > TEXT_LIMIT), F.lit(TOO_LONG))
    raise TypeError(f"no raw coercion for {data_type.simpleString()}")


def line_warnings(fields: ColumnOrName, schema: T.StructType) -> Column:
    """An array of (field_no, column_name, reason, raw_value) for one split line.

    Each declared column gives at most one entry: ``missing_field`` when the
    line is too short, otherwise the reason from :func:`field_warning`.  A line
    with more pieces than columns adds one ``extra_fields`` entry holding the
    text after the last column's comma.
    """
    arr = _col(fields)
    n = len(schema.fields)
    entries = []
    for i, f in enumerate(schema.fields):
        raw = field(arr, i + 1)
        reason = F.when(raw.isNull(), F.lit(MISSING_FIELD)).otherwise(field_warning(raw, f.dataType))
        entries.append(
            F.when(
                reason.isNotNull(),
                F.struct(
                    F.lit(i + 1).alias("field_no"),
                    F.lit(f.name).alias("column_name"),
                    reason.alias("reason"),
                    raw.alias("raw_value"),
                ),
            )
        )
    extra = F.when(
        F.size(arr) > n,
        F.struct(
            F.lit(n + 1).alias("field_no"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit(EXTRA_FIELDS).alias("reason"),
            F.array_join(F.slice(arr, n + 1, F.size(arr) - n), ",").alias("raw_value"),
        ),
    )
    entries.append(extra)
    return F.filter(F.array(*entries), lambda w: w.isNotNull())
