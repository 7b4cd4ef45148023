"""Column profiles of whole tables: exact and approximate.

The exact profile turns every (column, value) cell into one row of a long
table and counts each distinct pair with a partially combined aggregation, so
a value held by a third of all rows costs one partial row per task.  A second,
much smaller aggregation folds the pairs into one row per column.  The
approximate profile needs no shuffle of values at all: one HyperLogLog++
sketch per column, merged across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_padded

PROFILE_COLUMNS = (
    "table_name", "column_name", "row_count", "null_count", "blank_count",
    "padded_count", "distinct_count", "min_length", "max_length",
)


def _cells(name: str, df: DataFrame) -> DataFrame:
    """One row per cell: table, column, whether the column is text, and the value as text."""
    cells = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
            F.col(f.name).cast("string").alias("value"),
        )
        for f in df.schema.fields
    ]
    return df.select(F.lit(name).alias("table_name"), F.explode(F.array(*cells)).alias("c")).select(
        "table_name", "c.column_name", "c.is_text", "c.value"
    )


def _all_cells(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The cells of all tables, and one NULL cell per column, which keeps the columns of empty tables in a profile."""
    parts = [_cells(name, df) for name, df in tables.items()]
    one_row = next(iter(tables.values())).sparkSession.range(1)
    empty = [
        _cells(name, one_row.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts), reduce(DataFrame.unionByName, empty)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table column: rows, NULLs, blanks, padded values, exact distinct values, text lengths.

    Lengths count Unicode characters of non-NULL text values; blanks, padding
    and lengths are 0 or NULL for non-text columns.  Distinct values are
    compared exactly (the text form of a number or date is one-to-one).
    """
    cells, empty = _all_cells(tables)
    pairs = cells.groupBy("table_name", "column_name", "is_text", "value").agg(
        F.count(F.lit(1)).alias("n")
    ).unionByName(empty.withColumn("n", F.lit(0).cast("bigint")))
    v, n, text = F.col("value"), F.col("n"), F.col("is_text")
    length = F.when(text & v.isNotNull(), F.length(v))
    return pairs.groupBy("table_name", "column_name").agg(
        F.sum(n).alias("row_count"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(text & (v == ""), n)), F.lit(0)).cast("bigint").alias("blank_count"),
        F.coalesce(F.sum(F.when(text & is_padded(v), n)), F.lit(0)).cast("bigint").alias("padded_count"),
        F.count(v).alias("distinct_count"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
    ).select(*PROFILE_COLUMNS)


def approx_distinct(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per table column: estimated distinct non-NULL values (HyperLogLog++, relative error ``rsd``).

    Cells are grouped by (table, column), so each task builds one sketch per
    column and the shuffle carries only those sketches.  One narrow sketch per
    group keeps the aggregation buffer small; a single aggregate with one
    sketch per column would carry all of them in every buffer.
    """
    cells, empty = _all_cells(tables)
    return cells.unionByName(empty).groupBy("table_name", "column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct")
    )
