"""Find which columns hold the values of other columns, across any number of tables, in one pass."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


SET_BITS = 60


def _kind(data_type: T.DataType) -> str:
    return "number" if isinstance(data_type, T.IntegralType) else data_type.simpleString()


def column_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Ordered pairs of columns that share a value, with how many values the second holds of the first.

    Values are distinct, without NULL and '', and compare exactly within their
    kind: whole numbers of any width, text, dates and so on.  Output:
    ``table_name``, ``column_name``, ``other_table``, ``other_column``,
    ``distinct_values``, ``contained_values`` and their quotient ``share``.

    Every value is looked at once, with the set of columns it occurs in.  Values
    with the same set are then only counted, so what follows has one row per
    such set, however long the tables are.
    """
    columns = [(name, f.name) for name, df in tables.items() for f in df.schema.fields]
    number = {column: i for i, column in enumerate(columns)}
    values = [
        df.select(F.explode(F.array(*[
            F.struct(F.lit(_kind(f.dataType)).alias("kind"), F.col(f.name).cast("string").alias("value"), F.lit(number[name, f.name]).alias("i"))
            for f in df.schema.fields
        ])).alias("v")).select("v.*")
        for name, df in tables.items()
    ]
    everything = reduce(DataFrame.union, values).where("value is not null and value != ''")
    # The set of columns as bits of a few numbers, which aggregate faster than lists.
    sets = [f"set{k}" for k in range(-(-len(columns) // SET_BITS))]
    bits = [
        F.bit_or(F.when(F.floor(F.col("i") / SET_BITS) == k, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("i") % SET_BITS)).otherwise(F.lit(0).cast("long"))).alias(s)
        for k, s in enumerate(sets)
    ]
    owners = everything.groupBy("kind", "value").agg(*bits)
    members = F.array(*[
        F.when(F.getbit(sets[i // SET_BITS], F.lit(i % SET_BITS)) == 1, F.struct(F.lit(t).alias("t"), F.lit(c).alias("c"))) for i, (t, c) in enumerate(columns)
    ])
    counted = owners.groupBy(*sets).agg(F.count(F.lit(1)).alias("n")).select(F.array_compact(members).alias("columns"), "n")
    first = counted.select("columns", "n", F.explode("columns").alias("first"))
    pairs = first.select("first", "n", F.explode("columns").alias("second")).groupBy("first", "second").agg(F.sum("n").alias("n"))
    sizes = pairs.where("first = second").select("first", F.col("n").alias("distinct_values"))
    return pairs.where("first != second").join(sizes, "first").select(
        F.col("first.t").alias("table_name"), F.col("first.c").alias("column_name"),
        F.col("second.t").alias("other_table"), F.col("second.c").alias("other_column"),
        "distinct_values", F.col("n").alias("contained_values"), (F.col("n") / F.col("distinct_values")).alias("share"),
    )
