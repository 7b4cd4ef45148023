"""Ranks over a whole table without one task that orders all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def rank_descending(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: 1 plus the number of rows with a greater ``value``, so equal values share a rank.

    Only the distinct values are ordered, each with its number of rows.  They
    are split into ranges; the rows of the ranges before and a running sum within
    the range give the rank.  NULL values come last.
    """
    counts = df.groupBy(F.col(value).alias("__value")).agg(F.count(F.lit(1)).alias("__rows"))
    ordered = F.col("__value").desc_nulls_last()
    ranges = stored(counts.repartitionByRange(ordered).withColumn("__range", F.spark_partition_id()), "value-ranges")
    # One row per range, that is per shuffle partition.
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("__range").agg(F.sum("__rows").alias("__all")).select("__range", F.coalesce(F.sum("__all").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy("__range").orderBy(ordered).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranges.withColumn("__inside", F.coalesce(F.sum("__rows").over(inside), F.lit(0))).join(F.broadcast(starts), "__range")
    ranks = ranks.select("__value", (F.col("__start") + F.col("__inside") + 1).alias(name))
    return df.join(ranks, F.col(value).eqNullSafe(F.col("__value"))).drop("__value")
