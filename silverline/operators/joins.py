"""Aggregation whose result can be joined back without pinning a hot key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_for_join(df: DataFrame, keys: str | Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate ``df`` per key, ready for a join on the same key.

    Adaptive execution splits a hot key of a join only when both sides are
    shuffled for that join.  The output of a plain aggregation is already
    partitioned by its key, so the join would reuse that partitioning.  Here
    the rows are also grouped by a hash of the key: the groups are the same,
    but the join has to shuffle the (much smaller) result once more.
    """
    names = [keys] if isinstance(keys, str) else list(keys)
    grouped = df.groupBy(*names, F.xxhash64(*names).alias("__key_hash"))
    result = grouped.agg(*aggregates) if aggregates else grouped.agg(F.count(F.lit(1)).alias("__rows")).drop("__rows")
    return result.drop("__key_hash")
