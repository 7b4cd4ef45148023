"""Operators over versioned records: latest record, change history and validity intervals.

Each first reduces a key to few rows with an aggregate that is combined before
its shuffle, and orders only those.  So a key holding a large share of the rows
is never ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import product_key
from .joins import aggregate_for_join


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, clustered: bool = False) -> DataFrame:
    """Rows whose ``order`` value is the newest of their key, ties included.

    NULL keys form one group.  A NULL ``order`` value ranks below every date,
    so NULL-dated rows survive only in a group without a dated row.  Every
    tied row is kept (a rank, not a row number).

    The newest value per key is an aggregate (partially combined before its
    shuffle, so a hot key costs one row per task), joined back to the rows on
    the null-safe key.  Unlike a ranking window, which must hold a whole key
    in one task, the join lets adaptive execution split a hot key's rows.

    Pass ``clustered`` for rows of a table clustered by the keys.  One task reads
    a key's rows anyway, so they are compared in a window there, without a shuffle.
    """
    keep = F.col(order).eqNullSafe(F.col("__newest"))
    if clustered:
        newest = F.max(order).over(Window.partitionBy(*keys))
        return df.withColumn("__newest", newest).where(keep).select(*df.columns)
    renamed = [f"__key{i}" for i in range(len(keys))]
    newest = df.groupBy(*[F.col(k).alias(r) for k, r in zip(keys, renamed)]).agg(
        F.max(order).alias("__newest")
    )
    cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    joined = df.join(newest, cond, "inner")
    return joined.where(keep).select(*df.columns)


def greatest_row(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the greatest, comparing the columns from left to right (NULL lowest, text by code point)."""
    top = df.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.max(F.struct(*df.columns)).alias("__row"))
    # The keys are taken from the grouping, so rows clustered by them are still known to be.
    return top.select(*[F.col(f"__{c}" if c in keys else f"__row.{c}").alias(c) for c in df.columns])


def close_intervals(
    df: DataFrame, keys: Sequence[str], start: str, end: str, tiebreak: str | None = None
) -> DataFrame:
    """Replace ``end`` with the day before the next row's ``start`` within the key.

    Rows are ordered by ``start`` with NULL first (then by ``tiebreak`` when
    given, which only fixes an otherwise open order); the last row of a key
    gets NULL.  The result keeps the input's columns and order of columns.

    The next start is looked up among the distinct start dates of a key, so a
    key with a large share of the rows is not ordered in one task.  Of rows with
    one start date, only those with the greatest ``tiebreak`` can be the last, so
    only these are numbered together; the others are spread by their hash.
    """
    names = [*keys, start]
    renamed = [f"__key{i}" for i in range(len(names))]
    tie = F.col(tiebreak or start)
    named = df.select(*[F.col(n).alias(r) for n, r in zip(names, renamed)], tie.alias("__tie"))
    starts = aggregate_for_join(named, renamed, F.max("__tie").alias("__top"))
    in_order = Window.partitionBy(*renamed[:-1]).orderBy(F.col(renamed[-1]).asc_nulls_first())
    following = starts.withColumn("__next", F.lead(renamed[-1]).over(in_order))
    joined = df.join(following, [F.col(n).eqNullSafe(F.col(r)) for n, r in zip(names, renamed)])
    others = F.when(~tie.eqNullSafe(F.col("__top")), F.xxhash64(*df.columns))
    candidates = joined.withColumn("__others", others)
    number = F.row_number().over(Window.partitionBy(*names, "__others").orderBy("__others"))
    is_last = F.col("__others").isNull() & (F.col("__number") == 1)
    closed = F.date_sub(F.when(is_last, F.col("__next")).otherwise(F.col(start)), 1)
    return candidates.withColumn("__number", number).select(*[closed.alias(c) if c == end else F.col(c) for c in df.columns])


def preview_intervals(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Rebuilt intervals of the rows whose raw key is one of ``values``."""
    selected = df.where(F.col(key).isin(list(values)))
    closed = close_intervals(selected, [key], "prd_start_dt", "prd_end_dt", "prd_id")
    return closed.select("prd_id", key, "prd_nm", "prd_start_dt", "prd_end_dt")


def version_at(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Left-join each fact row to the versions whose [start, end] interval holds ``at``.

    An equi-join on the key plus a range condition: Spark plans it as a
    sort-merge (or broadcast, when the version side is small enough for the
    adaptive planner) join on the key, with the range as a post-join filter,
    so no pairs outside one key are formed.  A NULL ``end`` is open-ended.
    Fact rows without a valid version keep one row with NULL version columns.
    """
    cond = (
        (facts[fact_key] == versions[version_key])
        & (versions[start] <= facts[at])
        & (versions[end].isNull() | (facts[at] <= versions[end]))
    )
    return facts.join(versions, cond, "left")


def short_product_keys(products: DataFrame, key: str = "prd_key") -> DataFrame:
    """The distinct shortened product keys of raw product rows, NULL dropped."""
    return products.select(product_key(key).alias("short_key")).where(
        F.col("short_key").isNotNull()
    ).distinct()


def change_history(records: DataFrame, key: str, at: str) -> DataFrame:
    """The versions of each key's data, with the dates they were valid: ``valid_from`` and ``valid_to``.

    Of records sharing key and date the greatest counts.  Successive records
    that agree in all other columns (NULL equals NULL) form one version, and a
    value that returns later starts a new one.  A NULL date comes before every
    date; the last version of a key is open-ended.
    """
    state = F.struct(*[c for c in records.columns if c not in (key, at)])
    in_order = Window.partitionBy(key).orderBy(F.col(at).asc_nulls_first())
    changed = greatest_row(records, [key, at]).withColumn("__new", ~state.eqNullSafe(F.lag(state).over(in_order)))
    versions = changed.where("__new").drop("__new")
    return versions.withColumn("valid_to", F.date_sub(F.lead(at).over(in_order), 1)).withColumnRenamed(at, "valid_from")
