"""Data-quality checks over the raw tables.

Each check returns the offending rows (repeated rows included) or a small
summary, never repairs anything, and never blocks a load.  Row-level checks are
single filters; key checks are one partially combined aggregation; referential
checks are joins against the distinct keys of the other side, so a key sold
many times never multiplies the checked rows.

The ``*_row_issues`` operators evaluate every check of one table in a single
pass and tag each row with the codes it fails, for routing bad rows instead of
listing them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import is_inconsistent_amount, repair_amount, repair_price
from ..functions.dates import is_malformed_int_date
from ..functions.text import ColumnOrName, _col, category_key, is_padded, product_key
from .joins import aggregate_for_join


def flagged(df: DataFrame, condition: Column) -> DataFrame:
    """Rows whose condition is true; an unknown (NULL) condition does not flag.

    The condition goes to ``where`` as it is, which already drops NULL, so
    Spark can push it into the scan.
    """
    return df.where(condition)


def count_flagged(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """How many rows each condition flags (``item``, ``row_count``), all counted in one pass over the rows."""
    counts = df.agg(*[F.count_if(condition).alias(name) for name, condition in conditions.items()])
    named = F.array(*[F.struct(F.lit(name).alias("item"), F.col(name).alias("row_count")) for name in conditions])
    return counts.select(F.explode(named).alias("c")).select("c.*")


def is_negative_or_null(column: str) -> Column:
    return (F.col(column) < 0) | F.col(column).isNull()


def is_invalid_range(start: str, end: str) -> Column:
    s, e = F.col(start), F.col(end)
    return (e < s) | s.isNull() | e.isNull()


def is_out_of_order(first: str, later: Sequence[str]) -> Column:
    return reduce(Column.__or__, [F.col(first) > F.col(c) for c in later])


def untrimmed(df: DataFrame, column: str) -> DataFrame:
    """Values with a leading or trailing space, as stored, one row per offending row."""
    return flagged(df, is_padded(column)).select(column)


def negative_or_null(df: DataFrame, column: str) -> DataFrame:
    """Values below 0 or NULL; 0 passes."""
    return flagged(df, is_negative_or_null(column)).select(column)


def invalid_range(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows ending before they start, or with a missing start or end; all columns."""
    return flagged(df, is_invalid_range(start, end))


def invalid_int_date(df: DataFrame, column: str) -> DataFrame:
    """``yyyyMMdd`` integers at most 0 or not eight characters long; 0 shown as NULL."""
    return flagged(df, is_malformed_int_date(column)).select(
        F.nullif(F.col(column), F.lit(0)).alias(column)
    )


def out_of_order(df: DataFrame, first: str, later: Sequence[str]) -> DataFrame:
    """Rows whose ``first`` value exceeds any of the ``later`` values, compared raw."""
    return flagged(df, is_out_of_order(first, later))


def key_violations(df: DataFrame, key: str, count_name: str = "unique_id") -> DataFrame:
    """Keys that repeat, are NULL or are 0, with the number of rows carrying each.

    NULL keys form one group.  The count is combined map-side before the
    shuffle, so a hot key costs one partial row per task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    k = F.col(key)
    return counts.where((F.col(count_name) > 1) | k.isNull() | (k == 0))


def domain(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column exactly as stored, blank and NULL included."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of a column exactly as stored, with its number of rows."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def amount_violations(
    df: DataFrame, sales: str = "sls_sales", qty: str = "sls_quantity", price: str = "sls_price"
) -> DataFrame:
    """Distinct inconsistent (sales, quantity, price) triples with their proposed repairs.

    Sorted by the triple ascending, NULLs first.  The repaired price is the
    four-place decimal before any rounding to a whole number.
    """
    triples = flagged(df, is_inconsistent_amount(sales, qty, price)).select(sales, qty, price).distinct()
    return triples.select(
        sales,
        qty,
        price,
        repair_amount(sales, qty, price).alias("new_sls_sales"),
        repair_price(sales, qty, price).alias("new_sls_price"),
    ).orderBy(F.col(sales).asc_nulls_first(), F.col(qty).asc_nulls_first(), F.col(price).asc_nulls_first())


def _parent_summary(parent: DataFrame, pk: str) -> DataFrame:
    """One row: how many parent rows there are and how many carry a NULL key."""
    return parent.agg(
        F.count(F.lit(1)).alias("__parent_rows"),
        F.count_if(F.col(pk).isNull()).alias("__parent_nulls"),
        F.lit(1).alias("__one"),
    )


def with_missing_parent_flag(
    child: DataFrame, fk: ColumnOrName, parent: DataFrame, pk: str, flag: str
) -> DataFrame:
    """Add ``flag``: whether the child key is NOT IN the parent keys, null-aware.

    SQL ``NOT IN`` semantics: no parent rows flags every child row, NULL keys
    included; a NULL among the parent keys flags nothing; otherwise a NULL
    child key is not flagged and a non-NULL key is flagged when no parent
    carries it.  Parent keys are de-duplicated before the join, and the
    parent summary is a single row joined by broadcast.
    """
    key = _col(fk)
    keys = parent.select(F.col(pk).alias("__pk"), F.lit(True).alias("__found")).where(
        F.col("__pk").isNotNull()
    ).distinct()
    summary = _parent_summary(parent, pk)
    joined = (
        child.withColumn("__fk", key)
        .withColumn("__one", F.lit(1))
        .join(keys, F.col("__fk") == F.col("__pk"), "left")
        .join(F.broadcast(summary), "__one", "inner")
    )
    missing = (F.col("__parent_rows") == 0) | (
        (F.col("__parent_nulls") == 0) & F.col("__fk").isNotNull() & F.col("__found").isNull()
    )
    return joined.withColumn(flag, missing).select(*child.columns, flag)


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose key is NOT IN the parent keys (null-aware), one per child row."""
    flag = "__orphan"
    return (
        with_missing_parent_flag(child, fk, parent, pk, flag)
        .where(F.col(flag))
        .select(*child.columns)
    )


def matching(df: DataFrame, key: ColumnOrName, other: DataFrame, other_key: ColumnOrName) -> DataFrame:
    """Rows whose key equals at least one key of ``other``; NULL matches nothing.

    A semi join: each row appears at most once whatever the other side holds.
    """
    keys = aggregate_for_join(other.select(_col(other_key).alias("__k")).where(F.col("__k").isNotNull()), "__k")
    return df.join(keys, _col(key) == F.col("__k"), "left_semi")


def not_matching(df: DataFrame, key: ColumnOrName, other: DataFrame, other_key: ColumnOrName) -> DataFrame:
    """Rows whose key is NULL or equals no key of ``other`` (the complement of :func:`matching`)."""
    keys = aggregate_for_join(other.select(_col(other_key).alias("__k")).where(F.col("__k").isNotNull()), "__k")
    return df.join(keys, _col(key) == F.col("__k"), "left_anti")


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Groups of two or more rows identical in every column (NULLs equal), with their size.

    Most rows occur once, and a task that grouped them would hold nearly all it
    reads.  So it holds only a hash of each, and whole rows are grouped where a
    hash repeats.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__rows")).where("__rows > 1")
    candidates = hashed.join(repeated, "__hash", "left_semi")
    counts = candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) > 1)


def _with_key_count(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add the number of rows sharing the row's key (NULL keys together)."""
    counts = df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, df[key].eqNullSafe(counts["__key"]), "left").drop("__key")


def _issues(codes: Sequence[tuple[str, Column]]) -> Column:
    """An array of the codes whose condition holds, in the given order; never NULL."""
    tagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in codes]
    return F.filter(F.array(*tagged), lambda c: c.isNotNull())


def sales_issues(sales: DataFrame, products: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Every order line with the list of sales checks it fails."""
    base = sales.columns
    short = products.select(product_key("prd_key").alias("__short"))
    known = short.where(F.col("__short").isNotNull()).select(
        F.col("__short"), F.lit(True).alias("__known")
    ).distinct()
    tagged = with_missing_parent_flag(sales, "sls_cust_id", silver_customers, "cst_id", "__orphan")
    tagged = tagged.join(known, F.col("sls_prd_key") == F.col("__short"), "left")
    issues = _issues(
        [
            ("padded_order_number", is_padded("sls_ord_num")),
            ("bad_order_date", is_malformed_int_date("sls_order_dt")),
            (
                "dates_out_of_order",
                (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt")),
            ),
            ("inconsistent_amount", is_inconsistent_amount("sls_sales", "sls_quantity", "sls_price")),
            ("orphan_customer", F.col("__orphan")),
            ("unknown_product", F.col("__known").isNull()),
        ]
    )
    return tagged.select(*base, issues.alias("issues"))


def product_issues(products: DataFrame, categories: DataFrame, sales: DataFrame) -> DataFrame:
    """Every product version with the list of product checks it fails."""
    base = products.columns
    counted = _with_key_count(products, "prd_id", "__id_rows")
    cats = categories.select(F.col("id").alias("__cat"), F.lit(True).alias("__has_cat")).where(
        F.col("__cat").isNotNull()
    ).distinct()
    sold = sales.select(F.col("sls_prd_key").alias("__sold"), F.lit(True).alias("__was_sold")).where(
        F.col("__sold").isNotNull()
    ).distinct()
    tagged = counted.join(cats, category_key("prd_key") == F.col("__cat"), "left").join(
        sold, product_key("prd_key") == F.col("__sold"), "left"
    )
    s, e, pid = F.col("prd_start_dt"), F.col("prd_end_dt"), F.col("prd_id")
    issues = _issues(
        [
            ("bad_key", pid.isNull() | (pid == 0) | (F.col("__id_rows") > 1)),
            ("padded_name", is_padded("prd_nm")),
            ("bad_cost", (F.col("prd_cost") < 0) | F.col("prd_cost").isNull()),
            ("bad_dates", (e < s) | s.isNull() | e.isNull()),
            ("no_category", F.col("__has_cat").isNull()),
            ("never_sold", F.col("__was_sold").isNull()),
        ]
    )
    return tagged.select(*base, issues.alias("issues"))


def customer_issues(customers: DataFrame) -> DataFrame:
    """Every customer record with the customer checks it fails.

    ``not_latest`` marks a record that a later-dated record of the same
    (non-NULL) id supersedes, a NULL date counting as the earliest.
    """
    base = customers.columns
    stats = customers.groupBy(F.col("cst_id").alias("__key")).agg(
        F.count(F.lit(1)).alias("__id_rows"), F.max("cst_create_date").alias("__newest")
    )
    tagged = customers.join(stats, customers["cst_id"].eqNullSafe(stats["__key"]), "left")
    cid, d, newest = F.col("cst_id"), F.col("cst_create_date"), F.col("__newest")
    superseded = cid.isNotNull() & newest.isNotNull() & (d.isNull() | (d < newest))
    issues = _issues(
        [
            ("bad_key", cid.isNull() | (cid == 0) | (F.col("__id_rows") > 1)),
            ("padded_first_name", is_padded("cst_firstname")),
            ("not_latest", superseded),
        ]
    )
    return tagged.select(*base, issues.alias("issues"))


__all__ = [
    "amount_violations",
    "customer_issues",
    "domain",
    "flagged",
    "invalid_int_date",
    "invalid_range",
    "key_violations",
    "matching",
    "negative_or_null",
    "not_matching",
    "orphans",
    "out_of_order",
    "product_issues",
    "repeated_rows",
    "sales_issues",
    "untrimmed",
    "value_counts",
    "with_missing_parent_flag",
]
