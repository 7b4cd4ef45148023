"""Upserts of extract batches into the silver customer and product tables.

Customers: the silver table keeps each customer id's newest records, so
merging new rows is the same keep-newest rule over the table plus the cleansed
new rows; records never come back once superseded, so merging batches one at
a time in batch-date order and merging them all at once agree.

Products: validity intervals depend on every version of a raw product key,
and the silver table no longer holds the raw key, so the merge keeps the raw
version history as a bronze table and rebuilds the silver intervals from it.

Each merge is computed from the current table plus the batch, materialised
to the shared checkpoint folder, and then replaces the table, so a stopped
merge is redone by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleanse import clean_customers, clean_products
from ..operators.history import latest_per_key
from ..session import checkpointed
from ..sources.extracts import batch_date_of, source_lines
from .warehouse import Warehouse, refresh, write_stamped

AUDIT = "dwh_create_date"


def merge_customers(current: DataFrame, new_bronze_rows: DataFrame) -> DataFrame:
    """Silver customers after merging raw customer rows into the silver rows ``current``."""
    fresh = clean_customers(new_bronze_rows)
    return latest_per_key(current.unionByName(fresh), ["cst_id"], "cst_create_date")


def _batches(lines: DataFrame, source: str) -> DataFrame:
    return source_lines(lines, source, keep=("file_path",)).withColumn(
        "__batch", batch_date_of("file_path")
    ).drop("file_path")


def merge_customer_batches(
    wh: Warehouse, bronze: DataFrame, lines: DataFrame, one_at_a_time: bool = False
) -> DataFrame:
    """Start the silver customers from ``bronze`` and merge every cust_info batch of ``lines``.

    With ``one_at_a_time`` the batches are merged separately in batch-date
    order (the distinct batch dates are a short list); otherwise all at once.
    Returns the silver customer rows.
    """
    table = wh.table("silver", "crm_cust_info")
    write_stamped(clean_customers(bronze), table)
    rows = _batches(lines, "cust_info")
    if one_at_a_time:
        dates = [r["__batch"] for r in rows.select("__batch").distinct().orderBy("__batch").collect()]
        groups = [rows.where(F.col("__batch") == d) for d in dates]
    else:
        groups = [rows]
    for group in groups:
        current = wh.read("silver", "crm_cust_info").drop(AUDIT)
        merged = checkpointed(merge_customers(current, group.drop("__batch")))
        write_stamped(merged, table)
    return wh.read("silver", "crm_cust_info").drop(AUDIT)


def merge_product_batches(
    wh: Warehouse, bronze: DataFrame, lines: DataFrame, one_at_a_time: bool = False
) -> DataFrame:
    """Start the product history from ``bronze``, add every prd_info batch and rebuild silver.

    The raw versions accumulate in the bronze history table
    ``crm_prd_history``; silver ``crm_prd_info`` is rebuilt from it after each
    merge.  Returns the silver product rows.
    """
    history = wh.create_table("bronze", "crm_prd_history", bronze.schema)
    refresh(bronze, history)
    rows = _batches(lines, "prd_info")
    if one_at_a_time:
        dates = [r["__batch"] for r in rows.select("__batch").distinct().orderBy("__batch").collect()]
        groups = [rows.where(F.col("__batch") == d) for d in dates]
    else:
        groups = [rows]
    silver = wh.table("silver", "crm_prd_info")
    for group in groups:
        group.drop("__batch").write.insertInto(history, overwrite=False)
        wh.spark.catalog.refreshTable(history)
        write_stamped(clean_products(wh.spark.table(history)), silver)
    return wh.read("silver", "crm_prd_info").drop(AUDIT)
