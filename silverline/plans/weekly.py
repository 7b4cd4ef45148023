"""The weekly refresh: bring silver and gold up to date one extract batch at a time.

A new row can supersede a customer or close a product's interval, so silver
customers and products and their gold dimensions depend on all raw rows of a
key.  These tables are split into hash buckets of the customer id or product
number.  Raw rows are kept in bronze by batch and bucket, and a batch rebuilds
only the buckets that its own rows fall into.  Sales only grow, so a batch
cleanses and writes its own lines and never reads those of earlier batches.

What every batch reads again, the customers and the sales per product and day,
is also clustered by its key.  So a row is shuffled when it is first written,
and later batches join and group it where it lies.

What a batch adds to bronze and to the sales goes to partitions of its own,
which a rerun replaces.  The batch's row in ``refresh_report`` is written last:
a batch that has one is complete and is skipped, and a batch that was stopped
part-way is redone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import product_key
from ..operators.cleanse import clean_customers, clean_sales
from ..operators.history import version_at
from ..schemas import AUDIT_COLUMN, BRONZE, CRM_TABLES, SILVER, SOURCE_BY_TABLE, with_audit
from ..session import stored
from ..sources.extracts import batch_date_of, source_lines, source_of
from .gold import dim_customers, dim_products
from .warehouse import CLEANSERS, Warehouse, refresh, with_audit_stamp

BATCH = "batch_date"
BUCKET = "key_bucket"
BUCKETS = 16
# The stock that the warehouse starts with counts as a batch before all others.
OPENING = dt.date(1900, 1, 1)
CUSTOMERS = "crm_cust_info"
SALES = "crm_sales_details"
SILVER_KEYS = {CUSTOMERS: "cst_id", "crm_prd_info": "prd_key"}
DIMENSIONS = {CUSTOMERS: ("dim_customers", dim_customers), "crm_prd_info": ("dim_products", dim_products)}

DAILY_SALES = "sls_prd_key string, sls_order_dt date, order_lines bigint, revenue bigint"
REPORT = "customer_rows bigint, product_rows bigint, sales_rows bigint, matched_sales bigint, revenue bigint"


def create_refresh_tables(wh: Warehouse, buckets: int = BUCKETS) -> None:
    """(Re)create the tables of the refresh, all empty.

    ``buckets`` is kept with the tables.  One task handles a bucket, so choose at
    least the number of cores; more buckets than a batch has keys save nothing.
    """
    by_batch, by_bucket = {BATCH: "date"}, {BUCKET: "int"}
    for name, (dimension, _) in DIMENSIONS.items():
        key = SILVER_KEYS[name], buckets
        # Raw product keys only contain the product number.
        stock = wh.create_table("bronze", name, BRONZE[name], by_batch | by_bucket, clustered=key if name == CUSTOMERS else None)
        wh.spark.sql(f"ALTER TABLE {stock} SET TBLPROPERTIES ('{BUCKET}' = '{buckets}')")
        wh.create_table("silver", name, with_audit(SILVER[name]), by_bucket, by_partition=True, clustered=key)
        wh.create_table("gold", dimension, SILVER[name], by_bucket, by_partition=True, clustered=key)
    wh.create_table("silver", SALES, with_audit(SILVER[SALES]), by_batch)
    wh.create_table("gold", "fact_sales", SILVER[SALES], by_batch)
    for name, columns, key in (("daily_sales", DAILY_SALES, ("sls_prd_key", buckets)), ("refresh_report", REPORT, None)):
        wh.create_table("gold", name, wh.spark.createDataFrame([], columns).schema, by_batch, clustered=key)


def _replace_batch(wh: Warehouse, layer: str, name: str, batch: dt.date, rows: DataFrame) -> DataFrame:
    """Make ``rows`` all that a table holds of a batch, and return them as stored."""
    table = wh.table(layer, name)
    own = f"{BATCH} = DATE'{batch.isoformat()}'" + (f", {BUCKET}" if BUCKET in rows.columns else "")
    wh.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({own}) SELECT * FROM {{rows}}", rows=rows)
    return wh.spark.table(table).where(F.col(BATCH) == F.lit(batch)).drop(BATCH)


def _with_bucket(rows: DataFrame, key: Column, buckets: int) -> DataFrame:
    """``rows`` with the bucket of their key last, gathered so that a bucket is written to one file.

    The bucket is the one in which Spark clusters the key, so rows read from a
    clustered table are not moved.
    """
    return rows.withColumn(BUCKET, F.pmod(F.hash(key), F.lit(buckets))).repartition(buckets, key)


def _buckets(wh: Warehouse) -> int:
    return int(wh.spark.sql(f"SHOW TBLPROPERTIES {wh.table('bronze', CUSTOMERS)} ('{BUCKET}')").first()["value"])


def _add_and_rebuild(wh: Warehouse, name: str, batch: dt.date, rows: DataFrame) -> None:
    """Add a batch's customers or products to the stock and rebuild the buckets they fall into, in silver and gold.

    Raw product keys can share a product number, which the dimension is keyed
    by, so products are split by that number.
    """
    stock = wh.table("bronze", name)
    buckets, key = _buckets(wh), F.col(SILVER_KEYS[name])
    raw_key = key if name == CUSTOMERS else product_key("prd_key")
    _replace_batch(wh, "bronze", name, batch, _with_bucket(rows, raw_key, buckets))
    added = wh.spark.sql(f"SHOW PARTITIONS {stock} PARTITION ({BATCH} = DATE'{batch.isoformat()}')").collect()
    touched = F.col(BUCKET).isin([int(row["partition"].rpartition("=")[2]) for row in added])
    raw = wh.spark.table(stock).where(touched).drop(BATCH, BUCKET)
    cleansed = clean_customers(raw, clustered=True) if name == CUSTOMERS else CLEANSERS[name](raw)
    refresh(_with_bucket(with_audit_stamp(cleansed, F.current_timestamp()), key, buckets), wh.table("silver", name))
    dimension, build = DIMENSIONS[name]
    silver = wh.read("silver", name).where(touched).drop(AUDIT_COLUMN, BUCKET)
    refresh(_with_bucket(build(silver), key, buckets), wh.table("gold", dimension))


def apply_batch(wh: Warehouse, batch: dt.date, rows: Mapping[str, DataFrame]) -> None:
    """Add a batch's raw rows, by bronze table name, to the warehouse; nothing happens if it was applied before.

    A batch that is redone after a stop must still hold the rows it held then.
    """
    if not wh.read("gold", "refresh_report").where(F.col(BATCH) == F.lit(batch)).isEmpty():
        return
    for name in DIMENSIONS:
        _add_and_rebuild(wh, name, batch, rows[name])
    stamped = with_audit_stamp(clean_sales(rows[SALES]), F.current_timestamp())
    sales = _replace_batch(wh, "silver", SALES, batch, stamped).drop(AUDIT_COLUMN)
    facts = _replace_batch(wh, "gold", "fact_sales", batch, sales)
    daily = facts.groupBy("sls_prd_key", "sls_order_dt").agg(F.count(F.lit(1)), F.coalesce(F.sum("sls_sales"), F.lit(0)))
    _replace_batch(wh, "gold", "daily_sales", batch, daily.repartition(_buckets(wh), "sls_prd_key"))
    counts = [wh.read("silver", name).count() for name in DIMENSIONS]
    _replace_batch(wh, "gold", "refresh_report", batch, _state(wh, *counts))


def _state(wh: Warehouse, customer_rows: int, product_rows: int) -> DataFrame:
    """One row that describes the warehouse, from the sales per product and day."""
    # Versions are few beside the sales: hashed, they spare sorting these.
    versions = wh.read("gold", "dim_products").select("prd_key", "prd_start_dt", "prd_end_dt").hint("shuffle_hash")
    dated = version_at(
        wh.read("gold", "daily_sales"), versions, "sls_prd_key", "prd_key", "sls_order_dt", "prd_start_dt", "prd_end_dt"
    )
    matched = F.when(F.col("prd_start_dt").isNotNull(), F.col("order_lines"))
    totals = [F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("order_lines"), matched, F.col("revenue"))]
    return dated.agg(*totals).select(F.lit(customer_rows), F.lit(product_rows), "*")


def refresh_by_batch(wh: Warehouse, opening: Mapping[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Apply the opening stock and then every CRM batch of the extract lines, in order of batch date.

    All files of a date form one batch, whenever they landed; a batch whose
    files hold only headers adds nothing but is reported.  Lines without a
    valid batch date belong to no batch.  Returns the report: the
    warehouse's state after each batch.
    """
    apply_batch(wh, OPENING, opening)
    sources = {name: SOURCE_BY_TABLE[name].name for name in CRM_TABLES}
    dates = lines.where(source_of("file_path").isin(list(sources.values()))).select(batch_date_of("file_path").alias(BATCH))
    landed = {
        name: stored(
            source_lines(lines.withColumn(BATCH, batch_date_of("file_path")), source, keep=(BATCH,)), "landed", partition=BATCH
        )
        for name, source in sources.items()
    }
    # One date a week: a short list.
    for row in dates.where(F.col(BATCH).isNotNull()).distinct().orderBy(BATCH).collect():
        own = F.col(BATCH) == F.lit(row[BATCH])
        apply_batch(wh, row[BATCH], {name: df.where(own).drop(BATCH) for name, df in landed.items()})
    return wh.read("gold", "refresh_report").where(F.col(BATCH) != F.lit(OPENING)).select(BATCH, *REPORT.split()[::2])
