"""The weekly refresh: its state after each batch, against the whole stock cleansed at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from silverline import jobs
from silverline.operators.cleanse import clean_customers
from silverline.plans import gold, weekly
from silverline.plans.warehouse import CLEANSERS
from silverline.schemas import CRM_TABLES, SOURCE_BY_TABLE
from silverline.sources.extracts import batch_date_of, source_lines


def _expected(spark, opening, lines, date):
    """The state after a batch, from all rows up to it."""
    until = lines.where(batch_date_of("file_path") <= F.lit(date))
    silver = {
        name: CLEANSERS[name](opening[name].unionByName(source_lines(until, SOURCE_BY_TABLE[name].name))) for name in CRM_TABLES
    }
    customers, products, sales = (silver[name] for name in CRM_TABLES)
    star = {"fact_sales": sales, "dim_customers": gold.dim_customers(customers), "dim_products": gold.dim_products(products)}
    matched = gold.sales_with_dimensions(star).where("prd_start_dt is not null").count()
    revenue = sales.agg(F.coalesce(F.sum("sls_sales"), F.lit(0))).first()[0]
    return (date, customers.count(), products.count(), sales.count(), matched, revenue)


def test_each_batch_leaves_the_state_of_the_whole_stock(spark, medium):
    opening = {name: jobs.read_table(spark, medium, name) for name in CRM_TABLES}
    lines = jobs.read_table(spark, medium, "extract_lines")
    got = sorted(tuple(r) for r in jobs.warehouse_weekly_refresh(spark, medium).collect())
    assert len(got) > 1
    for row in (got[0], got[-1]):
        assert row == _expected(spark, opening, lines, row[0])


def test_a_batch_counts_once_also_after_a_stop(spark, small, monkeypatch):
    wh = jobs.new_warehouse(spark, bronze=(), silver=())
    weekly.create_refresh_tables(wh)
    rows = {name: jobs.read_table(spark, small, name) for name in CRM_TABLES}
    date = dt.date(2025, 1, 6)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(weekly, "_state", stop)
        try:
            weekly.apply_batch(wh, date, rows)
        except InterruptedError:
            pass
    assert wh.read("gold", "refresh_report").isEmpty()
    for _ in range(2):
        weekly.apply_batch(wh, date, rows)
    report = wh.read("gold", "refresh_report").collect()
    sales = rows["crm_sales_details"].count()
    assert [r.sales_rows for r in report] == [sales]
    assert wh.read("silver", "crm_sales_details").count() == wh.read("gold", "fact_sales").count() == sales


def test_no_rows_at_all(spark, small):
    wh = jobs.new_warehouse(spark, bronze=(), silver=())
    weekly.create_refresh_tables(wh)
    opening = {name: jobs.read_table(spark, small, name).limit(0) for name in CRM_TABLES}
    lines = jobs.read_table(spark, small, "extract_lines")
    assert weekly.refresh_by_batch(wh, opening, lines.limit(0)).isEmpty()
    headers = lines.where("line_no = 1")
    assert {tuple(r)[1:] for r in weekly.refresh_by_batch(wh, opening, headers).collect()} == {(0, 0, 0, 0, 0)}


def _files(df):
    """The table's files by bucket."""
    rows = df.select(weekly.BUCKET, F.input_file_name().alias("file")).distinct().collect()
    return {(row[0], row["file"]) for row in rows}


def test_a_small_batch_leaves_the_files_of_other_buckets(spark, medium):
    wh = jobs.new_warehouse(spark, bronze=(), silver=())
    weekly.create_refresh_tables(wh, buckets=8)
    stock = {name: jobs.read_table(spark, medium, name) for name in CRM_TABLES}
    weekly.apply_batch(wh, weekly.OPENING, stock)
    tables = [("silver", "crm_cust_info"), ("silver", "crm_prd_info"), ("gold", "dim_customers"), ("gold", "dim_products")]
    before = {table: _files(wh.read(*table)) for table in tables}
    customer = stock["crm_cust_info"].where("cst_id > 0").orderBy("cst_id").limit(1).withColumn("cst_create_date", F.lit(dt.date(2030, 1, 1)))
    product = stock["crm_prd_info"].where("length(prd_key) > 6").orderBy("prd_id").limit(1).withColumn("prd_start_dt", F.lit(dt.date(2030, 1, 1)))
    batch = {"crm_cust_info": customer, "crm_prd_info": product, "crm_sales_details": stock["crm_sales_details"].limit(0)}
    weekly.apply_batch(wh, dt.date(2030, 1, 1), batch)
    for table in tables:
        changed = before[table] ^ _files(wh.read(*table))
        assert len({bucket for bucket, _ in before[table]}) == 8
        assert len({bucket for bucket, _ in changed}) == 1
    for name, added in (("crm_cust_info", customer), ("crm_prd_info", product)):
        whole = CLEANSERS[name](stock[name].unionByName(added))
        silver = wh.read("silver", name).select(*whole.columns)
        assert silver.exceptAll(whole).isEmpty() and whole.exceptAll(silver).isEmpty()


def test_later_batches_do_not_shuffle_what_is_stored(spark, small):
    wh = jobs.new_warehouse(spark, bronze=(), silver=())
    weekly.create_refresh_tables(wh)
    weekly.apply_batch(wh, weekly.OPENING, {name: jobs.read_table(spark, small, name) for name in CRM_TABLES})
    raw, silver = wh.read("bronze", "crm_cust_info"), wh.read("silver", "crm_cust_info")
    for df in (clean_customers(raw, clustered=True), gold.dim_customers(silver), weekly._state(wh, 0, 0)):
        assert "hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()
