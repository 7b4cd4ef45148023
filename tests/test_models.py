"""ERP cleansing, the CRM link and the gold star: properties over the middle input folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from silverline import jobs
from silverline.operators import erp
from silverline.operators.cleanse import clean_customers, clean_products, clean_sales
from silverline.plans import gold
from silverline.schemas import BRONZE


def _read(spark, folder, name):
    return jobs.read_table(spark, folder, name)


def test_erp_cleansing_keeps_rows_and_normalises_codes(spark, medium):
    raw_demo = _read(spark, medium, "erp_cust_az12")
    raw_loc = _read(spark, medium, "erp_loc_a101")
    demo = erp.clean_erp_customers(raw_demo)
    loc = erp.clean_erp_locations(raw_loc)
    cats = erp.clean_categories(_read(spark, medium, "erp_px_cat_g1v2"))
    assert demo.count() == raw_demo.count() and loc.count() == raw_loc.count()
    assert {r[0] for r in demo.select("gen").distinct().collect()} <= {"Female", "Male", "N/A"}
    assert demo.where(F.col("cid").isNotNull() & ~F.col("cid").rlike("^CU[0-9]+$")).count() == 0
    assert loc.where(F.col("cid").isNotNull() & ~F.col("cid").rlike("^CU[0-9]+$")).count() == 0
    assert demo.where(F.col("bdate") < F.lit("1901-01-01").cast("date")).count() == 0
    countries = {r[0] for r in loc.select("cntry").distinct().collect()}
    assert "N/A" in countries and not any(c != c.strip() or "\r" in c for c in countries)
    assert {r[0] for r in cats.select("maintenance").distinct().collect()} <= {"Yes", "No"}


def test_customer_numbers_fold_the_known_formats(spark):
    # Made-up ERP ids in the formats the source writes.
    ids = ["CU0000011000", "LGCU0000011000", "CU-0000011000", "cu0000011000", "CU0000011000 ", "CU0000011000\r", None]
    df = spark.createDataFrame([(i,) for i in ids], "cid string")
    got = [r[0] for r in df.select(erp.customer_number("cid")).collect()]
    assert got == ["CU0000011000"] * 6 + [None]


def test_link_keeps_one_row_per_customer(spark, medium):
    customers = clean_customers(_read(spark, medium, "crm_cust_info"))
    linked = jobs.customer_erp_link(spark, medium)
    assert linked.count() == customers.count()
    matched = linked.where(F.col("birthdate").isNotNull() | (F.col("country") != "N/A")).count()
    assert matched > 0.9 * customers.count()


def test_star_keeps_every_sale_once(spark, medium):
    silver = clean_sales(_read(spark, medium, "crm_sales_details"))
    joined = jobs.gold_sales(spark, medium)
    totals = [df.agg(F.count(F.lit(1)), F.sum("sls_sales")).first() for df in (silver, joined)]
    assert tuple(totals[0]) == tuple(totals[1])
    assert joined.where(F.col("prd_id").isNotNull()).count() > 0


def test_raw_keys_sharing_a_product_number_give_one_version_per_day(spark):
    # Made-up versions of one product number under two category prefixes.
    raw = [
        (1, "AA-AA-X1", "n", 5, "M", dt.date(2020, 1, 1), None),
        (2, "BB-BB-X1", "n", 6, "M", dt.date(2021, 1, 1), None),
        (3, "BB-BB-X1", "n", 7, "M", dt.date(2020, 1, 1), None),
    ]
    versions = gold.dim_products(clean_products(spark.createDataFrame(raw, BRONZE["crm_prd_info"])))
    got = {(r.prd_id, r.prd_start_dt, r.prd_end_dt) for r in versions.collect()}
    assert got == {(3, dt.date(2020, 1, 1), dt.date(2020, 12, 31)), (2, dt.date(2021, 1, 1), None)}


def test_gold_and_erp_jobs_report_their_tables(spark, small):
    models = {r.model: r.row_count for r in jobs.gold_models(spark, small).collect()}
    assert set(models) == {"dim_customers", "dim_products", "fact_sales"}
    assert models["fact_sales"] == _read(spark, small, "crm_sales_details").count()
    erp_counts = {r.table_name: r.row_count for r in jobs.silver_erp_cleanse(spark, small).collect()}
    for name in ("erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        assert erp_counts[name] == _read(spark, small, name).count()


def test_category_report_adds_up_to_the_silver_sales(spark, data_root):
    import os

    for folder in (os.path.join(data_root, "sf0.01"), os.path.join(data_root, "odd")):
        if not os.path.exists(os.path.join(folder, "crm_sales_details.parquet")):
            continue
        sales = clean_sales(_read(spark, folder, "crm_sales_details"))
        report = jobs.sales_by_category_month(spark, folder)
        got = report.agg(F.sum("order_lines"), F.sum("revenue"), F.sum("quantity")).first()
        want = sales.agg(F.count(F.lit(1)), F.sum("sls_sales"), F.sum("sls_quantity")).first()
        assert tuple(got) == tuple(want), folder
        keys = report.groupBy("order_month", "cat_key", "cat", "subcat").count().where("count > 1")
        assert keys.count() == 0
