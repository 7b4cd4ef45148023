"""Each job compared with its SQL statement, run by DuckDB over the same tables.

Rows are compared as multisets; decimals by value, floats to six places.
Both the middle input folder and the small folder of odd rows (NULLs,
repeated rows and repeated keys) are checked.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from silverline import jobs
from silverline import sql_definitions as sql

TABLES = (
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2", "extract_lines",
)

PAIRS = [
    (jobs.silver_erp_rows, sql.CLEANSED_ERP_ROWS),
    (jobs.customers_with_erp_data, sql.CUSTOMERS_WITH_ERP_DATA),
    (jobs.customer_history, sql.CUSTOMER_HISTORY),
    (jobs.gold_sales, sql.GOLD_SALES),
    (jobs.product_version_margin, sql.MARGIN_BY_VERSION),
    (jobs.product_pairs, sql.PRODUCTS_BOUGHT_TOGETHER),
    (jobs.sales_cohort_retention, sql.COHORT_RETENTION),
    (jobs.sales_daily_revenue, sql.DAILY_REVENUE),
    (jobs.customer_report, sql.CUSTOMER_REPORT),
    (jobs.customer_duplicates, sql.SIMILAR_CUSTOMERS),
    (jobs.sales_delivery_report, sql.DELIVERY_REPORT),
    (jobs.sales_active_customers, sql.ACTIVE_CUSTOMERS),
    (jobs.sales_unusual_days, sql.UNUSUAL_REVENUE_DAYS),
    (jobs.silver_column_links, sql.COLUMN_LINKS),
    (jobs.bronze_refresh_changes, sql.REFRESH_CHANGES),
    (jobs.filter_valid_customer_id, sql.VALID_CUSTOMER_IDS),
    (jobs.check_customer_name_spaces, sql.PADDED_FIRST_NAMES),
    (jobs.check_product_name_spaces, sql.PADDED_PRODUCT_NAMES),
    (jobs.check_order_number_spaces, sql.PADDED_ORDER_NUMBERS),
    (jobs.check_product_cost, sql.NEGATIVE_OR_MISSING_COSTS),
    (jobs.check_product_dates, sql.BAD_PRODUCT_DATES),
    (jobs.check_order_date_format, sql.MALFORMED_ORDER_DATES),
    (jobs.check_sales_date_order, sql.DATES_OUT_OF_ORDER),
    (jobs.check_sales_orphan_customers, sql.ORPHAN_CUSTOMER_SALES),
    (jobs.match_product_categories, sql.PRODUCTS_WITH_CATEGORY),
    (jobs.match_sold_products, sql.SOLD_PRODUCTS),
    (jobs.check_customer_key, sql.CUSTOMER_KEY_VIOLATIONS),
    (jobs.check_product_key, sql.PRODUCT_KEY_VIOLATIONS),
    (jobs.profile_gender, sql.GENDER_CODES),
    (jobs.profile_product_line, sql.PRODUCT_LINE_CODES),
    (jobs.check_sales_consistency, sql.INCONSISTENT_AMOUNTS),
    (jobs.check_product_orphan_categories, sql.PRODUCTS_WITHOUT_CATEGORY),
    (jobs.check_sales_orphan_products, sql.SALES_OF_UNKNOWN_PRODUCTS),
    (jobs.check_repeated_sales_lines, sql.REPEATED_SALES_LINES),
    (jobs.profile_erp_codes, sql.ERP_CODE_COUNTS),
    (jobs.repair_sales_amount, sql.REPAIRED_AMOUNTS),
    (jobs.repair_unit_price, sql.REPAIRED_PRICES),
    (jobs.sales_product_version_lookup, sql.SALES_WITH_PRODUCT_VERSION),
    (jobs.csv_coerce_types, sql.COERCED_PRODUCT_LINES),
    (jobs.bronze_crm_cust_info, sql.NEWEST_BATCH_ROWS["crm_cust_info"]),
    (jobs.bronze_crm_prd_info, sql.NEWEST_BATCH_ROWS["crm_prd_info"]),
    (jobs.bronze_crm_sales_details, sql.NEWEST_BATCH_ROWS["crm_sales_details"]),
    (jobs.bronze_erp_cust_az12, sql.NEWEST_BATCH_ROWS["erp_cust_az12"]),
    (jobs.bronze_erp_loc_a101, sql.NEWEST_BATCH_ROWS["erp_loc_a101"]),
    (jobs.bronze_erp_px_cat_g1v2, sql.NEWEST_BATCH_ROWS["erp_px_cat_g1v2"]),
    (jobs.silver_crm_cust_info, sql.SILVER_CUSTOMERS),
    (jobs.silver_crm_prd_info, sql.SILVER_PRODUCTS),
    (jobs.silver_crm_sales_details, sql.SILVER_SALES),
    (jobs.dedup_latest_customer, sql.NEWEST_CUSTOMER_RECORDS),
    (jobs.product_validity_end, sql.REBUILT_VALIDITY_END),
    (jobs.product_validity_preview, sql.VALIDITY_PREVIEW),
    (jobs.trim_names, sql.TRIMMED_NAMES),
    (jobs.decode_marital_status, sql.DECODED_MARITAL_STATUS),
    (jobs.decode_gender, sql.DECODED_GENDER),
    (jobs.decode_product_line, sql.DECODED_PRODUCT_LINE),
    (jobs.derive_category_key, sql.CATEGORY_KEYS),
    (jobs.derive_product_key, sql.SHORT_PRODUCT_KEYS),
    (jobs.parse_int_dates, sql.PARSED_SALES_DATES),
    (jobs.sales_by_category_month, sql.SALES_BY_CATEGORY_MONTH),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.exists(os.path.join(odd, "crm_cust_info.parquet")):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: _duck(f) for f in _folders(data_root)}


@pytest.mark.parametrize("job,statement", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, connections, job, statement):
    for folder, con in connections.items():
        got = _rows(job(spark, folder).collect())
        want = _rows(con.execute(statement).fetchall())
        assert got == want, (folder, list((got - want).items())[:3], list((want - got).items())[:3])


def test_held_lines_match_sql(spark, connections):
    from pyspark.sql import functions as F

    from silverline.session import scratch_path
    from silverline.sources.extracts import source_lines
    from silverline.streaming.held_lines import HeldLines, start_held_lines

    for folder, con in connections.items():
        table = HeldLines(spark, scratch_path(spark, "held"), buckets=3)
        start_held_lines(table, jobs.read_table(spark, folder, "crm_cust_info"), jobs.read_table(spark, folder, "crm_sales_details"))
        lines = jobs.read_table(spark, folder, "extract_lines")
        cut = "landed_at < timestamp'2025-01-20 00:00:00'"
        for version, part in [(1, lines.where(cut)), (2, lines.where(f"not ({cut})")), (2, lines.where(f"not ({cut})"))]:
            customers = source_lines(part, "cust_info", keep=("landed_at",))
            sales = source_lines(part, "sales_details", keep=("landed_at",)).withColumnRenamed("landed_at", "arrived_at")
            table.advance(customers, sales, version)
        got, want = _rows(table.read().collect()), _rows(con.execute(sql.HELD_SALES_LINES).fetchall())
        assert got == want and any(r[-1] for r in got) and not all(r[-1] for r in got)


def test_every_check_flags_some_rows_and_passes_others(spark, medium):
    for job, table in [
        (jobs.check_customer_name_spaces, "crm_cust_info"),
        (jobs.check_order_number_spaces, "crm_sales_details"),
        (jobs.check_product_dates, "crm_prd_info"),
        (jobs.check_order_date_format, "crm_sales_details"),
        (jobs.check_sales_date_order, "crm_sales_details"),
        (jobs.check_sales_orphan_customers, "crm_sales_details"),
        (jobs.check_sales_orphan_products, "crm_sales_details"),
    ]:
        flagged = job(spark, medium).count()
        total = jobs.read_table(spark, medium, table).count()
        assert 0 < flagged < total, job.__name__


def test_sales_consistency_is_sorted(spark, medium):
    rows = jobs.check_sales_consistency(spark, medium).collect()

    def key(r):
        return tuple((v is not None, v) for v in (r.sls_sales, r.sls_quantity, r.sls_price))

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def _code_counts(df):
    from pyspark.sql import functions as F

    rows = df.select(F.explode("issues").alias("code")).groupBy("code").count().collect()
    return {r["code"]: r["count"] for r in rows}


def test_issue_tags_count_like_their_checks(spark, data_root):
    from pyspark.sql import functions as F

    from silverline.functions.amounts import is_inconsistent_amount

    for folder in _folders(data_root):
        sales = jobs.read_table(spark, folder, "crm_sales_details")
        tagged = jobs.sales_row_issues(spark, folder)
        assert tagged.count() == sales.count()
        assert tagged.where(F.col("issues").isNull()).count() == 0
        got = _code_counts(tagged)
        want = {
            "padded_order_number": jobs.check_order_number_spaces(spark, folder).count(),
            "bad_order_date": jobs.check_order_date_format(spark, folder).count(),
            "dates_out_of_order": jobs.check_sales_date_order(spark, folder).count(),
            "inconsistent_amount": sales.where(is_inconsistent_amount("sls_sales", "sls_quantity", "sls_price")).count(),
            "orphan_customer": jobs.check_sales_orphan_customers(spark, folder).count(),
            "unknown_product": jobs.check_sales_orphan_products(spark, folder).count(),
        }
        assert {k: got.get(k, 0) for k in want} == want, folder

        products = jobs.read_table(spark, folder, "crm_prd_info")
        tagged = jobs.product_row_issues(spark, folder)
        got = _code_counts(tagged)
        key_rows = jobs.check_product_key(spark, folder).agg(F.sum("unique_id")).first()[0] or 0
        want = {
            "bad_key": key_rows,
            "padded_name": jobs.check_product_name_spaces(spark, folder).count(),
            "bad_cost": jobs.check_product_cost(spark, folder).count(),
            "bad_dates": jobs.check_product_dates(spark, folder).count(),
            "no_category": jobs.check_product_orphan_categories(spark, folder).count(),
            "never_sold": products.count() - jobs.match_sold_products(spark, folder).count(),
        }
        assert tagged.count() == products.count()
        assert {k: got.get(k, 0) for k in want} == want, folder

        customers = jobs.read_table(spark, folder, "crm_cust_info")
        tagged = jobs.customer_row_issues(spark, folder)
        got = _code_counts(tagged)
        key_rows = jobs.check_customer_key(spark, folder).agg(F.sum("unique_id")).first()[0] or 0
        with_id = customers.where(F.col("cst_id").isNotNull()).count()
        kept_with_id = jobs.dedup_latest_customer(spark, folder).where(F.col("cst_id").isNotNull()).count()
        want = {
            "bad_key": key_rows,
            "padded_first_name": jobs.check_customer_name_spaces(spark, folder).count(),
            "not_latest": with_id - kept_with_id,
        }
        assert tagged.count() == customers.count()
        assert {k: got.get(k, 0) for k in want} == want, folder
