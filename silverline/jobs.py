"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one parquet file per table, ``<name>.parquet``: the six
bronze CRM/ERP tables and ``extract_lines``, the raw lines of the landing
folder's CSV extracts.  Every job returns a DataFrame; jobs that write tables
create them in a fresh warehouse under the session's shared checkpoint folder
and return what the written tables hold.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.text import GENDER, MARITAL_STATUS, PRODUCT_LINE
from .operators import checks, cleanse, erp, history, inclusion, profile, similar
from .operators.graph import components
from .plans import changes, gold, merge, reports, warehouse, weekly
from .schemas import BRONZE, CRM_TABLES, SOURCE_BY_TABLE
from .session import scratch_path
from .sources import extracts

BRONZE_TABLES = tuple(BRONZE)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six bronze tables by name."""
    return {n: read_table(spark, folder, n) for n in BRONZE_TABLES}


def new_warehouse(
    spark: SparkSession, bronze: Iterable[str] = BRONZE_TABLES, silver: Iterable[str] = BRONZE_TABLES
) -> warehouse.Warehouse:
    """A warehouse with its own namespaces under the shared checkpoint folder and the named tables, all empty."""
    tag = uuid.uuid4().hex[:10]
    wh = warehouse.Warehouse(spark, scratch_path(spark, "warehouse"), prefix=f"sl{tag}_")
    wh.reset_layers()
    wh.create_bronze_tables(bronze)
    wh.create_silver_tables(silver)
    return wh


def _customers(spark, folder):
    return read_table(spark, folder, "crm_cust_info")


def _products(spark, folder):
    return read_table(spark, folder, "crm_prd_info")


def _sales(spark, folder):
    return read_table(spark, folder, "crm_sales_details")


def _lines(spark, folder):
    return read_table(spark, folder, "extract_lines")


# Checks over bronze.

def filter_valid_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records whose id is neither NULL nor 0."""
    return cleanse.drop_missing_key(_customers(spark, folder), "cst_id")


def check_customer_name_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """First names with leading or trailing spaces."""
    return checks.untrimmed(_customers(spark, folder), "cst_firstname")


def check_product_name_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Product names with leading or trailing spaces."""
    return checks.untrimmed(_products(spark, folder), "prd_nm")


def check_order_number_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Order numbers with leading or trailing spaces."""
    return checks.untrimmed(_sales(spark, folder), "sls_ord_num")


def check_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Product costs below 0 or missing."""
    return checks.negative_or_null(_products(spark, folder), "prd_cost")


def check_product_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions ending before they start or missing a date."""
    return checks.invalid_range(_products(spark, folder), "prd_start_dt", "prd_end_dt")


def check_order_date_format(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed integer order dates, 0 shown as NULL."""
    return checks.invalid_int_date(_sales(spark, folder), "sls_order_dt")


def check_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines ordered after shipping or after the due date."""
    return checks.out_of_order(_sales(spark, folder), "sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def check_sales_orphan_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose customer is not among the cleansed customers (NOT IN semantics)."""
    silver = cleanse.clean_customers(_customers(spark, folder))
    return checks.orphans(_sales(spark, folder), "sls_cust_id", silver, "cst_id").select("sls_cust_id")


def match_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed product versions whose category key has a category row."""
    products = cleanse.clean_products(_products(spark, folder))
    cats = read_table(spark, folder, "erp_px_cat_g1v2")
    return checks.matching(products, "cat_key", cats, "id")


def check_product_orphan_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed product versions whose category key has no category row."""
    products = cleanse.clean_products(_products(spark, folder))
    cats = read_table(spark, folder, "erp_px_cat_g1v2")
    return checks.not_matching(products, "cat_key", cats, "id")


def match_sold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed product versions whose shortened key occurs in the sales."""
    products = cleanse.clean_products(_products(spark, folder))
    return checks.matching(products, "prd_key", _sales(spark, folder), "sls_prd_key")


def check_sales_orphan_products(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose product key is no shortened product key."""
    keys = history.short_product_keys(_products(spark, folder))
    return checks.not_matching(_sales(spark, folder), "sls_prd_key", keys, "short_key")


def check_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids that repeat, are NULL or are 0, with their row counts."""
    return checks.key_violations(_customers(spark, folder), "cst_id")


def check_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Product version ids that repeat, are NULL or are 0, with their row counts."""
    return checks.key_violations(_products(spark, folder), "prd_id")


def profile_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw gender codes."""
    return checks.domain(_customers(spark, folder), "cst_gndr")


def profile_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw product-line codes."""
    return checks.domain(_products(spark, folder), "prd_line")


def check_sales_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct inconsistent amount triples with proposed repairs."""
    return checks.amount_violations(_sales(spark, folder))


def check_repeated_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines repeated exactly, with their number of copies."""
    return checks.repeated_rows(_sales(spark, folder))


def profile_erp_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each raw ERP gender and country value."""
    parts = [
        ("erp_cust_az12", "gen"),
        ("erp_loc_a101", "cntry"),
    ]
    out = None
    for table, column in parts:
        counts = checks.value_counts(read_table(spark, folder, table), column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count"
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def sales_row_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line tagged with the sales checks it fails."""
    silver_customers = cleanse.clean_customers(_customers(spark, folder))
    return checks.sales_issues(_sales(spark, folder), _products(spark, folder), silver_customers)


def product_row_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Every product version tagged with the product checks it fails."""
    return checks.product_issues(
        _products(spark, folder), read_table(spark, folder, "erp_px_cat_g1v2"), _sales(spark, folder)
    )


def customer_row_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer record tagged with the customer checks it fails."""
    return checks.customer_issues(_customers(spark, folder))


def bronze_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of every column of the six bronze tables."""
    return profile.column_profile(read_bronze(spark, folder))


def column_distinct_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts of every column of the six bronze tables."""
    return profile.approx_distinct(read_bronze(spark, folder))


def customer_key_components(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids grouped into components of ids sharing a customer number."""
    cust = _customers(spark, folder)
    edges = cust.where(
        (F.col("cst_id") != 0) & (F.col("cst_key") != "")
    ).select("cst_id", "cst_key")
    return components(edges, "cst_id", "cst_key")


# Row transforms.

def trim_names(spark: SparkSession, folder: str) -> DataFrame:
    """Customer first and last names without outer spaces."""
    return cleanse.trim_columns(_customers(spark, folder), ["cst_firstname", "cst_lastname"])


def decode_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Marital-status codes decoded."""
    return cleanse.decode_column(_customers(spark, folder), "cst_marital_status", MARITAL_STATUS)


def decode_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Gender codes decoded."""
    return cleanse.decode_column(_customers(spark, folder), "cst_gndr", GENDER)


def decode_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Product-line codes decoded."""
    return cleanse.decode_column(_products(spark, folder), "prd_line", PRODUCT_LINE)


def derive_category_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's category key."""
    return cleanse.with_category_key(_products(spark, folder))


def derive_product_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's shortened key."""
    return cleanse.with_product_key(_products(spark, folder))


def parse_int_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line integer dates turned into dates."""
    return cleanse.parse_sales_dates(_sales(spark, folder))


def repair_sales_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with repaired amounts."""
    return cleanse.repair_sales_amount(_sales(spark, folder))


def repair_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with repaired unit prices."""
    return cleanse.repair_unit_price(_sales(spark, folder))


def dedup_latest_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer id's newest records, ties included."""
    return history.latest_per_key(_customers(spark, folder), ["cst_id"], "cst_create_date")


def product_validity_end(spark: SparkSession, folder: str) -> DataFrame:
    """Product versions with end dates rebuilt from the next version's start."""
    return history.close_intervals(_products(spark, folder), ["prd_key"], "prd_start_dt", "prd_end_dt", "prd_id")


def product_validity_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt intervals of the review list of raw product keys."""
    return history.preview_intervals(_products(spark, folder), "prd_key", warehouse.PREVIEW_KEYS)


def sales_product_version_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleansed order line with the product version valid on its order date."""
    sales = cleanse.clean_sales(_sales(spark, folder))
    versions = cleanse.clean_products(_products(spark, folder)).select(
        "prd_id", "cat_key", F.col("prd_key").alias("__pk"), "prd_nm", "prd_cost", "prd_start_dt", "prd_end_dt"
    )
    joined = history.version_at(sales, versions, "sls_prd_key", "__pk", "sls_order_dt", "prd_start_dt", "prd_end_dt")
    return joined.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales",
        "prd_id", "cat_key", "prd_nm", "prd_cost",
    )


# Silver cleansing.

def silver_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse customers into the silver table and return what it holds."""
    wh = new_warehouse(spark, bronze=(), silver=["crm_cust_info"])
    table = wh.table("silver", "crm_cust_info")
    warehouse.write_stamped(cleanse.clean_customers(_customers(spark, folder)), table)
    return wh.read("silver", "crm_cust_info").drop(warehouse.AUDIT_COLUMN)


def silver_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse product versions into the silver table and return what it holds."""
    wh = new_warehouse(spark, bronze=(), silver=["crm_prd_info"])
    warehouse.write_stamped(cleanse.clean_products(_products(spark, folder)), wh.table("silver", "crm_prd_info"))
    return wh.read("silver", "crm_prd_info").drop(warehouse.AUDIT_COLUMN)


def silver_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse order lines into the silver table and return what it holds."""
    wh = new_warehouse(spark, bronze=(), silver=["crm_sales_details"])
    warehouse.write_stamped(cleanse.clean_sales(_sales(spark, folder)), wh.table("silver", "crm_sales_details"))
    return wh.read("silver", "crm_sales_details").drop(warehouse.AUDIT_COLUMN)


def silver_load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three silver CRM tables and evaluate the diagnostics; rows per item."""
    wh = new_warehouse(spark, bronze=(), silver=CRM_TABLES)
    return warehouse.load_silver(wh, read_bronze(spark, folder))


def silver_load_append(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver load twice in append mode; rows and distinct stamps per table."""
    wh = new_warehouse(spark, bronze=(), silver=CRM_TABLES)
    bronze = read_bronze(spark, folder)
    for _ in range(2):
        warehouse.load_silver(wh, bronze, mode="append").collect()
    out = None
    for name in ("crm_cust_info", "crm_prd_info", "crm_sales_details"):
        row = wh.read("silver", name).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(warehouse.AUDIT_COLUMN).alias("stamp_count"),
        ).select(F.lit(name).alias("table_name"), "row_count", "stamp_count")
        out = row if out is None else out.unionByName(row)
    return out


def audit_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Write stamped silver customers; report the rows, stamps and whether the stamp lies in the write."""
    wh = new_warehouse(spark, bronze=(), silver=["crm_cust_info"])
    table = wh.table("silver", "crm_cust_info")
    before = spark.sql("SELECT current_timestamp() AS t").first()["t"]
    warehouse.write_stamped(cleanse.clean_customers(_customers(spark, folder)), table)
    after = spark.sql("SELECT current_timestamp() AS t").first()["t"]
    stamp = F.col(warehouse.AUDIT_COLUMN)
    return wh.read("silver", "crm_cust_info").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(stamp).alias("stamped"),
        F.count_distinct(stamp).alias("distinct_stamps"),
        F.coalesce(
            F.min((stamp >= F.lit(before)) & (stamp <= F.lit(after))), F.lit(True)
        ).alias("stamp_ok"),
    )


def table_append_select(spark: SparkSession, folder: str) -> DataFrame:
    """Append renamed customer rows twice to the bronze customer table, by position."""
    wh = new_warehouse(spark, bronze=["crm_cust_info"], silver=())
    table = wh.table("bronze", "crm_cust_info")
    cust = _customers(spark, folder)
    renamed = cust.select(*[F.col(c).alias(f"value_{i}") for i, c in enumerate(cust.columns, 1)])
    for _ in range(2):
        warehouse.append(renamed, table, cust.columns)
    return wh.read("bronze", "crm_cust_info")


def _cleansed_erp(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Write the three cleansed ERP tables and return what they hold, by name."""
    cleaners = {
        "erp_cust_az12": erp.clean_erp_customers,
        "erp_loc_a101": erp.clean_erp_locations,
        "erp_px_cat_g1v2": erp.clean_categories,
    }
    wh = new_warehouse(spark, bronze=(), silver=cleaners)
    for name, clean in cleaners.items():
        warehouse.write_stamped(clean(read_table(spark, folder, name)), wh.table("silver", name))
    return {name: wh.read("silver", name).drop(warehouse.AUDIT_COLUMN) for name in cleaners}


def silver_erp_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse the three ERP tables into their silver tables; rows per table."""
    tables = _cleansed_erp(spark, folder)
    return warehouse.count_rows(spark, [((name,), df) for name, df in tables.items()], ["table_name"])


def silver_erp_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse the three ERP tables into their silver tables; all rows, named by their table."""
    named = [df.select(F.lit(name).alias("table_name"), "*") for name, df in _cleansed_erp(spark, folder).items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def _customers_and_erp(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        cleanse.clean_customers(_customers(spark, folder)),
        erp.clean_erp_customers(read_table(spark, folder, "erp_cust_az12")),
        erp.clean_erp_locations(read_table(spark, folder, "erp_loc_a101")),
    )


def customer_erp_link(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed customers combined with the ERP's birth date, gender and country."""
    return erp.link_customers(*_customers_and_erp(spark, folder))


def customers_with_erp_data(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed customers beside the birth date, gender and country of the ERP."""
    return erp.with_erp_data(*_customers_and_erp(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of every customer's data, from bronze and all extract batches, and return it."""
    wh = new_warehouse(spark, bronze=(), silver=())
    records = _customers(spark, folder).unionByName(extracts.source_lines(_lines(spark, folder), "cust_info"))
    tidy = cleanse.tidy_customers(cleanse.drop_missing_key(records, "cst_id"))
    versions = history.change_history(tidy, "cst_id", "cst_create_date")
    versions.write.saveAsTable(wh.table("gold", "customer_history"))
    return wh.read("gold", "customer_history")


# Gold models and reports.

def _silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.clean_products(_products(spark, folder))


def _silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.clean_sales(_sales(spark, folder))


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return gold.write_star(
        new_warehouse(spark, bronze=(), silver=()),
        cleanse.clean_customers(_customers(spark, folder)),
        _silver_products(spark, folder),
        _silver_sales(spark, folder),
    )


def gold_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold star (customer and product dimensions, sales facts); rows per model."""
    return warehouse.count_rows(spark, [((name,), df) for name, df in _star(spark, folder).items()], ["model"])


def gold_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold star; every sale with its customer and the product version valid on its order date."""
    return gold.sales_with_dimensions(_star(spark, folder))


def product_version_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost and margin per product version."""
    return gold.margin_by_version(_silver_sales(spark, folder), gold.dim_products(_silver_products(spark, folder)))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought together in one order, and how much more often than chance."""
    return gold.bought_together(_sales(spark, folder))


def sales_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Returning customers and their revenue by month of first order."""
    return gold.cohort_retention(_silver_sales(spark, folder))


def sales_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write the revenue per order date and product category as a gold table and return it."""
    wh = new_warehouse(spark, bronze=(), silver=())
    cats = erp.clean_categories(read_table(spark, folder, "erp_px_cat_g1v2"))
    report = gold.revenue_by_day(_silver_sales(spark, folder), _silver_products(spark, folder), cats)
    report.write.saveAsTable(wh.table("gold", "daily_revenue"))
    return wh.read("gold", "daily_revenue")


def sales_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly order lines, orders, quantity and revenue per product category, over silver."""
    sales = cleanse.clean_sales(_sales(spark, folder))
    products = cleanse.clean_products(_products(spark, folder))
    cats = erp.clean_categories(read_table(spark, folder, "erp_px_cat_g1v2"))
    return gold.sales_by_category_month(sales, products, cats)


def _dim_customers_with_erp(spark: SparkSession, folder: str) -> DataFrame:
    customers, *erp_tables = _customers_and_erp(spark, folder)
    return erp.with_erp_data(gold.dim_customers(customers), *erp_tables)


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per customer (master data, orders, revenue and rank) as a gold table and return it."""
    wh = new_warehouse(spark, bronze=(), silver=())
    report = reports.customer_report(_dim_customers_with_erp(spark, folder), _silver_sales(spark, folder))
    report.write.saveAsTable(wh.table("gold", "customer_report"))
    return wh.read("gold", "customer_report")


def customer_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with one birth date and similar names under different ids."""
    customers = _dim_customers_with_erp(spark, folder)
    return similar.similar_records(customers, "cst_id", "bdate", ("cst_firstname", "cst_lastname"))


def sales_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping days and late lines per order month and country."""
    return reports.delivery_report(_silver_sales(spark, folder), _dim_customers_with_erp(spark, folder))


def sales_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers who ordered in the last 1, 7, 30 and 365 days, per order date."""
    return reports.active_customers(_silver_sales(spark, folder))


def sales_unusual_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a product's revenue leaves its usual range."""
    return reports.unusual_days(_silver_sales(spark, folder))


def silver_column_links(spark: SparkSession, folder: str) -> DataFrame:
    """Which silver columns' values occur in which other silver columns."""
    crm = {
        "crm_cust_info": cleanse.clean_customers(_customers(spark, folder)),
        "crm_prd_info": _silver_products(spark, folder),
        "crm_sales_details": _silver_sales(spark, folder),
    }
    return inclusion.column_links(crm | _cleansed_erp(spark, folder))


def bronze_refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The records that each weekly batch adds, changes and removes in the bronze tables."""
    return changes.refresh_changes(read_bronze(spark, folder), _lines(spark, folder))


# Extract files.

def csv_coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every product data line of every batch, typed with the bronze product columns."""
    return extracts.source_lines(_lines(spark, folder), "prd_info", keep=("file_path", "line_no"))


def csv_load_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Every field the raw load alters or fills, per line and field."""
    return extracts.load_warnings(_lines(spark, folder))


def _bronze_job(table: str):
    source = SOURCE_BY_TABLE[table].name

    def job(spark: SparkSession, folder: str) -> DataFrame:
        wh = new_warehouse(spark, bronze=[table], silver=())
        warehouse.refresh(extracts.bronze_rows(_lines(spark, folder), source), wh.table("bronze", table))
        return wh.read("bronze", table)

    job.__name__ = f"bronze_{table}"
    job.__doc__ = f"Reload bronze {table} from the newest {source} extract batch."
    return job


bronze_crm_cust_info = _bronze_job("crm_cust_info")
bronze_crm_prd_info = _bronze_job("crm_prd_info")
bronze_crm_sales_details = _bronze_job("crm_sales_details")
bronze_erp_cust_az12 = _bronze_job("erp_cust_az12")
bronze_erp_loc_a101 = _bronze_job("erp_loc_a101")
bronze_erp_px_cat_g1v2 = _bronze_job("erp_px_cat_g1v2")


def bronze_load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the six bronze tables from the extracts; rows per table."""
    wh = new_warehouse(spark, silver=())
    return warehouse.load_bronze(wh, _lines(spark, folder))


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every layer from the extract lines; rows per table."""
    tag = uuid.uuid4().hex[:10]
    wh = warehouse.Warehouse(spark, scratch_path(spark, "warehouse"), prefix=f"sl{tag}_")
    return warehouse.full_rebuild(wh, _lines(spark, folder))


def layers_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Fill a warehouse from the extract lines, reset it, and list its layers before and after."""
    wh = new_warehouse(spark, bronze=(), silver=())
    warehouse.full_rebuild(wh, _lines(spark, folder))
    return warehouse.reset_report(wh)


def customer_merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every customer extract batch into the silver customers."""
    wh = new_warehouse(spark, bronze=(), silver=["crm_cust_info"])
    return merge.merge_customer_batches(wh, _customers(spark, folder), _lines(spark, folder))


def product_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every product extract batch into the silver product history."""
    wh = new_warehouse(spark, bronze=(), silver=["crm_prd_info"])
    return merge.merge_product_batches(wh, _products(spark, folder), _lines(spark, folder))


def warehouse_weekly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Bring silver and gold up to date batch by batch from the weekly extracts; the state after each batch."""
    wh = new_warehouse(spark, bronze=(), silver=())
    weekly.create_refresh_tables(wh)
    return weekly.refresh_by_batch(wh, {name: read_table(spark, folder, name) for name in CRM_TABLES}, _lines(spark, folder))
