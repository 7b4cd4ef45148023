"""Declared table layouts of the warehouse.

The bronze layer holds the six CRM and ERP extracts as loaded, one table per
source file.  The silver layer holds the cleansed tables; each ends with the
audit column ``dwh_create_date``.  Text columns are limited to 50 characters
at ingest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT_LIMIT = 50
AUDIT_COLUMN = "dwh_create_date"
LAYERS = ("bronze", "silver", "gold")


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, data_type) for name, data_type in fields])


BRONZE = {
    "crm_cust_info": _struct(
        ("cst_id", T.LongType()),
        ("cst_key", T.StringType()),
        ("cst_firstname", T.StringType()),
        ("cst_lastname", T.StringType()),
        ("cst_marital_status", T.StringType()),
        ("cst_gndr", T.StringType()),
        ("cst_create_date", T.DateType()),
    ),
    "crm_prd_info": _struct(
        ("prd_id", T.LongType()),
        ("prd_key", T.StringType()),
        ("prd_nm", T.StringType()),
        ("prd_cost", T.IntegerType()),
        ("prd_line", T.StringType()),
        ("prd_start_dt", T.DateType()),
        ("prd_end_dt", T.DateType()),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", T.StringType()),
        ("sls_prd_key", T.StringType()),
        ("sls_cust_id", T.LongType()),
        ("sls_order_dt", T.IntegerType()),
        ("sls_ship_dt", T.IntegerType()),
        ("sls_due_dt", T.IntegerType()),
        ("sls_sales", T.IntegerType()),
        ("sls_quantity", T.IntegerType()),
        ("sls_price", T.IntegerType()),
    ),
    "erp_cust_az12": _struct(
        ("cid", T.StringType()),
        ("bdate", T.DateType()),
        ("gen", T.StringType()),
    ),
    "erp_loc_a101": _struct(
        ("cid", T.StringType()),
        ("cntry", T.StringType()),
    ),
    "erp_px_cat_g1v2": _struct(
        ("id", T.StringType()),
        ("cat", T.StringType()),
        ("subcat", T.StringType()),
        ("maintenance", T.StringType()),
    ),
}

SILVER = {
    "crm_cust_info": BRONZE["crm_cust_info"],
    "crm_prd_info": _struct(
        ("prd_id", T.LongType()),
        ("cat_key", T.StringType()),
        ("prd_key", T.StringType()),
        ("prd_nm", T.StringType()),
        ("prd_cost", T.IntegerType()),
        ("prd_line", T.StringType()),
        ("prd_start_dt", T.DateType()),
        ("prd_end_dt", T.DateType()),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", T.StringType()),
        ("sls_prd_key", T.StringType()),
        ("sls_cust_id", T.LongType()),
        ("sls_order_dt", T.DateType()),
        ("sls_ship_dt", T.DateType()),
        ("sls_due_dt", T.DateType()),
        ("sls_sales", T.IntegerType()),
        ("sls_quantity", T.IntegerType()),
        ("sls_price", T.IntegerType()),
    ),
    "erp_cust_az12": BRONZE["erp_cust_az12"],
    "erp_loc_a101": BRONZE["erp_loc_a101"],
    "erp_px_cat_g1v2": BRONZE["erp_px_cat_g1v2"],
}

CRM_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details")


def with_audit(schema: T.StructType) -> T.StructType:
    """The schema of a stored silver table: the cleansed columns plus the audit stamp."""
    return T.StructType(list(schema.fields) + [T.StructField(AUDIT_COLUMN, T.TimestampType())])


@dataclass(frozen=True)
class Source:
    """One extract feed of the landing folder and the bronze table it refreshes."""

    system: str
    name: str
    table: str

    @property
    def schema(self) -> T.StructType:
        return BRONZE[self.table]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# The six extract feeds: landing system folder, source folder, bronze table.
SOURCES = (
    Source("source_crm", "cust_info", "crm_cust_info"),
    Source("source_crm", "prd_info", "crm_prd_info"),
    Source("source_crm", "sales_details", "crm_sales_details"),
    Source("source_erp", "cust_az12", "erp_cust_az12"),
    Source("source_erp", "loc_a101", "erp_loc_a101"),
    Source("source_erp", "px_cat_g1v2", "erp_px_cat_g1v2"),
)
SOURCE_BY_NAME = {s.name: s for s in SOURCES}
SOURCE_BY_TABLE = {s.table: s for s in SOURCES}

EXTRACT_LINES = _struct(
        ("file_path", T.StringType()),
        ("line_no", T.LongType()),
        ("line", T.StringType()),
        ("landed_at", T.TimestampType()),
    )
