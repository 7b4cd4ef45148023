"""Row-level cleansing operators and the three silver CRM cleansing jobs.

Every operator here is a narrow transformation (one projection or filter over
built-in expressions), except the two that need a window over a key:
``clean_customers`` keeps each customer's newest records and
``clean_products`` rebuilds validity intervals per raw product key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.amounts import repair_amount, repair_price, repair_price_whole
from ..functions.dates import int_to_date
from ..functions.text import (
    GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    category_key,
    decode,
    product_key,
    trim_spaces,
)
from ..schemas import SILVER
from .history import close_intervals, latest_per_key

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def drop_missing_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL or 0; every other row, negative keys included, stays."""
    return df.where(F.col(key) != 0)


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from the given text columns."""
    columns = set(columns)
    return df.select(
        *[trim_spaces(c).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def decode_column(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace a raw code column with its decoded label, in place."""
    return df.select(
        *[decode(c, mapping).alias(c) if c == column else F.col(c) for c in df.columns]
    )


def with_category_key(df: DataFrame, key: str = "prd_key") -> DataFrame:
    """Product id, raw key and the category key derived from the raw key."""
    return df.select("prd_id", key, category_key(key).alias("cat_key"))


def with_product_key(df: DataFrame, key: str = "prd_key") -> DataFrame:
    """Product id, raw key and the shortened key that sales refer to."""
    return df.select("prd_id", key, product_key(key).alias("short_key"))


def parse_sales_dates(df: DataFrame, columns: Iterable[str] = SALES_DATES) -> DataFrame:
    """Turn ``yyyyMMdd`` integer columns into dates in place (NULL when malformed)."""
    columns = set(columns)
    return df.select(
        *[int_to_date(c).alias(c) if c in columns else F.col(c) for c in df.columns]
    )


def repair_sales_amount(df: DataFrame) -> DataFrame:
    """Replace ``sls_sales`` with the repaired 64-bit amount; other columns unchanged."""
    return df.select(
        *[
            repair_amount("sls_sales", "sls_quantity", "sls_price").alias(c)
            if c == "sls_sales"
            else F.col(c)
            for c in df.columns
        ]
    )


def repair_unit_price(df: DataFrame) -> DataFrame:
    """Replace ``sls_price`` with the repaired decimal(14,4) price; other columns unchanged."""
    return df.select(
        *[
            repair_price("sls_sales", "sls_quantity", "sls_price").alias(c)
            if c == "sls_price"
            else F.col(c)
            for c in df.columns
        ]
    )


def clean_customers(bronze: DataFrame, clustered: bool = False) -> DataFrame:
    """Silver customers: valid ids, newest records per id (ties kept), trimmed and decoded.

    The id filter runs first, so the many records of a blank id (stored as 0)
    are not shuffled.  Records from a table ``clustered`` by id are not shuffled at all.
    """
    valid = drop_missing_key(bronze, "cst_id")
    return tidy_customers(latest_per_key(valid, ["cst_id"], "cst_create_date", clustered))


def tidy_customers(records: DataFrame) -> DataFrame:
    """Customer records with trimmed names and decoded marital status and gender."""
    return records.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", GENDER).alias("cst_gndr"),
        "cst_create_date",
    )


def clean_products(bronze: DataFrame) -> DataFrame:
    """Silver product versions: split key, decoded line, intervals rebuilt per raw key.

    Intervals are closed per raw key, before it is shortened; the source end
    date is discarded.
    """
    closed = close_intervals(bronze, ["prd_key"], "prd_start_dt", "prd_end_dt", "prd_id")
    return closed.select(
        "prd_id",
        category_key("prd_key").alias("cat_key"),
        product_key("prd_key").alias("prd_key"),
        "prd_nm",
        "prd_cost",
        decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
    )


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Silver order lines: dates parsed, amount and price repaired from the raw row.

    One projection, no shuffle.  Both repairs read the bronze columns.
    """
    out = bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        *[int_to_date(c).alias(c) for c in SALES_DATES],
        repair_amount("sls_sales", "sls_quantity", "sls_price").cast("int").alias("sls_sales"),
        "sls_quantity",
        repair_price_whole("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SILVER["crm_sales_details"].fields])
