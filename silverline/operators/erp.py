"""Cleansing of the three ERP tables and their link to the CRM customers.

ERP customer ids mostly equal the CRM customer number but drift in format: a
legacy ``LG`` prefix, a dash after ``CU``, lower case, stray spaces and
carriage returns.  :func:`customer_number` folds these into the CRM form so the
ERP rows join the CRM customers on one equality key.  All cleansing here is
row-wise (one projection per table, no shuffle); the link is two equi-joins on
that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import ColumnOrName, UNKNOWN_CODE, _col, decode
from .joins import aggregate_for_join

# ERP gender codes after cleaning and upper-casing -> label.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Country codes and names as the ERP writes them (upper-cased) -> country name.
COUNTRY = {
    "AU": "Australia", "AUSTRALIA": "Australia",
    "CA": "Canada", "CANADA": "Canada",
    "DE": "Germany", "GERMANY": "Germany",
    "ES": "Spain", "SPAIN": "Spain",
    "FR": "France", "FRANCE": "France",
    "JP": "Japan", "JAPAN": "Japan",
    "NL": "Netherlands", "NETHERLANDS": "Netherlands",
    "UK": "United Kingdom", "UNITED KINGDOM": "United Kingdom",
    "US": "United States", "USA": "United States", "UNITED STATES": "United States",
}

# The birth date the ERP stores when it knows none.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"


def clean_text(c: ColumnOrName) -> Column:
    """Text without outer spaces, tabs, carriage returns and line feeds."""
    return F.btrim(_col(c), F.lit(" \t\r\n"))


def customer_number(cid: ColumnOrName) -> Column:
    """The CRM customer number an ERP id denotes: cleaned, upper-cased, no dashes, no ``LG`` prefix; blank is NULL."""
    plain = F.replace(F.upper(clean_text(cid)), F.lit("-"), F.lit(""))
    number = F.when(plain.startswith("LG"), F.substr(plain, F.lit(3))).otherwise(plain)
    return F.nullif(number, F.lit(""))


def country_name(c: ColumnOrName) -> Column:
    """A country name from a code or a name; blank or NULL gives N/A, unknown names stay."""
    text = clean_text(c)
    code = F.upper(text)
    out = F.when(text.isNull() | (text == ""), F.lit(UNKNOWN_CODE))
    for raw, name in COUNTRY.items():
        out = out.when(code == raw, F.lit(name))
    return out.otherwise(text)


def clean_erp_customers(bronze: DataFrame) -> DataFrame:
    """ERP birth dates and genders: id in CRM form, impossible birth dates NULL, gender decoded."""
    b = F.col("bdate")
    bdate = F.when((b == F.lit(PLACEHOLDER_BIRTH_DATE).cast("date")) | (b > F.current_date()), None).otherwise(b)
    return bronze.select(
        customer_number("cid").alias("cid"),
        bdate.alias("bdate"),
        decode(clean_text("gen"), ERP_GENDER).alias("gen"),
    )


def clean_erp_locations(bronze: DataFrame) -> DataFrame:
    """ERP countries: id in CRM form, country code or name turned into one name."""
    return bronze.select(customer_number("cid").alias("cid"), country_name("cntry").alias("cntry"))


def clean_categories(bronze: DataFrame) -> DataFrame:
    """Product categories with cleaned text."""
    return bronze.select(*[clean_text(c).alias(c) for c in bronze.columns])


def _agreed(value: Column) -> Column:
    """The value that all rows of a group agree on, NULLs aside; NULL when they differ."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def with_erp_data(customers: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame) -> DataFrame:
    """Silver customers with the birth date, gender and country that the ERP holds for their customer number.

    ERP rows are reduced to one row per number before the join, so several ERP
    rows never multiply a customer.  Where they disagree, or none knows a
    value, the birth date is NULL and gender and country are N/A.
    """
    known = {c: F.when(F.col(c) != UNKNOWN_CODE, F.col(c)) for c in ("gen", "cntry")}
    people = aggregate_for_join(
        erp_customers.where(F.col("cid").isNotNull()).withColumnRenamed("cid", "__person"),
        "__person", _agreed(F.col("bdate")).alias("bdate"), _agreed(known["gen"]).alias("erp_gen"),
    )
    places = aggregate_for_join(
        erp_locations.where(F.col("cid").isNotNull()).withColumnRenamed("cid", "__place"),
        "__place", _agreed(known["cntry"]).alias("cntry"),
    )
    number = customer_number("cst_key")
    joined = customers.join(people, number == F.col("__person"), "left").join(places, number == F.col("__place"), "left")
    unknown = F.lit(UNKNOWN_CODE)
    return joined.select(
        *customers.columns, "bdate",
        F.coalesce("erp_gen", unknown).alias("erp_gen"), F.coalesce("cntry", unknown).alias("cntry"),
    )


def link_customers(customers: DataFrame, erp_customers: DataFrame, erp_locations: DataFrame) -> DataFrame:
    """One combined record per silver customer: the ERP gender fills in where the CRM has none."""
    gender = F.when(F.col("cst_gndr") != UNKNOWN_CODE, F.col("cst_gndr")).otherwise(F.col("erp_gen"))
    return with_erp_data(customers, erp_customers, erp_locations).select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status",
        gender.alias("gender"), F.col("bdate").alias("birthdate"), F.col("cntry").alias("country"), "cst_create_date",
    )
