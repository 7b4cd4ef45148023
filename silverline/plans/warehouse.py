"""The layered warehouse: namespaces, table definitions and the bronze and silver loads.

A :class:`Warehouse` is three Spark namespaces (bronze, silver, gold) whose
tables are parquet tables under one root folder.  Loads are plain
``insertInto`` writes, so the table definitions (name, columns, types,
location) outlive every reload:

* a full refresh is ``insertInto(overwrite=True)``, which replaces every file
  of the table in one job; rerunning it after a stop gives the same contents,
  so a stopped load is resumed by running it again;
* an append binds columns by position, as SQL ``INSERT INTO t (cols) SELECT``;
* silver rows get the write time in the audit column, one value per write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import is_malformed_int_date
from ..functions.text import is_padded
from ..operators import checks
from ..operators.cleanse import clean_customers, clean_products, clean_sales
from ..schemas import AUDIT_COLUMN, BRONZE, CRM_TABLES, LAYERS, SILVER, SOURCES, with_audit
from ..sources.extracts import bronze_rows

# Raw product keys whose rebuilt intervals the silver load shows for review.
PREVIEW_KEYS = ("PT-WH-WH-H000000-00", "PT-WH-WH-H000000")


class Warehouse:
    """Three namespaces ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    def reset_layers(self) -> None:
        """Drop the three namespaces with everything in them and create them empty."""
        for layer in LAYERS:
            ns = self.namespace(layer)
            self.spark.sql(f"DROP DATABASE IF EXISTS {ns} CASCADE")
            self.spark.sql(f"CREATE DATABASE {ns} LOCATION '{self.root}/{layer}'")

    def create_table(
        self,
        layer: str,
        name: str,
        schema: T.StructType,
        partitions: Mapping[str, str] | None = None,
        by_partition: bool = False,
        clustered: tuple[str, int] | None = None,
    ) -> str:
        """(Re)create one empty parquet table with the declared columns, partitioned by the given columns (name -> type).

        With ``by_partition`` an overwrite replaces only the partitions it has rows for.
        ``clustered`` is a column and a number of buckets: rows are kept together by
        this column, so they are joined and grouped by it without a shuffle.
        """
        full = self.table(layer, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        types = {f.name: f.dataType.simpleString() for f in schema.fields} | dict(partitions or {})
        columns = ", ".join(f"`{column}` {kind}" for column, kind in types.items())
        options = " OPTIONS (partitionOverwriteMode = 'dynamic')" if by_partition else ""
        partitioned = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
        buckets = " CLUSTERED BY (`{}`) INTO {} BUCKETS".format(*clustered) if clustered else ""
        self.spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet{options}{partitioned}{buckets}")
        return full

    def create_bronze_tables(self, names: Iterable[str] = tuple(BRONZE)) -> list[str]:
        """The named raw tables, by default all six, empty."""
        return [self.create_table("bronze", n, BRONZE[n]) for n in names]

    def create_silver_tables(self, names: Iterable[str] = tuple(SILVER)) -> list[str]:
        """The named cleansed tables, by default all six, empty, each ending in the audit column."""
        return [self.create_table("silver", n, with_audit(SILVER[n])) for n in names]

    def tables_in(self, layer: str) -> list[str]:
        """The names of the tables a layer holds."""
        return [t.name for t in self.spark.catalog.listTables(self.namespace(layer)) if not t.isTemporary]

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def bronze(self) -> dict[str, DataFrame]:
        return {n: self.read("bronze", n) for n in BRONZE}


def refresh(df: DataFrame, table: str) -> None:
    """Replace all rows of an existing table with ``df``, binding columns by position.

    The table keeps its name, columns, types and location.
    """
    df.write.insertInto(table, overwrite=True)
    df.sparkSession.catalog.refreshTable(table)


def append(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> None:
    """Append ``df`` to ``table`` by position: the i-th column of ``df`` fills the i-th listed column.

    Columns of the table not listed get NULL; aliases in ``df`` play no part.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    listed = list(columns) if columns is not None else target.fieldNames()
    if len(listed) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(listed)} columns of {table}")
    positional = df.toDF(*listed)
    ordered = positional.select(
        *[
            (F.col(f.name) if f.name in listed else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    ordered.write.insertInto(table, overwrite=False)
    spark.catalog.refreshTable(table)


def with_audit_stamp(df: DataFrame, stamp) -> DataFrame:
    """``df`` with the audit column set to one write time for every row."""
    return df.withColumn(AUDIT_COLUMN, F.lit(stamp).cast("timestamp"))


def write_stamped(df: DataFrame, table: str, mode: str = "overwrite") -> None:
    """Write ``df`` plus the audit stamp of this write; ``mode`` is 'overwrite' or 'append'.

    The stamp is taken once on the driver when the write starts, so every
    row of one write carries the same value and two writes differ.
    """
    spark = df.sparkSession
    stamp = spark.sql("SELECT current_timestamp() AS t").first()["t"]
    stamped = with_audit_stamp(df, stamp)
    if mode == "overwrite":
        refresh(stamped, table)
    elif mode == "append":
        append(stamped, table)
    else:
        raise ValueError(f"unknown write mode {mode!r}")


def count_rows(spark: SparkSession, named: Sequence[tuple[Sequence[str], DataFrame]], names: Sequence[str]) -> DataFrame:
    """One row per entry: its label values followed by the row count of its DataFrame."""
    out = None
    for labels, df in named:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            *[F.lit(v).alias(n) for v, n in zip(labels, names)], "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def load_bronze(
    wh: Warehouse,
    lines: DataFrame,
    after_table: Callable[[str], None] | None = None,
) -> DataFrame:
    """Refresh all six bronze tables from the newest extract batch of each source.

    Each table is fully replaced, so a rerun leaves the same contents and a
    rerun after a stop finishes the job.  A source without files leaves its
    table empty.  Returns one row per table with the rows it holds.
    ``after_table`` is called with each table name once its write is done.
    """
    for src in SOURCES:
        refresh(bronze_rows(lines, src.name), wh.table("bronze", src.table))
        if after_table is not None:
            after_table(src.table)
    return count_rows(
        wh.spark, [((s.table,), wh.read("bronze", s.table)) for s in SOURCES], ["table_name"]
    )


def row_checks() -> dict[str, dict[str, Column]]:
    """The diagnostics of the silver load that flag single rows: by bronze table, then by name."""
    return {
        "crm_cust_info": {"check_customer_name_spaces": is_padded("cst_firstname")},
        "crm_prd_info": {
            "check_product_name_spaces": is_padded("prd_nm"),
            "check_product_cost": checks.is_negative_or_null("prd_cost"),
            "check_product_dates": checks.is_invalid_range("prd_start_dt", "prd_end_dt"),
            "product_validity_preview": F.col("prd_key").isin(list(PREVIEW_KEYS)),
        },
        "crm_sales_details": {
            "check_order_number_spaces": is_padded("sls_ord_num"),
            "check_order_date_format": is_malformed_int_date("sls_order_dt"),
            "check_sales_date_order": checks.is_out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
        },
    }


def table_checks(bronze: Mapping[str, DataFrame], silver_customers: DataFrame) -> dict[str, DataFrame]:
    """The other diagnostics, which compare rows with each other or with another table, by name."""
    cust, prd, sales = bronze["crm_cust_info"], bronze["crm_prd_info"], bronze["crm_sales_details"]
    return {
        "check_customer_key": checks.key_violations(cust, "cst_id"),
        "profile_gender": checks.domain(cust, "cst_gndr"),
        "check_product_key": checks.key_violations(prd, "prd_id"),
        "profile_product_line": checks.domain(prd, "prd_line"),
        "check_sales_orphan_customers": checks.orphans(sales, "sls_cust_id", silver_customers, "cst_id"),
        "check_sales_consistency": checks.amount_violations(sales),
    }


CLEANSERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
}


def load_silver(
    wh: Warehouse,
    bronze: Mapping[str, DataFrame],
    mode: str = "overwrite",
    after_table: Callable[[str], None] | None = None,
) -> DataFrame:
    """Write the three cleansed CRM tables with audit stamps and evaluate the diagnostics.

    ``mode='overwrite'`` replaces each table's rows (a rerun gives the same
    rows); ``mode='append'`` adds them by position, as a plain insert does.
    No diagnostic blocks a write; those of single rows are counted in one pass
    per table.  The orphan-customer check reads the silver
    customers just written.  Returns one row per table and per diagnostic:
    item, kind ('table' or 'check') and row_count.
    """
    for name in CRM_TABLES:
        write_stamped(CLEANSERS[name](bronze[name]), wh.table("silver", name), mode)
        if after_table is not None:
            after_table(name)
    silver_customers = wh.read("silver", "crm_cust_info")
    items = [((name, "table"), wh.read("silver", name)) for name in CRM_TABLES]
    items += [((name, "check"), df) for name, df in table_checks(bronze, silver_customers).items()]
    report = count_rows(wh.spark, items, ["item", "kind"])
    for name, conditions in row_checks().items():
        counts = checks.count_flagged(bronze[name], conditions)
        report = report.unionByName(counts.select("item", F.lit("check").alias("kind"), "row_count"))
    return report


def table_counts(wh: Warehouse, layers: Sequence[str] = ("bronze", "silver")) -> DataFrame:
    """One row per table of the given layers: layer, table_name and row_count."""
    items = []
    for layer in layers:
        names = BRONZE if layer == "bronze" else SILVER
        items += [((layer, n), wh.read(layer, n)) for n in names]
    return count_rows(wh.spark, items, ["layer", "table_name"])


def full_rebuild(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Reset the layers, create the tables, load bronze from the extracts and silver from bronze."""
    wh.reset_layers()
    wh.create_bronze_tables()
    wh.create_silver_tables()
    load_bronze(wh, lines)
    load_silver(wh, wh.bronze()).collect()
    return table_counts(wh)


def reset_report(wh: Warehouse) -> DataFrame:
    """Reset the layers and list each with its tables and rows before, and its tables after."""
    tables = {layer: wh.tables_in(layer) for layer in LAYERS}
    counts = count_rows(
        wh.spark, [((layer,), wh.read(layer, name)) for layer in LAYERS for name in tables[layer]], ["layer"]
    )
    rows = dict.fromkeys(LAYERS, 0)
    for count in counts.collect() if counts is not None else []:
        rows[count["layer"]] += count["row_count"]
    wh.reset_layers()
    report = [
        (layer, len(tables[layer]), rows[layer], len(wh.tables_in(layer)))
        for layer in LAYERS if wh.spark.catalog.databaseExists(wh.namespace(layer))
    ]
    return wh.spark.createDataFrame(
        report, "layer string, tables_before bigint, rows_before bigint, tables_after bigint"
    )
