"""Streaming jobs over extract lines as they land.

Input is a streaming DataFrame of extract lines ``(file_path, line_no, line,
landed_at)`` from any streaming source; each landed file arrives whole within
one micro-batch.  Three jobs keep tables current:

* :func:`stream_sales_history` appends every sales data line once to a typed
  history table (a file sink, whose commit log makes appends exactly-once);
* :func:`stream_customer_upsert` merges customer lines into the silver
  customers, keeping each id's newest records;
* :func:`stream_bronze_refresh` keeps each bronze table at its source's
  newest batch, ignoring files of older batches that land late.

The two stateful jobs keep their tables as versions numbered by micro-batch
(:class:`NewestBatchTable` for the bronze tables, which hold one batch each;
:class:`BucketedSnapshotTable` for the customers, so a micro-batch rewrites
only the id buckets it touches), so a restart from the same checkpoint
neither loses nor repeats a line.  Their updates are order-independent (newest-record and
newest-batch rules), so late files give the same final table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import clean_customers
from ..operators.history import latest_per_key
from ..schemas import BRONZE, SILVER, SOURCES
from ..sources.extracts import batch_date_of, source_lines, source_of
from .snapshots import BucketedSnapshotTable, NewestBatchTable


def sales_history_rows(lines: DataFrame) -> DataFrame:
    """Typed sales data lines with their file, line number, batch date and landing time."""
    typed = source_lines(lines, "sales_details", keep=("file_path", "line_no", "landed_at"))
    return typed.select(
        "file_path", "line_no", batch_date_of("file_path").alias("batch_date"), "landed_at",
        *BRONZE["crm_sales_details"].fieldNames(),
    )


def stream_sales_history(lines_stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append every sales data line of the stream once to the parquet table at ``table_path``.

    Runs until the source has nothing new, then returns.
    """
    query = (
        sales_history_rows(lines_stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_path)
    )
    query.awaitTermination()


def run_stateful(
    lines_stream: DataFrame,
    checkpoint: str,
    update: Callable[[DataFrame, int], None],
) -> None:
    """Hand every micro-batch and its number to ``update`` until the source has nothing new."""
    query = (
        lines_stream.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def customer_table(spark: SparkSession, path: str, buckets: int = 16) -> BucketedSnapshotTable:
    """The streamed silver customer table, in ``buckets`` hash buckets of the customer id.

    Pick ``buckets`` so one bucket holds a few hundred megabytes.
    """
    return BucketedSnapshotTable(spark, path, SILVER["crm_cust_info"], "cst_id", buckets)


def start_customer_table(table: BucketedSnapshotTable, bronze: DataFrame) -> None:
    """Version 0 of the streamed customer table: the silver customers of ``bronze``."""
    if not table.current():
        rows = clean_customers(bronze)
        table.commit(rows, 0)


def stream_customer_upsert(
    lines_stream: DataFrame,
    table: BucketedSnapshotTable,
    checkpoint: str,
    after_commit: Callable[[int], None] | None = None,
) -> None:
    """Merge the customer lines of each micro-batch into the customer snapshot table.

    Micro-batch ``n`` writes version ``n + 1`` of the buckets its customers
    fall into, from their newest versions below it, so a replayed batch
    rewrites the same version.  Buckets without new customers are not read.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        fresh = clean_customers(source_lines(batch, "cust_info")).persist()
        buckets = table.touched(fresh)
        if buckets:
            current = table.read(before=version, buckets=buckets)
            merged = latest_per_key(current.unionByName(fresh), ["cst_id"], "cst_create_date")
            table.commit(merged, version)
        fresh.unpersist()
        if after_commit is not None:
            after_commit(batch_id)

    run_stateful(lines_stream, checkpoint, update)


def bronze_tables(spark: SparkSession, root: str) -> dict[str, NewestBatchTable]:
    """One streamed table per bronze table."""
    return {src.table: NewestBatchTable(spark, f"{root.rstrip('/')}/{src.table}", src.schema) for src in SOURCES}


def stream_bronze_refresh(
    lines_stream: DataFrame,
    tables: dict[str, NewestBatchTable],
    checkpoint: str,
    after_commit: Callable[[int], None] | None = None,
) -> None:
    """Keep every bronze table at its source's newest batch seen so far.

    A late file of an older batch changes nothing, a further file of the
    current batch adds its lines, and a newer file with nothing but its header
    empties the table.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("__batch", batch_date_of("file_path")).persist()
        newest = batch.groupBy(source_of("file_path").alias("source")).agg(F.max("__batch").alias("date"))
        dates = {r["source"]: r["date"] for r in newest.collect()}
        for src in SOURCES:
            date, table = dates.get(src.name), tables[src.table]
            if date is None or str(date) < (table.newest() or ""):
                continue
            rows = source_lines(batch.where(F.col("__batch") == F.lit(date)), src.name)
            table.add(rows, str(date), batch_id)
        batch.unpersist()
        if after_commit is not None:
            after_commit(batch_id)

    run_stateful(lines_stream, checkpoint, update)


def bronze_summary(tables: dict[str, NewestBatchTable]) -> DataFrame:
    """One row per bronze table: its newest batch date and how many rows it holds."""
    rows = [
        table.read().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(table.newest()).cast("date").alias("batch_date"), "row_count"
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)
