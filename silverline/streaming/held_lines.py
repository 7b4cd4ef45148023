"""Hold back order lines whose customer is still unknown, and release them when the customer arrives.

The state between micro-batches is one bucketed table keyed by customer id: a
row per known customer with the time it first arrived, and a row per line that
waits.  A micro-batch rewrites only the buckets of its own customers and lines.
Lines it releases go to a folder of its own, written before the state is
committed, so a micro-batch that is replayed after a stop replaces its own
release and neither loses nor repeats a line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import aggregate_for_join
from ..schemas import BRONZE
from ..sources.extracts import source_lines
from .landing import run_stateful
from .snapshots import BucketedSnapshotTable

SALES = BRONZE["crm_sales_details"]
WAITING = T.StructType([*SALES.fields, T.StructField("arrived_at", T.TimestampType())])
STATE = T.StructType([
    T.StructField("customer", T.LongType()), T.StructField("known_since", T.TimestampType()), T.StructField("line", WAITING),
])
# Stands for the time before the stream, when the bronze tables were filled.
OPENING = "1900-01-01 00:00:00"


class HeldLines:
    """The lines held so far, and those released, under one folder of shared storage."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.state = BucketedSnapshotTable(spark, f"{self.path}/state", STATE, "customer", buckets)

    def _released_path(self, version: int) -> str:
        return f"{self.path}/released/version={version}"

    def advance(self, customers: DataFrame, lines: DataFrame, version: int) -> None:
        """Take in customers (``cst_id``, ``landed_at``) and order lines (``arrived_at``) as version ``version``.

        A line waits if its customer was not known when it arrived.  Times
        decide, so the order within a micro-batch does not matter.
        """
        opening = F.lit(OPENING).cast("timestamp")
        new_customers = customers.where("cst_id != 0").groupBy(F.col("cst_id").cast("long").alias("customer")).agg(
            F.min(F.coalesce("landed_at", opening)).alias("known_since")
        )
        new_lines = lines.where("sls_cust_id != 0").select(
            F.col("sls_cust_id").cast("long").alias("customer"), F.struct(*WAITING.fieldNames()).cast(WAITING).alias("line")
        )
        fresh = new_customers.unionByName(new_lines, allowMissingColumns=True).select(*STATE.fieldNames())
        # Before the first version there are no buckets to look up, so its rows are read once and need no cache.
        started = bool(self.state.current(before=version))
        buckets = self.state.touched(fresh.persist()) if started else []
        if buckets or not started:
            rows = self.state.read(before=version, buckets=buckets).unionByName(fresh)
            known = aggregate_for_join(rows.where("line is null"), "customer", F.min("known_since").alias("known_since")).persist()
            waiting = rows.where("line is not null").select("customer", "line").join(known, "customer", "left")
            # Lines to release or to hold, few beside those whose customer was known; both writes take them from here.
            late = waiting.where(F.col("known_since").isNull() | (F.col("known_since") > F.coalesce("line.arrived_at", opening))).persist()
            released = late.where("known_since is not null")
            released.select("line.*", F.col("known_since").alias("released_at")).write.mode("overwrite").parquet(self._released_path(version))
            held = late.where("known_since is null").select(*STATE.fieldNames())
            # A bucket with new rows keeps at least one: a line leaves only when its customer is there.
            self.state.commit(known.withColumn("line", F.lit(None).cast(WAITING)).unionByName(held), version)
            late.unpersist()
            known.unpersist()
        fresh.unpersist()

    def read(self) -> DataFrame:
        """All lines that were ever held, with ``released_at``; NULL for those still waiting."""
        still = self.state.read().where("line is not null").select("line.*", F.lit(None).cast("timestamp").alias("released_at"))
        paths = [self._released_path(v) for v in sorted(self.state.versions())]
        return self.spark.read.schema(still.schema).parquet(*paths).unionByName(still) if paths else still


def start_held_lines(table: HeldLines, customers: DataFrame, sales: DataFrame) -> None:
    """Version 0: the bronze order lines whose customer no bronze record names."""
    if not table.state.current():
        table.advance(
            customers.select("cst_id", F.lit(None).cast("timestamp").alias("landed_at")),
            sales.withColumn("arrived_at", F.lit(None).cast("timestamp")), 0,
        )


def stream_held_lines(
    lines_stream: DataFrame, table: HeldLines, checkpoint: str, after_commit: Callable[[int], None] | None = None
) -> None:
    """Take in the customer and sales lines of a stream of extract lines, read in order of ``landed_at``."""

    def update(batch: DataFrame, batch_id: int) -> None:
        customers = source_lines(batch, "cust_info", keep=("landed_at",))
        lines = source_lines(batch, "sales_details", keep=("landed_at",)).withColumnRenamed("landed_at", "arrived_at")
        table.advance(customers, lines, batch_id + 1)
        if after_commit is not None:
            after_commit(batch_id)

    run_stateful(lines_stream, checkpoint, update)
