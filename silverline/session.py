"""Session helpers: the shared scratch folder and lineage cuts.

Intermediate results that must survive the loss of an executor are written to
the folder the cluster names in ``spark.checkpoint.dir``; it is read from the
session and is never a machine-local default.  Tests set it when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is configured."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised to the shared checkpoint folder, its lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Like :func:`checkpointed`, but later reads prune columns and push filters
    down, and the planner knows the table's size, so only a table that is
    really small is broadcast.  With ``partition``, reads that filter on this
    column open only the matching files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*[partition] if partition else []).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
