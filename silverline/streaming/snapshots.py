"""Versioned tables: the state a streaming job keeps between micro-batches.

Each micro-batch writes its part of a table to a folder numbered by the
micro-batch and then records it as committed.  A micro-batch replayed after a
failure writes the same folder again, so a replay never applies a batch twice,
and a crash between the data write and the commit record leaves the earlier
state current.

Commit records are small marker files under ``_commits/``, written and listed
through the Hadoop FileSystem API of the path, so recording or finding a
version costs a few file-system calls rather than a Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _markers(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the marker files under ``folder`` relative to it; empty when it does not exist."""
    fs, jvm = _file_system(spark, folder)
    root = jvm.org.apache.hadoop.fs.Path(folder)
    if not fs.exists(root):
        return []
    base = fs.makeQualified(root).toString().rstrip("/") + "/"
    found = []
    files = fs.listFiles(root, True)
    while files.hasNext():
        found.append(files.next().getPath().toString().removeprefix(base))
    return found


def _folders(spark: SparkSession, folder: str) -> list[str]:
    """The names of what lies directly in ``folder``."""
    fs, jvm = _file_system(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))]


def _mark(spark: SparkSession, path: str, text: str = "") -> None:
    """Create the marker file ``path``; it appears with its whole text or not at all.

    A marker already there stays: a replayed micro-batch records the same.
    """
    fs, jvm = _file_system(spark, path)
    target = jvm.org.apache.hadoop.fs.Path(path)
    if fs.exists(target):
        return
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}")
    out = fs.create(draft, True)
    out.write(text.encode())
    out.close()
    fs.rename(draft, target)


def _marker_text(spark: SparkSession, path: str) -> str:
    """The text of a marker file."""
    fs, jvm = _file_system(spark, path)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(path))
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class NewestBatchTable:
    """A table that holds the rows of its newest batch date and grows file by file.

    Every micro-batch adds its rows in a folder of their own under the batch
    date, so nothing already stored is written again, and a replayed
    micro-batch replaces just its own rows.  A newer date hides the older ones.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _commits(self) -> list[str]:
        """The committed additions as ``<batch date>/v=<version>``."""
        return [name for name in _markers(self.spark, f"{self.path}/_commits") if "/v=" in name and "/." not in name]

    def newest(self) -> str | None:
        """The newest batch date, as ``yyyy-MM-dd``; None before the first addition."""
        return max((name.split("/")[0] for name in self._commits()), default=None)

    def read(self) -> DataFrame:
        """The rows of the newest batch date; a batch without data lines leaves none."""
        newest = self.newest()
        paths = [f"{self.path}/data/{name}" for name in self._commits() if name.split("/")[0] == newest]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def add(self, df: DataFrame, batch_date: str, version: int) -> None:
        """Write the rows that micro-batch ``version`` brings for ``batch_date`` and then record them as committed."""
        df.write.mode("overwrite").parquet(f"{self.path}/data/{batch_date}/v={version}")
        _mark(self.spark, f"{self.path}/_commits/{batch_date}/v={version}")


class BucketedSnapshotTable:
    """A table split into hash buckets of one key column, each bucket versioned on its own.

    A version rewrites only the buckets its new rows fall into, so a
    micro-batch costs what its buckets hold rather than the whole table.  A
    version is committed by one marker, written last, so either all of its
    buckets count or none.  The marker lists the newest version of every
    bucket, so a read opens one marker however many versions there were.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.buckets = buckets

    def bucket_of(self, df: DataFrame) -> DataFrame:
        """``df`` with its bucket number in ``__bucket``."""
        return df.withColumn("__bucket", F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)))

    def touched(self, df: DataFrame) -> list[int]:
        """The distinct bucket numbers of ``df``'s rows (at most ``buckets`` values)."""
        rows = self.bucket_of(df).select("__bucket").distinct().collect()
        return sorted(r["__bucket"] for r in rows)

    def versions(self) -> list[int]:
        """The committed versions, in no particular order."""
        names = _markers(self.spark, f"{self.path}/_commits")
        return [int(name.removeprefix("v=")) for name in names if name.startswith("v=")]

    def current(self, before: int | None = None) -> dict[int, int]:
        """Bucket -> its newest committed version below ``before`` (any version when None)."""
        newest = max((v for v in self.versions() if before is None or v < before), default=None)
        if newest is None:
            return {}
        lines = _marker_text(self.spark, f"{self.path}/_commits/v={newest}").splitlines()
        return {int(bucket): int(version) for bucket, version in (line.split() for line in lines)}

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The committed state below ``before``, of the given buckets only when named."""
        latest = self.current(before)
        wanted = latest if buckets is None else {b: latest[b] for b in buckets if b in latest}
        paths = [f"{self.path}/data/v={v}/bucket={b}" for b, v in sorted(wanted.items())]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def commit(self, df: DataFrame, version: int) -> None:
        """Write the rows of some buckets as ``version`` and then record the version as committed.

        ``df`` must hold the whole new state of every bucket it has rows of.  The
        rows are rebalanced by bucket before the write, so adaptive execution
        gives a bucket holding a hot key several writer tasks and merges small
        buckets into one task, rather than writing each whole bucket in one task.
        """
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        (
            self.bucket_of(typed)
            .withColumnRenamed("__bucket", "bucket")
            .hint("rebalance", "bucket")
            .write.mode("overwrite")
            .partitionBy("bucket")
            .parquet(f"{self.path}/data/v={version}")
        )
        names = _folders(self.spark, f"{self.path}/data/v={version}")
        written = {int(name.removeprefix("bucket=")): version for name in names if name.startswith("bucket=")}
        newest = self.current(before=version) | written
        _mark(self.spark, f"{self.path}/_commits/v={version}", "".join(f"{b} {v}\n" for b, v in sorted(newest.items())))
