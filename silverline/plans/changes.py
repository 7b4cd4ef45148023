"""What each weekly refresh changes in the bronze tables: a keyed comparison of successive contents."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import SOURCES
from ..sources.extracts import batch_date_of, source_lines, source_of


def _row_hashes(columns: list[str]) -> list[Column]:
    """Two independent hashes of a row; the hash function skips NULLs, so their places are hashed too."""
    row = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*row).alias("h1"), F.xxhash64(F.lit(1), *row).alias("h2")]


def record_changes(versions: DataFrame, last: Column) -> DataFrame:
    """Which records each version of a table adds, changes and removes.

    ``versions`` has one row per stored row: ``table_name``, the ``version``
    (0, 1, ...) it belongs to, the ``record_key`` and the row's hashes ``h1``
    and ``h2``.  A record is the set of distinct rows with one key.  ``last`` is
    the number of a table's last version.  Output: ``table_name``, ``version``,
    ``record_key`` and ``change``.

    Sets are compared by their size and the sums of their hashes, which partial
    aggregation adds up, so a key held by a third of all rows is no burden.
    """
    key = ["table_name", "record_key"]
    content = F.struct(F.count(F.lit(1)).alias("rows"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    records = versions.distinct().groupBy(*key, "version").agg(content.alias("content"))
    history = records.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("version", "content"))).alias("contents"))

    def change(version: Column) -> Column:
        old, new = (F.try_element_at("contents", v) for v in (version - 1, version))
        kind = F.when(old.isNull() & new.isNotNull(), "added").when(old.isNotNull() & new.isNull(), "removed").when(old != new, "changed")
        return F.struct(version.alias("version"), kind.alias("change"))

    steps = F.when(last > 0, F.transform(F.sequence(F.lit(1), last), change))
    found = F.explode(F.filter(steps, lambda step: step["change"].isNotNull()))
    return history.select(*key, found.alias("step")).select("table_name", "step.version", "record_key", "step.change")


def refresh_changes(bronze: Mapping[str, DataFrame], lines: DataFrame) -> DataFrame:
    """The records that every batch of the extract lines adds, changes and removes in its bronze table.

    A batch replaces the whole table with its data lines; all files of a source
    and date form one batch, and one with nothing but headers empties the
    table.  The first batch is compared with the given ``bronze`` rows.  A
    record is all rows with one value in the table's first column, NULL
    included.  Output: ``table_name``, ``batch_date``, ``record_key``, ``change``.
    """
    landed = lines.select(source_of("file_path").alias("source"), batch_date_of("file_path").alias("date")).where("date is not null")
    # One date a week and source: a short list.
    dates = {r.source: sorted(r.dates) for r in landed.groupBy("source").agg(F.collect_set("date").alias("dates")).collect()}
    versions = []
    for source in SOURCES:
        columns = source.schema.fieldNames()
        row = [F.lit(source.table).alias("table_name"), F.col("version"), F.col(columns[0]).cast("string").alias("record_key"), *_row_hashes(columns)]
        typed = [F.col(f.name).cast(f.dataType) for f in source.schema.fields]
        versions.append(bronze[source.table].select(F.lit(0).alias("version"), *typed).select(*row))
        if source.name in dates:
            number = F.array_position(F.array(*[F.lit(d) for d in dates[source.name]]), F.col("date")).cast("int")
            batches = source_lines(lines.withColumn("date", batch_date_of("file_path")).where("date is not null"), source.name, keep=("date",))
            versions.append(batches.withColumn("version", number).select(*row))
    tables = {s.table: dates.get(s.name, []) for s in SOURCES}
    dates_of = F.create_map(*[x for t, ds in tables.items() for x in (F.lit(t), F.array(*[F.lit(d) for d in ds]).cast("array<date>"))])
    own_dates = F.element_at(dates_of, F.col("table_name"))
    changes = record_changes(reduce(DataFrame.union, versions), F.size(own_dates))
    return changes.select("table_name", F.element_at(own_dates, F.col("version")).alias("batch_date"), "record_key", "change")
