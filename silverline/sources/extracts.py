"""Extract lines of the landing folder: their path parts, selection and typing.

A landed extract file is ``landing/<system>/<source>/<batch date>/<name>.csv``;
its lines arrive as rows ``(file_path, line_no, line, landed_at)``, line 1
being the header.  Everything here is a narrow projection or filter, except
:func:`latest_batch_lines`, which aggregates the newest batch date of each
source (one row per source, so the joined side has a fixed size bound).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.fields import coerced_columns, line_warnings, split_fields
from ..functions.text import ColumnOrName, _col
from ..schemas import SOURCE_BY_NAME, SOURCES


def path_part(path: ColumnOrName, position: int) -> Column:
    """The 1-based ``position``-th '/'-separated segment of a path."""
    return F.get(F.split(_col(path), "/", -1), position - 1)


def source_of(path: ColumnOrName) -> Column:
    """The source folder of a landed file (the third path segment)."""
    return path_part(path, 3)


def batch_date_of(path: ColumnOrName) -> Column:
    """The batch date of a landed file (the fourth path segment), as a date."""
    return F.try_to_date(path_part(path, 4), "yyyy-MM-dd")


def data_lines(lines: DataFrame, source: str | None = None) -> DataFrame:
    """Lines after each file's header, optionally of one source only."""
    out = lines.where(F.col("line_no") > 1)
    if source is not None:
        out = out.where(source_of("file_path") == source)
    return out


def coerce_lines(lines: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each line at its commas and bind the fields to ``schema`` by position.

    ``keep`` names input columns carried in front of the typed fields.
    """
    # Splitting in a step of its own keeps it to once per line, not once per use.
    split = lines.select(*keep, split_fields("line").alias("__fields"))
    return split.select(*keep, *coerced_columns("__fields", schema))


def source_lines(lines: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """All data lines of one source, every batch, typed with its bronze columns."""
    return coerce_lines(data_lines(lines, source), SOURCE_BY_NAME[source].schema, keep)


def latest_batch_lines(lines: DataFrame, source: str) -> DataFrame:
    """The data lines of ``source`` whose batch is the newest batch of that source.

    A newest file with nothing but its header is still the newest batch and
    gives no lines.  The newest batch date is a global aggregate (a single row), so it is
    joined back with a broadcast of a one-row side.
    """
    mine = data_lines(lines, source).withColumn("__batch", batch_date_of("file_path"))
    files = lines.where(source_of("file_path") == source)
    newest = files.agg(F.max(batch_date_of("file_path")).alias("__newest"))
    return (
        mine.join(F.broadcast(newest), F.col("__batch") == F.col("__newest"), "inner")
        .drop("__batch", "__newest")
    )


def bronze_rows(lines: DataFrame, source: str) -> DataFrame:
    """The bronze table contents a reload from the newest batch of ``source`` gives."""
    return coerce_lines(latest_batch_lines(lines, source), SOURCE_BY_NAME[source].schema)


def load_warnings(lines: DataFrame) -> DataFrame:
    """Every field the raw load alters or fills, one row per line and field.

    Each data line is split and checked against its own source's bronze
    columns (the source being the path's third segment).  One projection
    picks the source's checks per line, so the lines are read once, with no
    shuffle; lines of an unknown source give no rows.
    """
    split = data_lines(lines).select(
        "file_path", "line_no", source_of("file_path").alias("source"), split_fields("line").alias("fields")
    )
    source = F.col("source")
    warnings = None
    for src in SOURCES:
        checked = line_warnings("fields", src.schema)
        warnings = (F.when(source == src.name, checked) if warnings is None
                    else warnings.when(source == src.name, checked))
    return (
        split.select("file_path", "line_no", F.explode(warnings).alias("w"))
        .select("file_path", "line_no", "w.field_no", "w.column_name", "w.reason", "w.raw_value")
    )


def _after_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop the first line of every file: the first row of the block that starts the file.

    A large file is read as several blocks, each whole within one task.
    """
    last = ""
    for rows in batches:
        if len(rows):
            opened = rows["path"].where(rows["start"] == 0, "")
            header = (opened != "") & (opened != opened.shift(fill_value=last))
            last = opened.iloc[-1]
            yield rows.loc[~header, ["path", "line"]]


def scan_delimited(spark, path: str, columns: list[str], base: str | None = None) -> DataFrame:
    """Read comma-separated files by position as untyped text fields.

    ``path`` names files, a pattern of them, or a folder that is read with all
    its subfolders; an empty folder gives no rows.
    One header line per file is skipped; quotes are ordinary characters; a
    final carriage return is dropped before splitting.  Field i is the i-th
    piece exactly ('' when blank, NULL when the line is shorter); pieces past
    the last column are ignored.  ``file_path`` is the file's path, relative
    to ``base`` when given.

    Lines are read as plain text and split with the same expression the typed
    loads use, so blank and missing fields stay distinct and blank lines are
    kept; the CSV reader would merge the former and skip the latter.
    """
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )
    raw = lines.mapInPandas(_after_headers, "path string, line string")
    file_path = F.col("path")
    if base is not None:
        prefix = base.rstrip("/") + "/"
        file_path = F.regexp_replace(file_path, "^.*?" + _escape(prefix), "")
    fields = split_fields("line")
    return raw.select(
        file_path.alias("file_path"),
        *[F.get(fields, i).alias(c) for i, c in enumerate(columns)],
    )


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in ".^$*+?{}[]\\|()" else ch)
    return "".join(out)
