"""Remove boilerplate: lines that many different sites share.

The number of distinct sites of each line is estimated with one HyperLogLog
sketch per line hash; sketches merge by aggregation, so a line found in a
third of all documents costs one small sketch per task.  Only lines whose
estimate is near the threshold get an exact distinct count.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..operators.joins import aggregate_for_join
from ..session import stored

# Few enough to catch boilerplate on some of the sites only, more than copies of one page usually reach.
MIN_SITES = 5
SKETCH_BITS = 10
# Estimates this many standard errors around the threshold are counted exactly.
ERRORS = 4


def _line_rows(docs: DataFrame) -> DataFrame:
    """One row per line that is not blank: document key, position, hash and site."""
    lines = F.posexplode(F.split("text", "\n", -1)).alias("pos", "line")
    line = F.btrim("line", F.lit(" \t\n\v\f\r"))
    return (
        docs.select("doc_key", "doc_id", "site", lines)
        .where(line != "")
        .select("doc_key", "doc_id", "site", "pos", F.xxhash64(line).alias("hash"))
    )


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The hashes of lines on ``min_sites`` or more sites, with the first place of each.

    Output: ``hash``, ``n_sites`` (exact near the threshold, else estimated)
    and ``first``, the smallest (doc_id, doc_key, pos) that holds the line.
    """
    margin = ERRORS * 1.04 / math.sqrt(2**SKETCH_BITS)
    sketched = lines.groupBy("hash").agg(
        F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"),
        F.min(F.struct("doc_id", "doc_key", "pos")).alias("first"),
    )
    likely = stored(
        sketched.select("hash", "first", F.hll_sketch_estimate("sketch").alias("estimate")).where(
            F.col("estimate") >= min_sites * (1 - margin)
        ),
        "shared-lines",
    )
    near = likely.where(F.col("estimate") <= min_sites * (1 + margin)).select("hash")
    exact = lines.select("hash", "site").join(near, "hash", "left_semi").distinct().groupBy("hash").agg(
        F.count(F.lit(1)).alias("exact")
    )
    counted = likely.join(exact, "hash", "left").withColumn("n_sites", F.coalesce("exact", "estimate"))
    return counted.where(F.col("n_sites") >= min_sites).select("hash", "n_sites", "first")


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, positions: pd.Series) -> pd.Series:
    def cut(value: str | None, drop) -> str | None:
        if value is None:
            return None
        gone = set(drop)
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)

    return pd.Series([cut(t, p) for t, p in zip(text, positions, strict=True)], dtype=object)


def drop_shared_lines(
    docs: DataFrame, site: Column, min_sites: int = MIN_SITES, count: str | None = "n_removed_lines"
) -> DataFrame:
    """Take lines found on ``min_sites`` or more different sites out of all documents but one.

    ``docs`` needs ``doc_id`` and ``text``; every row and column is kept, with
    the shared lines cut from ``text`` and their number in the column named
    ``count`` (none: no such column).  The copy in the document with the smallest
    ``doc_id`` stays, so nothing is lost from the corpus as a whole.  Lines
    are compared without surrounding white space; blank lines are never cut.
    Rows without a site count as one site.  NULL texts stay NULL and lose
    nothing; repeated rows are treated alike.
    """
    key = F.xxhash64("doc_id", "text")
    source = docs.select("doc_id", "text", F.coalesce(site.cast("string"), F.lit("")).alias("site")).where("text is not null")
    lines = _line_rows(source.withColumn("doc_key", key))
    shared = stored(shared_lines(lines, min_sites), "boilerplate")
    is_first = (F.col("pos") == F.col("first.pos")) & F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("doc_key") == F.col("first.doc_key")
    )
    cuts = aggregate_for_join(
        lines.join(shared, "hash").where(~is_first), "doc_key", F.collect_set("pos").alias("__cut")
    )
    kept = docs.drop(count) if count else docs
    joined = kept.withColumn("__key", key).join(cuts.withColumnRenamed("doc_key", "__key"), "__key", "left")
    text = F.when(F.col("__cut").isNull(), F.col("text")).otherwise(
        _without_lines(F.when(F.col("__cut").isNotNull(), F.col("text")), F.coalesce("__cut", F.array().cast("array<int>")))
    )
    removed = F.coalesce(F.size("__cut"), F.lit(0)).cast("long")
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in kept.columns]
    return joined.select(*columns, *[removed.alias(count)] if count else [])
