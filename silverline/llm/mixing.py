"""Mix sources to target weights by hash thresholds.

Each document has a fixed pseudo-random hash.  A source that should give a
share of its words takes the documents below a hash threshold.  The threshold
comes from a histogram of words by source and hash bucket; only the bucket in
which the budget runs out is split further, level by level.  Nothing is
sorted, and a source of any size is summed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

BUCKET_BITS = 12
LEVELS = 5


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3.0
) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and its ``target``.

    Sources in code-point order, NULL last, get the weights in turn.  They
    share the total size by weight, but none gets more than ``max_repeats``
    times its own size; the excess is shared among the others by weight.
    That is, a source's target is the smaller of its cap and ``level *
    weight``, with one level for all.  Sources are few next to documents: the
    window below sees one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = by_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources reach their caps in order of cap per weight.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # The first source whose own cap is above the level ends the capped ones; from there on the level only falls.
    levelled = ranked.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    )
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return levelled.select("source", "source_size", target.alias("target"))


def _narrow(cuts: DataFrame, documents: DataFrame, level: int) -> DataFrame:
    """Split each source's boundary bucket and move its cut to the part where the budget runs out."""
    shift = 64 - BUCKET_BITS * (level + 1)
    bucket = F.shiftrightunsigned("hash", shift)
    inside = documents.join(cuts.select("source", "prefix"), documents["source"].eqNullSafe(cuts["source"])).select(
        documents["source"], "size", bucket.alias("bucket"), "prefix"
    )
    if level:
        inside = inside.where(F.shiftrightunsigned("bucket", BUCKET_BITS) == F.col("prefix"))
    histogram = inside.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    ordered = Window.partitionBy("source").orderBy("bucket")
    running = histogram.withColumn("upto", F.sum("size").over(ordered)).withColumn("before", F.col("upto") - F.col("size"))
    left = cuts.select(F.col("source").alias("s"), "budget", "source_size", "target", "repeats")
    # The last bucket that starts within the budget holds the cut.
    return (
        running.join(left, F.col("source").eqNullSafe(F.col("s")))
        .where(F.col("before") <= F.col("budget"))
        .groupBy("s", "budget", "source_size", "target", "repeats")
        .agg(F.max(F.struct("bucket", "before", "size")).alias("last"))
        .select(
            F.col("s").alias("source"), "source_size", "target", "repeats",
            F.col("last.bucket").alias("prefix"),
            (F.col("budget") - F.col("last.before")).alias("budget"),
            F.col("last.size").alias("bucket_size"),
        )
    )


def mix_cuts(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """What the mix takes of every source, as one row per source for :func:`with_repeats`.

    ``sizes`` has a ``source``, a ``size`` in words and a ``hash`` per document.
    """
    docs = sizes.select("source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.coalesce("hash", F.lit(0)).cast("long").alias("hash"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    cuts = source_targets(docs, weights, max_repeats).withColumns({"repeats": whole, "prefix": F.lit(0).cast("long")})
    cuts = stored(cuts.withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size")), "mix-targets")
    for level in range(LEVELS):
        cuts = stored(_narrow(cuts, docs, level), "mix-cuts")
    # The last bucket is taken if that brings the source nearer to its target.
    limit = F.when(F.col("budget") * 2 >= F.col("bucket_size"), F.col("prefix")).otherwise(F.col("prefix") - 1)
    return cuts.select(
        F.col("source").alias("__source"), F.col("source_size").alias("__source_size"), F.col("target").alias("__target"),
        F.col("repeats").alias("__whole"), limit.alias("__limit"),
    )


def with_repeats(docs: DataFrame, cuts: DataFrame, hashed: Column) -> DataFrame:
    """Add ``repeats``, how often the mix takes each document, and the columns of its source in ``cuts``.

    ``hashed`` is the hash that ``cuts`` were made with.  The documents are not
    shuffled: sources are few, so their cuts are small enough to broadcast.
    """
    once_more = F.shiftrightunsigned(F.coalesce(hashed, F.lit(0)).cast("long"), 64 - BUCKET_BITS * LEVELS) <= F.col("__limit")
    joined = docs.join(cuts, F.col("source").eqNullSafe(F.col("__source")))
    return joined.withColumn("repeats", (F.col("__whole") + F.when(once_more, 1).otherwise(0)).cast("long"))


def mix_sources(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 3.0
) -> DataFrame:
    """How often the mix takes each document: adds ``source_size``, ``target`` and ``repeats``.

    ``sizes`` has a ``source``, a ``size`` in words and a ``hash`` that is
    fixed per document, so reruns agree; its other columns are kept, except
    the three added ones, which are replaced.  A source's documents are all
    taken ``floor(target / source_size)`` times, and those below its hash
    threshold once more.  The taken words differ from the target by at most
    half of the one document at the threshold (or of a group of documents with
    equal hashes, which are taken together).  Rows without a source form a
    source of their own; NULL sizes and hashes count as 0.
    """
    docs = sizes.drop("source_size", "target", "repeats").withColumns(
        {"size": F.coalesce("size", F.lit(0)).cast("long"), "hash": F.coalesce("hash", F.lit(0)).cast("long")}
    )
    taken = with_repeats(docs, mix_cuts(docs, weights, max_repeats), F.col("hash"))
    return taken.withColumnsRenamed({"__source_size": "source_size", "__target": "target"}).drop("__source", "__whole", "__limit")
