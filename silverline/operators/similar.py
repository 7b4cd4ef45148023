"""Find records that probably describe the same person: a similarity join on the letters of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def letter_pairs(*names: str) -> Column:
    """The distinct pairs of adjacent characters in lower-cased names with a space around each; none for NULL and ''."""

    def pairs(name: str) -> Column:
        padded = F.concat(F.lit(" "), F.lower(name), F.lit(" "))
        places = F.sequence(F.lit(1), F.char_length(padded) - 1)
        return F.when(F.col(name) != "", F.transform(places, lambda i: F.substring(padded, i, F.lit(2)))).otherwise(F.array())

    return F.array_distinct(F.concat(*[F.coalesce(pairs(n), F.array().cast("array<string>")) for n in names]))


def similar_records(records: DataFrame, key: str, same: str, names: tuple[str, ...], least: float = 0.5) -> DataFrame:
    """Pairs of records that agree in ``same`` and whose names share at least ``least`` of their letter pairs.

    Output: ``<key>_a`` (the smaller key), ``<key>_b``, ``same`` and ``similarity``,
    the shared letter pairs divided by all distinct ones of both records.
    Records without letter pairs or with NULL in ``same`` match nobody.

    Two sets that similar must share one of each other's rarest members: of
    ``n`` pairs sorted from rare to common, all but the last ``least * n`` (rounded up) and one
    more.  Only these are joined, so common letters never bring records together.
    """
    known = records.where(F.col(same).isNotNull()).select(key, same, letter_pairs(*names).alias("pairs")).where(F.size("pairs") > 0)
    each = known.select(key, same, F.explode("pairs").alias("pair"))
    # There are no more distinct pairs than letters squared.
    often = each.groupBy("pair").agg(F.count(F.lit(1)).alias("often"))
    sorted_pairs = F.array_sort(F.collect_list(F.struct("often", "pair")))
    ranked = each.join(often, "pair").groupBy(key, same).agg(sorted_pairs["pair"].alias("pairs"))
    n = F.size("pairs")
    rare = F.slice("pairs", F.lit(1), n - F.ceil(n * F.lit(least)).cast("int") + 1)
    listed = ranked.select(key, same, "pairs", rare.alias("rare"), F.explode(rare).alias("pair"))
    a, b = (
        listed.select(F.col(key).alias(f"{key}_{s}"), same, "pair", F.col("pairs").alias(f"pairs_{s}"), F.col("rare").alias(f"rare_{s}")) for s in "ab"
    )
    sizes = F.size("pairs_a"), F.size("pairs_b")
    shared = F.size(F.array_intersect("pairs_a", "pairs_b"))
    met = a.join(b, [same, "pair"]).where(
        (F.col(f"{key}_a") < F.col(f"{key}_b"))
        & (F.least(*sizes) >= F.greatest(*sizes) * F.lit(least))
        # Records that share several rare pairs meet at the first of them only.
        & (F.get(F.array_intersect("rare_a", "rare_b"), F.lit(0)) == F.col("pair"))
    )
    similarity = shared / (sizes[0] + sizes[1] - shared)
    return met.select(f"{key}_a", f"{key}_b", same, similarity.alias("similarity")).where(F.col("similarity") >= least)
