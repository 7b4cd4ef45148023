"""SimHash near-duplicates with covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority of its shingles' hashes.
Fingerprints within the radius are found through a fixed family of bit masks
with a guarantee: any two fingerprints that differ in at most ``radius`` bits
agree under at least one mask, so no pair is missed by chance.  Equal
fingerprints are merged first, and documents follow their fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import linked_components
from ..operators.joins import aggregate_for_join
from ..session import stored
from .text import is_listed_document, utf8

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 when it has no word.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text
    with fewer words than a shingle is one shingle.  A bit is set when more
    than half of the shingle hashes (XXH64, seed 42) have it.
    """
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*[words[k:] for k in range(shingle_words)], strict=False) if len(words) >= shingle_words else [words]
    digests = b"".join([xxh64_digest(gram, SEED) for gram in map(b" ".join, grams)])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[start : start + BLOCK], axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (both long) of every document."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), of_texts(utf8(F.col("text"))).alias("fingerprint"))


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks such that any two values differing in at most ``radius`` bits agree under one of them.

    Every bit position gets a nonzero vector of ``radius + 1`` binary digits.
    The mask of a vector v keeps the positions whose vector has an odd
    product with v.  The vectors of up to ``radius`` differing positions leave
    some nonzero v with even products only: its mask ignores all of them.
    """
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << i for i in range(bits) if ((i % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits of each other.

    Fingerprints that meet under some mask are candidates.  Among these,
    nobody compares all pairs: each fingerprint visits the values reached by
    flipping half of the radius in the bits that the mask ignores.  Two
    fingerprints within the radius visit a common value, and a value has few
    possible visitors, so the work grows with the number of fingerprints even
    when thousands of near copies share a mask's bucket.
    """
    masks = covering_masks(radius)
    near, far = radius // 2, radius - radius // 2
    keyed = distinct.select(
        "fingerprint",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for i, m in enumerate(masks)
        ])).alias("k"),
    ).select("fingerprint", "k.mask", "k.key")
    crowded = aggregate_for_join(keyed, ["mask", "key"], F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    candidates = keyed.join(crowded, ["mask", "key"])

    def flips(mask: int) -> list[tuple[int, int]]:
        free = [i for i in range(BITS) if not mask >> i & 1]
        return [
            (_signed(sum(1 << i for i in chosen)), size)
            for size in range(far + 1)
            for chosen in combinations(free, size)
        ]

    moves = F.array(*[
        F.array(*[F.struct(F.lit(flip).alias("flip"), F.lit(size).alias("size")) for flip, size in flips(mask)])
        for mask in masks
    ])
    visits = candidates.select("fingerprint", F.explode(F.get(moves, F.col("mask"))).alias("move")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("move.flip")).alias("value"), (F.col("move.size") <= near).alias("near")
    )
    # The masks overlap, so a fingerprint may visit a value more than once.
    visitors = visits.groupBy("value").agg(
        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("all")
    )
    links = visitors.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b"))
    return links.where("a != b").distinct()


def _grouped_rows(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and its smallest ``doc_id`` as ``component_id``, per row."""
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = aggregate_for_join(marked, "fingerprint", F.min("doc_id").alias("first_id"))
    links = stored(fingerprint_links(nodes.select("fingerprint"), max_distance), "fingerprint-links")
    groups = linked_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("component_id", "fingerprint"))
    smallest = aggregate_for_join(grouped, "group", F.min("first_id").alias("component_id"))
    classes = stored(grouped.drop("component_id").join(smallest, "group").select("fingerprint", "group", "component_id"), "classes")
    return marked.join(classes, "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits, and links chain; ``component_id`` is the smallest
    ``doc_id`` reachable.  Texts without a word (NULL, empty, blank) share
    the fingerprint zero.  Rows with a NULL ``doc_id`` get a component only
    through the others; repeated rows stay repeated.
    """
    return _grouped_rows(docs, shingle_words, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Exactly one row of each near-duplicate group, all columns kept.

    It is a row with the group's smallest ``doc_id``; one without a ``doc_id``
    stays only if the whole group has none.  Different texts that share a
    ``doc_id`` are judged apart.
    """
    rows = _grouped_rows(docs, shingle_words, max_distance)
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept = aggregate_for_join(rows.where(is_first), "group", F.min("text_hash").alias("kept_hash"))
    texts = rows.groupBy("group", "component_id", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n")).join(kept, "group")
    is_kept = is_first & (F.col("text_hash") == F.col("kept_hash"))
    listed = texts.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__text_hash"), is_kept.alias("kept"), "n")
    changed = stored(listed.where("not kept or n > 1"), "near-duplicates")
    repeated = docs.join(changed.where("kept"), is_listed_document(), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(changed, is_listed_document(), "left_anti").union(repeated)
