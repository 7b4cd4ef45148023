"""A blocked Bloom filter as a small table: one row per 256-bit block, four 64-bit lanes each.

A key sets and tests bits of a single block, so testing is a broadcast join on
the block number.  The number of blocks follows the number of keys up to a
maximum, which bounds what is broadcast; more keys only raise the share of
false positives, and callers remove those by an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

# 40 MB of bits and block numbers, enough for 16 million keys at under 1% of false positives.
MAX_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 16
_LANES = [f"__lane{i}" for i in range(4)]


def _bits(key: Column) -> list[Column]:
    """One bit in each of the block's lanes."""
    hashed, one = F.xxhash64(key, F.lit("bits")), F.lit(1).cast("long")
    places = [F.shiftrightunsigned(hashed, 6 * lane).bitwiseAND(F.lit(63)).cast("int") for lane in range(len(_LANES))]
    return [F.call_function("shiftleft", one, place) for place in places]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def flag_possible(df: DataFrame, key: Column, keys: DataFrame, name: str, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Add a boolean column ``name``: false only where ``key`` is surely not in the one column of ``keys``.

    ``keys`` is read twice, so it should be a stored table.  NULL keys are never possible.
    """
    blocks = max(1, min(max_blocks, keys.count() // KEYS_PER_BLOCK))
    listed = F.col(keys.columns[0])
    lanes = [F.bit_or(bit).alias(lane) for lane, bit in zip(_LANES, _bits(listed), strict=True)]
    table = stored(keys.where(listed.isNotNull()).groupBy(_block(listed, blocks).alias("__block")).agg(*lanes), "bloom")
    tested = df.join(F.broadcast(table), F.when(key.isNotNull(), _block(key, blocks)) == F.col("__block"), "left")
    hit = F.col("__block").isNotNull()
    for lane, bit in zip(_LANES, _bits(key), strict=True):
        hit = hit & (F.col(lane).bitwiseAND(bit) == bit)
    return tested.withColumn(name, hit).drop("__block", *_LANES)
