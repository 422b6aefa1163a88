"""Bitmaps of fixed size that tell tasks which 64-bit tokens may matter.

A bitmap stands in for a set that grows with the data: it never misses a member, and lets
others through at a rate that exact joins afterwards make up for.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 MB.
BITMAP_BITS = 1 << 24


def token_bitmap(tokens: DataFrame, token: str = "token") -> np.ndarray:
    """The bitmap of a column of tokens, put together by Spark in blocks of 4 KB."""
    bit = F.col(token).bitwiseAND(BITMAP_BITS - 1) + 1
    blocks = (tokens.where(F.col(token).isNotNull()).groupBy(F.bitmap_bucket_number(bit).alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for block, bits in blocks:
        bitmap[(block - 1) * 4096:block * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def flagged(bitmap: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Which tokens may be in the bitmap."""
    bit = tokens & np.uint64(BITMAP_BITS - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def possible_members(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Rows of df whose key may be among the members' keys, by column functions alone.

    The bitmap is a table of at most BITMAP_BITS / 64 rows, so it can be broadcast whatever the number of members.
    """
    def word(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_word", F.shiftright(F.col(key).bitwiseAND(BITMAP_BITS - 1), 6))
    place = F.col(key).bitwiseAND(63).cast("int")
    bits = word(members.select(key)).groupBy("_word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("_bits"))
    return word(df).join(F.broadcast(bits), "_word").where(F.getbit("_bits", place) == 1).drop("_word", "_bits")
