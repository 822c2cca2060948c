"""Thinning out wide rows ahead of a join, without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the filter: at most 4096 bitmaps of 4 KB, so 16 MB to broadcast whatever the input's size.
BITS = 1 << 27


def perhaps_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is among ``keys``, and a few others.

    A Bloom filter with one hash function.  No row with a listed key is lost, and
    null keys go, so an equi-join that follows gives the same result as on all
    rows, but shuffles only these.  The more keys, the more other rows pass: about
    one in a hundred with a million keys, most of them with several hundred million.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(BITS))
    marks = (keys.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bitmap")))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("marks.bitmap", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    found = (F.bitmap_bucket_number(slot) == F.col("marks.bucket")) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return rows.where(F.col(key).isNotNull()).join(F.broadcast(marks.alias("marks")), found, "left_semi")
