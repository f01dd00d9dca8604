"""A bit table that tells which rows may have one of many keys, so that only those are shuffled.

The table is built by partial aggregation and has a fixed size, so it can always be
broadcast.  A row that it flags may still lack the key: an exact join must follow.
With very many keys it flags ever more rows and saves less, but loses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MB.  A hundred million keys flag a third of the other rows.
BITS = 1 << 28


def _place(key: str) -> Column:
    return F.pmod(F.col(key), F.lit(BITS))


def bit_table(keys: DataFrame, key: str) -> DataFrame:
    """The bits of all values of ``key``, a column of well-mixed 64-bit hashes, in parts."""
    place = _place(key)
    return keys.groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")
    )


def flagged(rows: DataFrame, key: str, table: DataFrame, flag: str = "possible") -> DataFrame:
    """``rows`` with a boolean column: false only where ``key`` is certainly not in the table."""
    place = _place(key)
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substr("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.expr("shiftright(_byte, _bit)").bitwiseAND(F.lit(1)) == 1
    joined = rows.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(table), "_part", "left")
    joined = joined.withColumn("_byte", byte).withColumn("_bit", (at % 8).cast("int"))
    return joined.select(*rows.columns, F.coalesce(bit, F.lit(False)).alias(flag))
