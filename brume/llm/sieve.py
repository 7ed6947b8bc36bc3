"""A filter of fixed size that drops most rows whose id isn't wanted, before they are exchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one of Spark's bitmaps, and how many bitmaps there are: 8 MB in all, however many ids are wanted.
_BITS = 1 << 15
_BITMAPS = 1 << 11


def sieve(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` isn't among that of ``wanted``.

    No wanted row is lost. Some others stay, the more the larger ``wanted`` is, so an exact join must follow.
    """
    def split(id: Column) -> tuple[Column, Column]:
        number = F.pmod(F.xxhash64(id), F.lit(_BITS * _BITMAPS))
        return F.floor(number / _BITS), number % _BITS

    of, bit = split(wanted[column])
    maps = wanted.select(of.alias("map"), bit.alias("bit")).groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits"))
    at, bit = split(rows[column])
    byte = F.conv(F.hex(F.substr(maps["bits"], F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    masks = F.array(*(F.lit(1 << i) for i in range(8)))
    held = byte.bitwiseAND(F.get(masks, (bit % 8).cast("int"))) != 0
    return rows.join(F.broadcast(maps), (at == maps["map"]) & held, "left_semi")
