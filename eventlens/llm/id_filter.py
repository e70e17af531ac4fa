"""A filter of fixed size that tells most rows without a listed id apart before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
"""Bits of the filter: 8 MB, however many ids it holds. With very many ids more rows pass, none is missed."""


def split_by_ids(df: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` may be among ``ids`` (a table of one column), and those where it is not.

    Ids are hashed to bits, kept in blocks of 4 KB; each row meets the one block of its own
    hash. Rows with a null are among the latter. Columns of any name are kept.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(BITS)) + 1
    (name,) = ids.columns
    held = ids.where(F.col(name).isNotNull()).select(place(F.col(name)).alias("place"))
    blocks = held.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    rows = df.select(F.struct("*").alias("row"), place(F.col(f"`{column}`")).alias("place"))
    met = rows.join(F.broadcast(blocks), F.bitmap_bucket_number("place") == F.col("block"), "left")
    at = F.bitmap_bit_position("place").cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int"))
    among = F.col(f"row.`{column}`").isNotNull() & F.coalesce(bit > 0, F.lit(False))
    return met.where(among).select("row.*"), met.where(~among).select("row.*")
