"""Text expressions: the project's split rules, code-point lengths, the 32-bit string hash."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import as_col, render_with_fraction


def split_fields(c: str | Column, sep: str) -> Column:
    """Split at every ``sep`` like Java's ``String.split``: trailing empty pieces are
    dropped (a value made only of separators gives none), earlier empty pieces stay.
    Null input gives null."""
    s = as_col(c)
    q = re.escape(sep)
    trimmed = F.regexp_replace(s, f"(?:{q})+$", "")
    return F.when(s.isNull(), F.lit(None)).when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, q)
    )


def words(c: str | Column) -> Column:
    """Maximal runs of characters that are neither blank nor tab; null and empty give none."""
    s = as_col(c)
    return F.filter(F.split(F.coalesce(s, F.lit("")), "[ \t]+"), lambda w: w != "")


def code_points(c: str | Column) -> Column:
    """Length in Unicode code points (Spark counts characters, not bytes or UTF-16 units)."""
    return F.char_length(as_col(c))


def string_hash(c: str | Column) -> Column:
    """The JVM's 32-bit ``String.hashCode``: ``h = 31 * h + unit`` over UTF-16 code
    units, wrapping modulo 2^32 and read as a signed integer. Null gives null."""
    s = as_col(c)
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit(".{4}"), F.lit(0))

    def step(h, unit):
        return F.pmod(h * 31 + F.conv(unit, 16, 10).cast("bigint"), F.lit(4294967296))

    folded = F.aggregate(units, F.lit(0).cast("bigint"), step)
    signed = F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded)
    return F.when(s.isNull(), F.lit(None)).when(s == "", F.lit(0)).otherwise(signed).cast("int")


# The same hash as a SQL function body, so it can be registered by name.
STRING_HASH_SQL = """
CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 0 ELSE CAST(aggregate(
  regexp_extract_all(hex(encode(s, 'UTF-16BE')), '.{4}', 0), 0L,
  (h, unit) -> pmod(h * 31 + CAST(conv(unit, 16, 10) AS BIGINT), 4294967296L),
  h -> CASE WHEN h >= 2147483648L THEN h - 4294967296L ELSE h END) AS INT) END
"""


def register_string_hash(spark: SparkSession, name: str = "string_hash") -> str:
    """Register the hash as a temporary SQL function; it runs as a native expression."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {STRING_HASH_SQL}")
    return name


def click_record(user: str | Column, url: str | Column, ts_ms: str | Column) -> Column:
    """The one-line text form of a click: ``Click{user='U', url='P', timeStamp=T}``."""
    return F.concat(
        F.lit("Click{user='"),
        F.coalesce(as_col(user), F.lit("null")),
        F.lit("', url='"),
        F.coalesce(as_col(url), F.lit("null")),
        F.lit("', timeStamp="),
        render_with_fraction(ts_ms),
        F.lit("}"),
    )


def folded_status(c: str | Column) -> Column:
    """Status with surrounding blanks removed and case folded; null stays null."""
    return F.lower(F.trim(as_col(c)))
