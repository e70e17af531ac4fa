"""Byte and message encodings for publishing records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import as_col


def length_prefixed(c: str | Column) -> Column:
    """4-byte big-endian byte length followed by the UTF-8 bytes; null encodes like ''."""
    raw = F.encode(F.coalesce(as_col(c), F.lit("")), "UTF-8")
    return F.concat(F.unhex(F.lpad(F.hex(F.octet_length(raw)), 8, "0")), raw)


def pack_fields(*cols: str | Column) -> Column:
    """Concatenate :func:`length_prefixed` encodings of each field."""
    return F.concat(*[length_prefixed(c) for c in cols])


def json_payload(**fields: str | Column) -> Column:
    """A JSON object text with the given string fields, in the given order."""
    return F.to_json(F.struct(*[as_col(v).alias(k) for k, v in fields.items()]))


def utf8_text(c: str | Column) -> Column:
    """Bytes as text, each invalid UTF-8 sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(as_col(c).cast("string"))


def utf8_bytes(c: str | Column) -> Column:
    return F.encode(as_col(c), "UTF-8")
