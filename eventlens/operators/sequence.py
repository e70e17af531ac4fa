"""Per-key ordered computations that never sort one key's whole history in one task.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one
task, so a single busy account (a crawler, a hot card) becomes one huge sort.
The helpers here split a key into pieces and stitch the pieces back together:

* :func:`with_position` ranks rows inside ``(key, time bucket)`` partitions and
  adds the counts of earlier buckets, which come from a table of one row per key
  and bucket (its size is bounded by the time span, not by the row count).
* :func:`with_halo` cuts each key's sequence into fixed-size chunks and copies the
  last ``k`` rows of a chunk into the next one, so any frame of ``k`` preceding
  rows (``lag``, moving aggregates, adjacent-event patterns) is complete inside a
  chunk.
* :func:`with_time_halo` does the same for frames bounded by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one key are ranked inside buckets of this many milliseconds.
DEFAULT_BUCKET_MS = 60_000
# Each key's ordered sequence is processed in chunks of at most this many rows.
DEFAULT_CHUNK_ROWS = 1_000_000

CHUNK = "_chunk"
HALO = "_halo"


def time_bucket(ts_ms: str | Column, bucket_ms: int) -> Column:
    """Integer index of the epoch-aligned bucket holding ``ts_ms`` (floor division)."""
    t = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return ((t - F.pmod(t, F.lit(bucket_ms))) / F.lit(bucket_ms)).cast("long")


def in_parts(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in as many parts as
    ``spark.sql.shuffle.partitions`` says. Without a number Spark merges parts up to a size
    in bytes, which for rows of a few numbers is millions of them to sort in one task."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts_ms: str,
    out: str = "seq",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    distinct: bool = False,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key in ``order``.

    ``order`` must start with ``ts_ms`` and be a total order within a key. Rows are
    numbered inside ``(key, bucket)``; each bucket's offset is the number of the
    key's rows in earlier buckets.

    With ``distinct``, repeated rows are removed first. Repeats share key and time, so
    they meet in the same ``(key, bucket)`` partition: removing them there reuses the
    numbering's shuffle instead of adding one (``df`` must hold a row identity).
    """
    keys = list(keys)
    b = "_b"
    d = in_parts(df.withColumn(b, time_bucket(ts_ms, bucket_ms)), *keys, b)
    if distinct:
        d = d.dropDuplicates()
    local = Window.partitionBy(*keys, b).orderBy(*order)
    d = d.withColumn("_lrn", F.row_number().over(local))
    by_key = Window.partitionBy(*keys) if keys else Window
    earlier = by_key.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    # The bucket sizes come from the numbered rows themselves: they are already
    # partitioned by (key, bucket), so this needs no second scan or shuffle of them.
    offsets = (
        d.groupBy(*keys, b)
        .agg(F.max("_lrn").alias("_n"))
        .select(*keys, b, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    )
    return (
        d.join(offsets, [*keys, b])
        .withColumn(out, (F.col("_off") + F.col("_lrn")).cast("long"))
        .drop(b, "_lrn", "_off")
    )


def with_halo(
    df: DataFrame, keys: Sequence[str], seq: str, k: int, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Add ``_chunk`` and ``_halo``; rows whose next ``k`` successors start a new chunk
    are copied into that chunk with ``_halo = true``.

    Window with ``partitionBy(*keys, "_chunk").orderBy(seq)`` (see :func:`chunk_window`),
    then :func:`drop_halo`.
    """
    if k >= chunk_rows:
        raise ValueError("chunk_rows must exceed the frame length")
    pos = F.col(seq) - 1
    own = F.floor(pos / F.lit(chunk_rows)).cast("long")
    tail = F.pmod(pos, F.lit(chunk_rows)) >= chunk_rows - k
    # One pass: a row in the last k of its chunk is emitted a second time for the next chunk.
    d = df.withColumn("_own", own).withColumn(
        CHUNK, F.explode(F.when(tail, F.array(F.col("_own"), F.col("_own") + 1)).otherwise(F.array(F.col("_own"))))
    )
    return in_parts(d.withColumn(HALO, F.col(CHUNK) != F.col("_own")).drop("_own"), *keys, CHUNK)


def chunk_window(keys: Sequence[str], seq: str):
    return Window.partitionBy(*keys, CHUNK).orderBy(seq)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(HALO)).drop(CHUNK, HALO)


def with_time_halo(df: DataFrame, ts_ms: str, span_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``_chunk`` (time bucket) and ``_halo``; each row is also copied into every
    later bucket whose start lies within ``span_ms`` after it, so a frame of
    ``[t - span_ms, t]`` is complete inside the row's bucket."""
    last = time_bucket(F.col(ts_ms) + span_ms, bucket_ms)
    d = df.withColumn("_own", time_bucket(ts_ms, bucket_ms))
    d = d.withColumn(CHUNK, F.explode(F.sequence(F.col("_own"), last)))
    return d.withColumn(HALO, F.col(CHUNK) != F.col("_own")).drop("_own")


def with_time_halo_ahead(df: DataFrame, ts_ms: str, span_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Like :func:`with_time_halo` but for frames looking forward: each row is also
    copied into every earlier bucket whose end lies within ``span_ms`` before it."""
    first = time_bucket(F.col(ts_ms) - span_ms, bucket_ms)
    d = df.withColumn("_own", time_bucket(ts_ms, bucket_ms))
    d = d.withColumn(CHUNK, F.explode(F.sequence(first, F.col("_own"))))
    return d.withColumn(HALO, F.col(CHUNK) != F.col("_own")).drop("_own")


def carried_max(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    value: Column,
) -> DataFrame:
    """Per ``(keys, bucket)``: ``_carry``, the maximum of ``value`` over the key's rows
    in strictly earlier buckets. One output row per key and bucket."""
    keys = list(keys)
    by_key = Window.partitionBy(*keys) if keys else Window
    earlier = by_key.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.groupBy(*keys, bucket)
        .agg(F.max(value).alias("_bmax"))
        .select(*keys, bucket, F.max("_bmax").over(earlier).alias("_carry"))
    )
