"""Event-time windows: tumbling, hopping, cumulating and session windows, PV/UV and top-N.

All functions work on batch and streaming DataFrames unless noted. Windows are
``[start, end)`` and aligned to the epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.sequence import CHUNK, DEFAULT_BUCKET_MS, HALO, carried_max, in_parts, with_time_halo


def seconds(n: float) -> str:
    return f"{int(n * 1000)} milliseconds"


def windowed(df: DataFrame, ts: str, size_s: float, slide_s: float | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (one row per window the event falls in)."""
    w = F.window(ts, seconds(size_s), seconds(slide_s)) if slide_s else F.window(ts, seconds(size_s))
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")
    ).drop("_w")


def window_counts(
    df: DataFrame, keys: Sequence[str], ts: str, size_s: float, slide_s: float | None = None
) -> DataFrame:
    """Rows per key and window: ``keys, window_start, window_end, cnt``."""
    w = F.window(ts, seconds(size_s), seconds(slide_s)) if slide_s else F.window(ts, seconds(size_s))
    return df.groupBy(*keys, w.alias("w")).agg(F.count(F.lit(1)).alias("cnt")).select(
        *keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"
    )


def cumulate_counts(df: DataFrame, keys: Sequence[str], ts_ms: str, step_ms: int, size_ms: int) -> DataFrame:
    """Cumulating windows: outer windows ``[S, S + size)``, reported at every step end
    ``S + step, S + 2 step, ...``; each step counts the rows from ``S`` up to its end.
    A row contributes to its own step and every later step of its outer window."""
    t = F.col(ts_ms)
    start = t - F.pmod(t, F.lit(size_ms))
    first_end = start + (((t - start) / step_ms).cast("long") + 1) * step_ms
    steps = F.explode(F.sequence(first_end, start + size_ms, F.lit(step_ms)))
    return (
        df.select(*keys, start.alias("_s"), steps.alias("_e"))
        .groupBy(*keys, "_s", "_e")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            *keys,
            F.timestamp_millis("_s").alias("window_start"),
            F.timestamp_millis("_e").alias("window_end"),
            "cnt",
        )
    )


def session_ids(
    df: DataFrame, key: str, ts_ms: str, gap_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS, out: str = "session_start_ms",
    distinct: bool = False,
) -> DataFrame:
    """Tag every row with the start time of its gap session (batch): a row starts a
    session when the previous row of the key is more than ``gap_ms`` earlier.

    Whether a row starts a session only depends on rows at most ``gap_ms`` before it,
    so rows are processed in time buckets with a halo of the preceding ``gap_ms``; the
    start a row belongs to is carried across buckets through a table of one row per
    key and bucket. No key is ever sorted in one task.

    With ``distinct``, repeated rows (``df`` must hold a row identity) are removed
    inside the (key, bucket) partitions the session window needs anyway.
    """
    bucket_ms = max(bucket_ms, gap_ms)
    d = in_parts(with_time_halo(df, ts_ms, gap_ms, bucket_ms), key, CHUNK)
    if distinct:
        d = d.dropDuplicates()
    w = Window.partitionBy(key, CHUNK).orderBy(ts_ms)
    prev = F.lag(ts_ms).over(w)
    d = d.withColumn("_start", F.when(~F.col(HALO) & (prev.isNull() | (F.col(ts_ms) - prev > gap_ms)), F.col(ts_ms)))
    d = d.filter(~F.col(HALO)).withColumn(
        "_open", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    carry = carried_max(d, [key], CHUNK, F.col("_start"))
    return (
        d.join(carry, [key, CHUNK])
        .withColumn(out, F.coalesce("_open", "_carry"))
        .drop(CHUNK, HALO, "_start", "_open", "_carry")
    )


def sessions(
    df: DataFrame, key: str, ts_ms: str, gap_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS, distinct: bool = False
) -> DataFrame:
    """Gap sessions per key (batch): ``key, session_start_ms, session_end_ms (last row +
    gap), cnt``. See :func:`session_ids`; with ``distinct``, ``df`` keeps its identity
    columns and repeats are removed on the way."""
    d = session_ids(df if distinct else df.select(key, ts_ms), key, ts_ms, gap_ms, bucket_ms, distinct=distinct)
    return d.groupBy(key, "session_start_ms").agg(
        (F.max(ts_ms) + gap_ms).alias("session_end_ms"), F.count(F.lit(1)).alias("cnt")
    )


def pv_uv(df: DataFrame, groups: Sequence[str], user: str) -> DataFrame:
    """Page views and exact unique visitors per group, in two grouping steps
    (``groups + user`` then ``groups``) so no per-group set is ever built."""
    per_user = df.groupBy(*groups, user).agg(F.count(F.lit(1)).alias("_pv"))
    return per_user.groupBy(*groups).agg(F.sum("_pv").alias("pv"), F.count(F.lit(1)).alias("uv"))


def top_n(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` with their 1-based rank.
    Spark turns the rank filter into a per-partition limit before the shuffle."""
    r = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank, r.cast("int")).filter(F.col(rank) <= n)
