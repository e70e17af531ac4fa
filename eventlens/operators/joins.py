"""Time-bounded joins: interval joins, window joins and co-groups.

An equality key alone is not a safe shuffle key: one busy user or URL can hold a
large share of all rows. Every join here adds a time bucket to the key. The
right side falls in exactly one bucket; the left side is copied into each bucket
its time range touches (at most ``range / bucket + 2`` copies), so each pair is
produced exactly once and a hot key is spread over as many tasks as its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.sequence import time_bucket

DEFAULT_JOIN_BUCKET_MS = 60_000
TB = "_tb"


def range_buckets(lo: Column, hi: Column, bucket_ms: int) -> Column:
    """All bucket indexes overlapping ``[lo, hi]``."""
    return F.explode(F.sequence(time_bucket(lo, bucket_ms), time_bucket(hi, bucket_ms)))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_ms: str,
    right_ms: str,
    lower_ms: int,
    upper_ms: int,
    bucket_ms: int = DEFAULT_JOIN_BUCKET_MS,
) -> DataFrame:
    """Inner join of rows with equal keys and ``left + lower <= right <= left + upper``
    (both bounds inclusive). ``left`` and ``right`` must not share column names."""
    lt = F.col(left_ms)
    lb = left.withColumn(TB, range_buckets(lt + lower_ms, lt + upper_ms, bucket_ms))
    rb = right.withColumn(TB + "r", time_bucket(right_ms, bucket_ms))
    cond = [lb[TB] == rb[TB + "r"]] + [lb[a] == rb[b] for a, b in on]
    cond += [rb[right_ms] >= lb[left_ms] + lower_ms, rb[right_ms] <= lb[left_ms] + upper_ms]
    return lb.join(rb, cond).drop(TB, TB + "r")


def interval_matched(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_ms: str,
    right_ms: str,
    lower_ms: int,
    upper_ms: int,
    left_id: Sequence[str],
    out: str = "matched",
    bucket_ms: int = DEFAULT_JOIN_BUCKET_MS,
) -> DataFrame:
    """``left`` with a boolean ``out``: whether any right row pairs with it under
    :func:`interval_join`. ``left_id`` must identify a left row."""
    ids = list(left_id)
    cols = list(dict.fromkeys(ids + [a for a, _ in on] + [left_ms]))
    pairs = interval_join(left.select(*cols), right, on, left_ms, right_ms, lower_ms, upper_ms, bucket_ms)
    hit = pairs.select([F.col(c).alias("_h_" + c) for c in ids]).distinct().withColumn(out, F.lit(True))
    cond = [left[c].eqNullSafe(hit["_h_" + c]) for c in ids]
    joined = left.join(hit, cond, "left").drop(*["_h_" + c for c in ids])
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def window_join(
    left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], left_ms: str, right_ms: str, size_ms: int
) -> DataFrame:
    """Inner join of rows with equal keys falling in the same tumbling window;
    adds ``window_start_ms``. The window index is part of the shuffle key."""
    lw = left.withColumn("window_start_ms", F.col(left_ms) - F.pmod(F.col(left_ms), F.lit(size_ms)))
    rw = right.withColumn("_rws", F.col(right_ms) - F.pmod(F.col(right_ms), F.lit(size_ms)))
    cond = [lw["window_start_ms"] == rw["_rws"]] + [lw[a] == rw[b] for a, b in on]
    return lw.join(rw, cond).drop("_rws")


def window_cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ms: str,
    right_ms: str,
    left_val: str,
    right_val: str,
    size_ms: int,
) -> DataFrame:
    """One row per key and tumbling window with either side present:
    ``key, window_start_ms, left (sorted list), right (sorted list)``; a missing side is
    an empty list. Built from a tagged union and one grouping, with no join."""
    lw = left.select(
        F.col(key).alias("_k"),
        (F.col(left_ms) - F.pmod(F.col(left_ms), F.lit(size_ms))).alias("window_start_ms"),
        F.col(left_val).alias("_l"),
        F.lit(None).cast(right.schema[right_val].dataType).alias("_r"),
    )
    rw = right.select(
        F.col(key).alias("_k"),
        (F.col(right_ms) - F.pmod(F.col(right_ms), F.lit(size_ms))).alias("window_start_ms"),
        F.lit(None).cast(left.schema[left_val].dataType).alias("_l"),
        F.col(right_val).alias("_r"),
    )
    return (
        lw.unionByName(rw)
        .groupBy("_k", "window_start_ms")
        .agg(F.sort_array(F.collect_list("_l")).alias("left"), F.sort_array(F.collect_list("_r")).alias("right"))
        .withColumnRenamed("_k", key)
    )


def latest_before(left: DataFrame, right: DataFrame, on: str, left_ms: str, right_ms: str, within_ms: int,
                  right_id: str, carry: str, out: str = "latest") -> DataFrame:
    """``left`` with ``out``: a struct holding ``carry`` of the latest right row with the same
    ``on`` (of equal times, that of the greatest ``right_id``) at most ``within_ms`` before, or null.

    Both sides are sorted together per key and stretch of ``within_ms``, where each right
    row also stands in the next stretch: no pairs are built, and a busy key spreads over its
    stretches. A left row without key or time has none; every left row stays once.
    """
    stretch = lambda c: F.floor(c / within_ms)
    found = F.struct(F.col(right_ms).alias("at"), F.col(carry).alias(carry))
    r = right.where(F.col(on).isNotNull()).select(
        F.lit(None).cast(left.select(F.struct("*")).schema[0].dataType).alias("l"), F.col(on).alias("k"), F.col(right_ms).alias("t"),
        F.col(right_id).alias("i"), found.alias("r"), F.explode(F.array(*(stretch(F.col(right_ms)) + d for d in (0, 1)))).alias("s"))
    rows = left.select(
        F.struct("*").alias("l"), F.col(on).alias("k"), F.col(left_ms).alias("t"), F.lit(None).cast(right.schema[right_id].dataType).alias("i"),
        F.lit(None).cast(r.schema["r"].dataType).alias("r"), stretch(F.col(left_ms)).alias("s"))
    w = Window.partitionBy("k", "s").orderBy("t", F.col("l").isNotNull(), "i").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("r", ignorenulls=True).over(w)
    seen = r.unionByName(rows).withColumn("r", last).where("l is not null")
    near = F.when(F.col("k").isNotNull() & (F.col("r.at") >= F.col("t") - within_ms), F.struct(F.col(f"r.{carry}").alias(carry)))
    return seen.select("l.*", near.alias(out))
