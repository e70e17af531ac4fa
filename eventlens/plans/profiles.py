"""Per-user running state in event order: counts, previous values, moving frames,
timers, changelogs and watermarks (the batch forms of keyed stateful stream jobs).

Every per-user sequence is numbered with :func:`with_position` and cut into chunks
with a halo, so the busiest user is spread over many tasks like any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import event_time
from eventlens.operators.lateness import arrival_watermark, late_outputs, split_late
from eventlens.operators.sequence import (
    CHUNK,
    HALO,
    DEFAULT_CHUNK_ROWS,
    chunk_window,
    drop_halo,
    in_parts,
    with_halo,
    with_position,
    with_time_halo,
)
from eventlens.operators.timers import timer_chain_reports
from eventlens.session import fresh_dir
from eventlens.tables import read_table

ORDER = ["ts_ms", "click_id"]


def _numbered(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """Distinct clicks (``cols`` include ``click_id``) numbered per user in event order."""
    c = read_table(spark, root, "click_events").select(*cols)
    return with_position(c, ["user_name"], ORDER, "ts_ms", out="seq", distinct=True)


def running_user_profile(
    spark: SparkSession, root: str, recent: int = 5, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """For every click: the user's click count so far, previous click time and the
    URLs of the last ``recent`` clicks (oldest first, null URLs kept)."""
    d = with_halo(_numbered(spark, root, ["click_id", "user_name", "url", "ts_ms"]), ["user_name"], "seq", recent - 1, chunk_rows)
    w = chunk_window(["user_name"], "seq")
    # The last ``recent`` URLs oldest first, null URLs kept; a user's first clicks have
    # fewer predecessors, so the array is cut to the ones that exist.
    lags = [F.lag("url", k).over(w) for k in range(recent - 1, 0, -1)] + [F.col("url")]
    start = F.greatest(F.lit(1), F.lit(recent) - F.col("seq") + 1).cast("int")
    d = d.withColumn("prev_ms", F.lag("ts_ms").over(w)).withColumn(
        "_recent", F.slice(F.array(*lags), start, F.least(F.col("seq"), F.lit(recent)).cast("int"))
    )
    return drop_halo(d).select(
        "click_id",
        "user_name",
        event_time("ts_ms").alias("ts"),
        F.col("seq").alias("n_so_far"),
        event_time("prev_ms").alias("prev_ts"),
        F.col("_recent").alias("recent_urls"),
    )


RUNNING_USER_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events)
SELECT click_id, user_name, epoch_ms(ts_ms) AS ts,
       row_number() OVER w AS n_so_far, epoch_ms(lag(ts_ms) OVER w) AS prev_ts,
       list(url) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent_urls
FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, click_id)
"""


def _frame_stats(spark: SparkSession, root: str, preceding: int, chunk_rows: int) -> DataFrame:
    d = with_halo(_numbered(spark, root, ["click_id", "user_name", "ts_ms"]), ["user_name"], "seq", preceding, chunk_rows)
    frame = chunk_window(["user_name"], "seq").rowsBetween(-preceding, 0)
    d = (
        d.withColumn("frame_rows", F.count(F.lit(1)).over(frame))
        .withColumn("sum_ts_ms", F.sum("ts_ms").over(frame))
        .withColumn("min_ts_ms", F.min("ts_ms").over(frame))
        .withColumn("max_ts_ms", F.max("ts_ms").over(frame))
    )
    return drop_halo(d).withColumn("avg_ts_ms", F.expr("sum_ts_ms div frame_rows"))


def moving_avg_rows(spark: SparkSession, root: str, preceding: int = 3, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Integer mean event time over each click and the user's ``preceding`` earlier clicks."""
    d = _frame_stats(spark, root, preceding, chunk_rows)
    return d.select("click_id", "user_name", event_time("ts_ms").alias("ts"), "frame_rows", "avg_ts_ms")


MOVING_AVG_ROWS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events)
SELECT click_id, user_name, epoch_ms(ts_ms) AS ts, count(*) OVER w AS frame_rows,
       CAST(sum(ts_ms) OVER w // count(*) OVER w AS BIGINT) AS avg_ts_ms
FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, click_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def shared_frame_stats(spark: SparkSession, root: str, preceding: int = 3, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Sum, integer mean, min and max of event time over one shared row frame."""
    d = _frame_stats(spark, root, preceding, chunk_rows)
    return d.select("click_id", "user_name", "sum_ts_ms", "avg_ts_ms", "min_ts_ms", "max_ts_ms")


SHARED_FRAME_STATS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events)
SELECT click_id, user_name, CAST(sum(ts_ms) OVER w AS BIGINT) AS sum_ts_ms,
       CAST(sum(ts_ms) OVER w // count(*) OVER w AS BIGINT) AS avg_ts_ms,
       min(ts_ms) OVER w AS min_ts_ms, max(ts_ms) OVER w AS max_ts_ms
FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, click_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""


def moving_avg_range(spark: SparkSession, root: str, span_ms: int = 3000) -> DataFrame:
    """Integer mean event time of the user's clicks within ``span_ms`` up to each click,
    equal times included. Time buckets with a halo of ``span_ms`` keep a busy user
    spread over many tasks."""
    c = read_table(spark, root, "click_events").select("click_id", "user_name", "ts_ms")
    # Repeated clicks are removed inside the (user, bucket) partitions the frame needs.
    d = in_parts(with_time_halo(c, "ts_ms", span_ms), "user_name", CHUNK).dropDuplicates()
    frame = Window.partitionBy("user_name", CHUNK).orderBy("ts_ms").rangeBetween(-span_ms, 0)
    d = d.withColumn("frame_rows", F.count(F.lit(1)).over(frame)).withColumn("_sum", F.sum("ts_ms").over(frame))
    return d.filter(~F.col(HALO)).select(
        "click_id", "user_name", event_time("ts_ms").alias("ts"), "frame_rows",
        F.expr("_sum div frame_rows").alias("avg_ts_ms"),
    )


MOVING_AVG_RANGE_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events)
SELECT click_id, user_name, epoch_ms(ts_ms) AS ts, count(*) OVER w AS frame_rows,
       CAST(sum(ts_ms) OVER w // count(*) OVER w AS BIGINT) AS avg_ts_ms
FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms RANGE BETWEEN 3000 PRECEDING AND CURRENT ROW)
"""


def click_gap_stats(spark: SparkSession, root: str, every: int = 5) -> DataFrame:
    """At clicks 1, 1 + every, 1 + 2 every, ... of a user: count, elapsed time since the
    first click, that time divided by the count, and the true mean gap."""
    d = _numbered(spark, root, ["click_id", "user_name", "ts_ms"])
    first = d.filter(F.col("seq") == 1).select("user_name", F.col("ts_ms").alias("_first"))
    picked = d.filter(F.pmod(F.col("seq") - 1, F.lit(every)) == 0).join(first, "user_name")
    picked = picked.withColumn("total_gap_ms", F.col("ts_ms") - F.col("_first"))
    return picked.select(
        "user_name",
        F.col("seq").alias("event_no"),
        event_time("ts_ms").alias("ts"),
        "total_gap_ms",
        F.expr("total_gap_ms div seq").alias("mean_gap_ms"),
        F.expr("CASE WHEN seq > 1 THEN total_gap_ms div (seq - 1) END").alias("true_mean_gap_ms"),
    )


CLICK_GAP_STATS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
n AS (SELECT user_name, ts_ms, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms, click_id) AS k,
             min(ts_ms) OVER (PARTITION BY user_name) AS f FROM c)
SELECT user_name, k AS event_no, epoch_ms(ts_ms) AS ts, ts_ms - f AS total_gap_ms,
       CAST((ts_ms - f) // k AS BIGINT) AS mean_gap_ms,
       CASE WHEN k > 1 THEN CAST((ts_ms - f) // (k - 1) AS BIGINT) END AS true_mean_gap_ms
FROM n WHERE (k - 1) % 5 = 0
"""


def follow_up_notices(spark: SparkSession, root: str, wait_ms: int = 10_000) -> DataFrame:
    """One notice per user and notice time, ``wait_ms`` after each click."""
    from eventlens.tables import read_table

    c = read_table(spark, root, "click_events")
    return c.select("user_name", event_time(F.col("ts_ms") + wait_ms).alias("notice_time")).distinct()


FOLLOW_UP_NOTICES_SQL = """
SELECT DISTINCT user_name, epoch_ms(ts_ms + 10000) AS notice_time FROM click_events
"""


def expiring_last_url(
    spark: SparkSession, root: str, ttl_ms: int = 3_600_000, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """The URL of the user's previous click, unless it is ``ttl_ms`` or more older."""
    d = with_halo(_numbered(spark, root, ["click_id", "user_name", "url", "ts_ms"]), ["user_name"], "seq", 1, chunk_rows)
    w = chunk_window(["user_name"], "seq")
    d = d.withColumn("_pu", F.lag("url").over(w)).withColumn("_pt", F.lag("ts_ms").over(w))
    last = F.when(F.col("ts_ms") - F.col("_pt") < ttl_ms, F.col("_pu"))
    return drop_halo(d).select("click_id", "user_name", event_time("ts_ms").alias("ts"), last.alias("last_url"))


EXPIRING_LAST_URL_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events)
SELECT click_id, user_name, epoch_ms(ts_ms) AS ts,
       CASE WHEN ts_ms - lag(ts_ms) OVER w < 3600000 THEN lag(url) OVER w END AS last_url
FROM c WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, click_id)
"""


def count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Running per-user count as a changelog: '+I' for the first click, then '-U'/'+U' pairs."""
    d = _numbered(spark, root, ["click_id", "user_name", "ts_ms"])
    changes = F.when(
        F.col("seq") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("seq").alias("cnt")))
    ).otherwise(
        F.array(
            F.struct(F.lit("-U").alias("op"), (F.col("seq") - 1).alias("cnt")),
            F.struct(F.lit("+U").alias("op"), F.col("seq").alias("cnt")),
        )
    )
    return d.select("user_name", F.col("seq").alias("event_no"), F.explode(changes).alias("c")).select(
        "user_name", "event_no", "c.op", "c.cnt"
    )


COUNT_CHANGELOG_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
n AS (SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms, click_id) AS k FROM c)
SELECT user_name, k AS event_no, '+I' AS op, k AS cnt FROM n WHERE k = 1
UNION ALL SELECT user_name, k, '-U', k - 1 FROM n WHERE k > 1
UNION ALL SELECT user_name, k, '+U', k FROM n WHERE k > 1
"""


def periodic_pv_report(
    spark: SparkSession, root: str, wait_ms: int = 10_000, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """A click arms a ``wait_ms`` timer when none is pending; each firing reports the
    user's all-time clicks up to the deadline. The timer chain of every user is
    followed chunk by chunk (see :func:`timer_chain_reports`), so a user who never
    pauses is spread over many tasks like any other."""
    n = _numbered(spark, root, ["click_id", "user_name", "ts_ms"])
    r = timer_chain_reports(n, "user_name", "ts_ms", "seq", wait_ms, chunk_rows)
    return r.select("user_name", event_time("report_ms").alias("report_time"), "pv")


PERIODIC_PV_REPORT_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT user_name, ts_ms, click_id FROM click_events),
d(user_name, dl) AS (
  SELECT user_name, min(ts_ms) + 10000 FROM c GROUP BY user_name
  UNION ALL
  SELECT d.user_name, n.nt + 10000 FROM d
  JOIN (SELECT user_name, ts_ms AS nt, lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms) AS pt FROM
        (SELECT DISTINCT user_name, ts_ms FROM c)) n
    ON n.user_name = d.user_name AND n.nt > d.dl AND (n.pt IS NULL OR n.pt <= d.dl)
)
SELECT d.user_name, epoch_ms(dl) AS report_time, count(*) AS pv
FROM d JOIN c ON c.user_name = d.user_name AND c.ts_ms <= d.dl GROUP BY d.user_name, dl
"""


def watermark_lag(spark: SparkSession, root: str, delay_ms: int = 10_000) -> DataFrame:
    """Each click's event time beside the watermark in force when it arrived."""
    c = read_table(spark, root, "click_events").select("click_id", "user_name", "ts_ms", "arrival_ms")
    d = arrival_watermark(c, "ts_ms", ["arrival_ms", "click_id"], delay_ms, distinct=True)
    return d.select(
        "click_id",
        "user_name",
        event_time("ts_ms").alias("ts"),
        event_time("watermark_ms").alias("watermark"),
        F.coalesce(F.col("ts_ms") < F.col("watermark_ms"), F.lit(False)).alias("behind"),
    )


WATERMARK_LAG_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY arrival_ms, click_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - 10000 AS wm FROM c)
SELECT click_id, user_name, epoch_ms(ts_ms) AS ts, epoch_ms(wm) AS watermark, coalesce(ts_ms < wm, false) AS behind
FROM w
"""


def late_click_split(
    spark: SparkSession, root: str, size_ms: int = 10_000, grace_ms: int = 5_000, out: str | None = None
) -> DataFrame:
    """Each click as on time, late but still counted, or diverted, for tumbling windows
    with allowed lateness, against the watermark in force on arrival (no delay).

    Three tables are written below ``out`` (a new shared folder by default): ``tiers``, which
    is returned, ``counts`` of the clicks that still count in each window, and ``diverted``."""
    c = read_table(spark, root, "click_events").select("click_id", "user_name", "ts_ms", "arrival_ms")
    d = split_late(c, "ts_ms", ["arrival_ms", "click_id"], size_ms, grace_ms, distinct=True)
    d = d.select(
        "click_id", "user_name", event_time("ts_ms").alias("ts"), event_time("window_end_ms").alias("window_end"), "tier"
    )
    out = out or fresh_dir(spark, "late-split")
    d.write.parquet(f"{out}/tiers")
    tiers = spark.read.schema(d.schema).parquet(f"{out}/tiers")
    counts, diverted = late_outputs(tiers, "window_end")
    counts.write.parquet(f"{out}/counts")
    diverted.write.parquet(f"{out}/diverted")
    return tiers


LATE_CLICK_SPLIT_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
w AS (SELECT *, max(ts_ms) OVER (ORDER BY arrival_ms, click_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS wm, ts_ms // 10000 * 10000 + 10000 AS we FROM c)
SELECT click_id, user_name, epoch_ms(ts_ms) AS ts, epoch_ms(we) AS window_end,
       CASE WHEN wm IS NULL OR wm < we THEN 'on_time' WHEN wm < we + 5000 THEN 'late' ELSE 'diverted' END AS tier
FROM w
"""
