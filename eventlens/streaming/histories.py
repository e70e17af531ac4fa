"""Streams of results that depend on a user's earlier clicks.

A click is numbered once the watermark has passed it, or the end of its window, so that
numbers are final and in event order. Of each user, only the last few clicks are kept with
their numbers: as many as later results look at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventlens.functions.time import event_time
from eventlens.streaming.ordered import Derived, run_ordered

CLICK = ["user_name", "ts_ms", "click_id", "url"]
NUMBERS = "seq long, first_ms long"


def _in_order() -> WindowSpec:
    return Window.partitionBy("user_name").orderBy("ts_ms", "click_id")


def numbered(rows: DataFrame) -> DataFrame:
    """Set ``seq``, the click's number among all of the user's, and ``first_ms``, the time of the first."""
    before = F.coalesce(F.first("seq").over(_in_order()), F.lit(1)) - 1
    first = F.first(F.coalesce("first_ms", "ts_ms")).over(_in_order())
    return rows.withColumns({"seq": (before + F.row_number().over(_in_order())).cast("long"), "first_ms": first})


def last_clicks(rows: int) -> Column:
    """Whether a click is one of the user's last ``rows``."""
    return F.lead("ts_ms", rows).over(_in_order()).isNull()


def running_user_profile(clicks: DataFrame, out: str, checkpoint: str, recent: int = 5) -> None:
    """For every click: the user's clicks so far, previous click time and last ``recent`` URLs."""

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        # Structs, as lists leave out nulls.
        urls = F.collect_list(F.struct("url")).over(_in_order().rowsBetween(1 - recent, 0))
        facts = numbered(rows).withColumns({
            "prev_ms": F.lag("ts_ms").over(_in_order()), "recent_urls": urls["url"], "last": last_clicks(max(1, recent - 1))})
        found = facts.where(F.col("due_ms") >= since).select(
            "user_name", "click_id", event_time("ts_ms").alias("ts"), F.col("seq").alias("n_so_far"),
            event_time("prev_ms").alias("prev_ts"), "recent_urls")
        return facts, found, facts.where("last")

    run_ordered(clicks.select(CLICK), derive, out, checkpoint, kept=NUMBERS, key="user_name")


def click_features(clicks: DataFrame, out: str, checkpoint: str, rows: int = 4, range_ms: int = 3_000,
                   ttl_ms: int = 3_600_000) -> None:
    """For every click: mean event time over the last ``rows`` clicks and over ``range_ms``, the
    user's mean gap so far, and the previous URL if less than ``ttl_ms`` old. Means drop the remainder."""

    def derive(clicks: DataFrame, since: int, now: int) -> Derived:
        by_time = Window.partitionBy("user_name").orderBy("ts_ms").rangeBetween(-range_ms, 0)

        def mean(frame: WindowSpec) -> Column:
            # Distances from the click itself keep the sum small.
            total, n = F.sum(F.col("ts_ms") - F.col("first_ms")).over(frame), F.count(F.lit(1)).over(frame)
            return F.col("first_ms") + F.floor((total - F.pmod(total, n)) / n).cast("long")

        facts = numbered(clicks)
        recent = F.col("ts_ms") - F.lag("ts_ms").over(_in_order()) < ttl_ms
        facts = facts.withColumns({
            "avg_rows_ms": mean(_in_order().rowsBetween(1 - rows, 0)), "avg_range_ms": mean(by_time),
            "last_url": F.when(recent, F.lag("url").over(_in_order())),
            "last": last_clicks(max(1, rows - 1)) | (F.col("ts_ms") >= now - range_ms)})
        found = facts.where(F.col("due_ms") >= since).select(
            "user_name", "click_id", event_time("ts_ms").alias("ts"), F.col("seq").alias("event_no"), "avg_rows_ms",
            "avg_range_ms", F.expr("(ts_ms - first_ms) div seq").alias("mean_gap_ms"), "last_url")
        return facts, found, facts.where("last")

    run_ordered(clicks.select(CLICK), derive, out, checkpoint, kept=NUMBERS, key="user_name")


CLICK_FEATURES_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
w AS (SELECT *, row_number() OVER u AS n, min(ts_ms) OVER u AS f, lag(ts_ms) OVER u AS pt, lag(url) OVER u AS pu,
             sum(ts_ms) OVER (u ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rs,
             count(*) OVER (u ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rn,
             sum(ts_ms) OVER r AS gs, count(*) OVER r AS gn
      FROM c WINDOW u AS (PARTITION BY user_name ORDER BY ts_ms, click_id),
                    r AS (PARTITION BY user_name ORDER BY ts_ms RANGE BETWEEN 3000 PRECEDING AND CURRENT ROW))
SELECT click_id, user_name, epoch_ms(ts_ms) AS ts, n AS event_no, CAST(rs // rn AS BIGINT) AS avg_rows_ms,
       CAST(gs // gn AS BIGINT) AS avg_range_ms, (ts_ms - f) // n AS mean_gap_ms,
       CASE WHEN ts_ms - pt < 3600000 THEN pu END AS last_url
FROM w
"""


def window_end(size_ms: int) -> Column:
    """The last millisecond of the window that holds a row."""
    return F.col("ts_ms") - F.pmod("ts_ms", F.lit(size_ms)) + size_ms - 1


def _bounds(size_ms: int) -> list[Column]:
    end = F.col("due_ms") + 1
    return [event_time(end - size_ms).alias("window_start"), event_time(end).alias("window_end")]


def cumulative_user_counts(clicks: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000) -> None:
    """When a window closes: each user's clicks in it and all their clicks up to its end."""

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        facts = numbered(rows).withColumn("last", last_clicks(1))
        found = facts.where(F.col("due_ms") >= since).groupBy("user_name", "due_ms").agg(
            F.count(F.lit(1)).alias("window_cnt"), F.max("seq").alias("total_cnt"))
        return facts, found.select("user_name", *_bounds(size_ms), "window_cnt", "total_cnt"), facts.where("last")

    run_ordered(clicks.select(CLICK[:3]), derive, out, checkpoint, due=window_end(size_ms), kept=NUMBERS, key="user_name")


def trimmed_window_counts(clicks: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000, keep: int = 3) -> None:
    """When a window closes: each user's clicks in it, and the URLs of the last ``keep`` of them."""

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        in_window = Window.partitionBy("user_name", "due_ms").orderBy(F.desc("ts_ms"), F.desc("click_id"))
        last = F.when(F.col("back") <= keep, F.struct(-F.col("back"), "url"))
        found = rows.withColumn("back", F.row_number().over(in_window)).groupBy("user_name", "due_ms").agg(
            F.count(F.lit(1)).alias("cnt_all"), F.count(last).alias("cnt_kept"),
            F.array_sort(F.collect_list(last))["url"].alias("kept_urls"))
        return rows, found.select("user_name", *_bounds(size_ms), "cnt_all", "cnt_kept", "kept_urls"), None

    run_ordered(clicks.select(CLICK), derive, out, checkpoint, due=window_end(size_ms), key=["user_name", "due_ms"])
