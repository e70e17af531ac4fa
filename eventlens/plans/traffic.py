"""Windowed traffic jobs: PV/UV, per-user window counts, sessions, rankings and lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import HOUR_MS, bucket_start_ms, event_time
from eventlens.operators import windows as W
from eventlens.tables import clicks, read_table


def _clicks_ts(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Distinct clicks with an event-time column ``ts``; given the columns a job needs,
    only those (and ``click_id``) are read."""
    c = clicks(spark, root, "click_id", *cols) if cols else clicks(spark, root)
    return c.withColumn("ts", event_time("ts_ms"))


def window_pv_uv(spark: SparkSession, root: str, size_s: int = 10) -> DataFrame:
    """Page views and unique visitors per tumbling window, with bounds."""
    c = W.windowed(_clicks_ts(spark, root, "user_name", "ts_ms"), "ts", size_s)
    return W.pv_uv(c, ["window_start", "window_end"], "user_name")


WINDOW_PV_UV_SQL = """
SELECT epoch_ms(ts_ms // 10000 * 10000) AS window_start, epoch_ms(ts_ms // 10000 * 10000 + 10000) AS window_end,
       count(*) AS pv, count(DISTINCT user_name) AS uv
FROM (SELECT DISTINCT * FROM click_events) GROUP BY 1, 2
"""


def window_uv(spark: SparkSession, root: str, size_s: int = 10) -> DataFrame:
    """Exact distinct visitors per tumbling window (repeated rows cannot change it)."""
    c = W.windowed(read_table(spark, root, "click_events").withColumn("ts", event_time("ts_ms")), "ts", size_s)
    per_user = c.select("window_start", "window_end", "user_name").distinct()
    return per_user.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("uv"))


WINDOW_UV_SQL = """
SELECT epoch_ms(ts_ms // 10000 * 10000) AS window_start, epoch_ms(ts_ms // 10000 * 10000 + 10000) AS window_end,
       count(DISTINCT user_name) AS uv
FROM click_events GROUP BY 1, 2
"""


def views_per_visitor(spark: SparkSession, root: str, size_s: int = 10) -> DataFrame:
    """PV, UV and PV / UV per tumbling window."""
    return window_pv_uv(spark, root, size_s).withColumn("ratio", F.col("pv") / F.col("uv"))


VIEWS_PER_VISITOR_SQL = """
SELECT epoch_ms(ts_ms // 10000 * 10000) AS window_start, epoch_ms(ts_ms // 10000 * 10000 + 10000) AS window_end,
       count(*) AS pv, count(DISTINCT user_name) AS uv, count(*) / count(DISTINCT user_name) AS ratio
FROM (SELECT DISTINCT * FROM click_events) GROUP BY 1, 2
"""


def user_window_counts(spark: SparkSession, root: str, size_s: int = 5) -> DataFrame:
    """Clicks per user in tumbling windows."""
    return W.window_counts(_clicks_ts(spark, root, "user_name", "ts_ms"), ["user_name"], "ts", size_s)


USER_WINDOW_COUNTS_SQL = """
SELECT user_name, epoch_ms(ts_ms // 5000 * 5000) AS window_start, epoch_ms(ts_ms // 5000 * 5000 + 5000) AS window_end,
       count(*) AS cnt
FROM (SELECT DISTINCT * FROM click_events) GROUP BY 1, 2, 3
"""


def hop_counts(spark: SparkSession, root: str, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """Clicks per user in hopping windows (each click lies in size/slide windows)."""
    return W.window_counts(_clicks_ts(spark, root, "user_name", "ts_ms"), ["user_name"], "ts", size_s, slide_s)


HOP_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
h AS (SELECT user_name, ts_ms // 5000 * 5000 - k * 5000 AS s FROM c, (VALUES (0), (1)) AS t(k))
SELECT user_name, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, count(*) AS cnt
FROM h GROUP BY 1, 2, 3
"""


def cumulate_counts(spark: SparkSession, root: str, step_s: int = 5, size_s: int = 10) -> DataFrame:
    """Per-user counts of 10 s windows reported at every 5 s step from the window start."""
    return W.cumulate_counts(clicks(spark, root), ["user_name"], "ts_ms", step_s * 1000, size_s * 1000)


CUMULATE_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
s AS (SELECT user_name, ts_ms // 10000 * 10000 AS ws, ts_ms FROM c),
e AS (SELECT user_name, ws, ws + k * 5000 AS we FROM s, (VALUES (1), (2)) AS t(k) WHERE ts_ms < ws + k * 5000)
SELECT user_name, epoch_ms(ws) AS window_start, epoch_ms(we) AS window_end, count(*) AS cnt FROM e GROUP BY 1, 2, 3
"""


def click_sessions(spark: SparkSession, root: str, gap_s: int = 5) -> DataFrame:
    """Per-user sessions split at gaps longer than ``gap_s``; bounds and click counts."""
    raw = read_table(spark, root, "click_events").select("click_id", "user_name", "ts_ms")
    s = W.sessions(raw, "user_name", "ts_ms", gap_s * 1000, distinct=True)
    return s.select(
        "user_name",
        event_time("session_start_ms").alias("session_start"),
        event_time("session_end_ms").alias("session_end"),
        "cnt",
    )


CLICK_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
f AS (SELECT user_name, ts_ms, click_id,
        CASE WHEN lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, click_id) IS NULL
        OR ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, click_id) > 5000 THEN 1 ELSE 0 END AS st
      FROM c),
g AS (SELECT user_name, ts_ms, sum(st) OVER (PARTITION BY user_name ORDER BY ts_ms, click_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_name, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms) + 5000) AS session_end, count(*) AS cnt
FROM g GROUP BY user_name, sid
"""


def landing_page_bounces(spark: SparkSession, root: str, gap_s: int = 5) -> DataFrame:
    """Per landing URL (the first URL of a gap session): sessions that started there
    and bounces among them (sessions of a single click). The session a click belongs
    to comes from :func:`session_ids`, so a busy user is never sorted in one task."""
    c = read_table(spark, root, "click_events").select("click_id", "user_name", "url", "ts_ms")
    s = W.session_ids(c, "user_name", "ts_ms", gap_s * 1000, distinct=True)
    per_session = s.groupBy("user_name", "session_start_ms").agg(
        F.min(F.struct("ts_ms", "click_id", "url"))["url"].alias("landing_url"), F.count(F.lit(1)).alias("n")
    )
    return per_session.groupBy("landing_url").agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("n") == 1, 1)).alias("bounces")
    )


LANDING_PAGE_BOUNCES_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
f AS (SELECT user_name, url, ts_ms, click_id,
        CASE WHEN lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, click_id) IS NULL
        OR ts_ms - lag(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, click_id) > 5000 THEN 1 ELSE 0 END AS st
      FROM c),
g AS (SELECT *, sum(st) OVER (PARTITION BY user_name ORDER BY ts_ms, click_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f),
s AS (SELECT user_name, sid, count(*) AS n,
             max(CASE WHEN st = 1 THEN url END) AS landing_url FROM g GROUP BY 1, 2)
SELECT landing_url, count(*) AS sessions, count(CASE WHEN n = 1 THEN 1 END) AS bounces FROM s GROUP BY 1
"""


def trending_urls(spark: SparkSession, root: str, size_s: int = 10, slide_s: int = 5, n: int = 2) -> DataFrame:
    """Top ``n`` URLs by clicks in every sliding window; ties by URL.

    Counting first and ranking the small count table second keeps the rank off the
    raw events; the rank filter becomes a per-partition limit before its shuffle.
    """
    c = _clicks_ts(spark, root, "url", "ts_ms").filter(F.col("url").isNotNull())
    counts = W.window_counts(c, ["url"], "ts", size_s, slide_s)
    top = W.top_n(counts, ["window_start"], [F.col("cnt").desc(), F.col("url")], n)
    return top.select("window_start", "window_end", "url", "cnt", "rank")


TRENDING_URLS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events WHERE url IS NOT NULL),
h AS (SELECT url, ts_ms // 5000 * 5000 - k * 5000 AS s FROM c, (VALUES (0), (1)) AS t(k)),
n AS (SELECT s, url, count(*) AS cnt FROM h GROUP BY s, url),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, url) AS rk FROM n)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, url, cnt, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 2
"""


def declare_click_table(spark: SparkSession, root: str, name: str, delay_s: int, whole_seconds: bool) -> DataFrame:
    """Register the click table as view ``name`` with event-time column ``et`` and a watermark."""
    t = read_table(spark, root, "click_events").withColumn("et", event_time("ts_ms", whole_seconds))
    t = t.withWatermark("et", f"{delay_s} seconds")
    t.createOrReplaceTempView(name)
    return t


def top_users_per_window(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """SQL job: the ``n`` most active users in each 10-second tumbling window."""
    declare_click_table(spark, root, "click_table", 1, whole_seconds=False)
    return spark.sql(
        f"""
        WITH c AS (SELECT DISTINCT click_id, user_name, et FROM click_table),
        n AS (SELECT window(et, '10 seconds') AS w, user_name, count(*) AS cnt FROM c GROUP BY 1, 2),
        r AS (SELECT w.start AS window_start, w.end AS window_end, user_name, cnt,
                     row_number() OVER (PARTITION BY w ORDER BY cnt DESC, user_name) AS rank FROM n)
        SELECT window_start, window_end, user_name, cnt, CAST(rank AS INT) AS rank FROM r WHERE rank <= {int(n)}
        """
    )


TOP_USERS_PER_WINDOW_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
n AS (SELECT ts_ms // 10000 * 10000 AS s, user_name, count(*) AS cnt FROM c GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, user_name) AS rk FROM n)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, user_name, cnt, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 2
"""


def url_frequency_maps(spark: SparkSession, root: str, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """Per sliding window, a map from URL to its clicks, and the number of entries."""
    c = _clicks_ts(spark, root, "url", "ts_ms").filter(F.col("url").isNotNull())
    counts = W.window_counts(c, ["url"], "ts", size_s, slide_s)
    return counts.groupBy("window_start", "window_end").agg(
        F.map_from_entries(F.collect_list(F.struct("url", "cnt"))).alias("url_counts"),
        F.count(F.lit(1)).alias("n_urls"),
    )


URL_FREQUENCY_MAPS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events WHERE url IS NOT NULL),
h AS (SELECT url, ts_ms // 5000 * 5000 - k * 5000 AS s FROM c, (VALUES (0), (1)) AS t(k)),
n AS (SELECT s, url, count(*) AS cnt FROM h GROUP BY s, url)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, map(list(url), list(cnt)) AS url_counts,
       count(*) AS n_urls
FROM n GROUP BY s
"""


def window_event_lists(spark: SparkSession, root: str, size_s: int = 10) -> DataFrame:
    """Every click of each tumbling window, in (time, id) order, as one list per window."""
    c = W.windowed(_clicks_ts(spark, root, "user_name", "url", "ts_ms"), "ts", size_s)
    lists = c.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sort_array(F.collect_list(F.struct("ts", "click_id", "user_name", "url"))).alias("_e"),
    )
    events = F.transform("_e", lambda e: F.struct(
        e["click_id"].alias("click_id"), e["user_name"].alias("user_name"), e["url"].alias("url"),
        e["ts"].alias("ts"),
    ))
    return lists.select("window_start", "window_end", "cnt", events.alias("events"))


WINDOW_EVENT_LISTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events)
SELECT epoch_ms(ts_ms // 10000 * 10000) AS window_start, epoch_ms(ts_ms // 10000 * 10000 + 10000) AS window_end,
       count(*) AS cnt,
       list({'click_id': click_id, 'user_name': user_name, 'url': url, 'ts': epoch_ms(ts_ms)}
            ORDER BY ts_ms, click_id) AS events
FROM c GROUP BY 1, 2
"""


def cumulative_user_counts(spark: SparkSession, root: str, size_s: int = 10) -> DataFrame:
    """At the end of every window where a user clicked: clicks in it and all clicks so far.

    The running total runs over the per-user window table, whose size per user is
    bounded by the number of windows in the time span, not by the user's clicks.
    """
    per = W.window_counts(_clicks_ts(spark, root, "user_name", "ts_ms"), ["user_name"], "ts", size_s).withColumnRenamed("cnt", "window_cnt")
    so_far = Window.partitionBy("user_name").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("total_cnt", F.sum("window_cnt").over(so_far))


CUMULATIVE_USER_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
n AS (SELECT user_name, ts_ms // 10000 * 10000 AS s, count(*) AS window_cnt FROM c GROUP BY 1, 2)
SELECT user_name, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, window_cnt,
       CAST(sum(window_cnt) OVER (PARTITION BY user_name ORDER BY s) AS BIGINT) AS total_cnt
FROM n
"""


def early_window_counts(spark: SparkSession, root: str, size_s: int = 10, every: int = 100) -> DataFrame:
    """Early counts at every ``every``-th click of a window, then the final count.
    The k-th click of a window exists exactly when the total reaches k, so the rows
    follow from each window's total alone."""
    totals = W.window_counts(_clicks_ts(spark, root, "ts_ms"), [], "ts", size_s).withColumnRenamed("cnt", "total")
    early = F.when(F.col("total") > every, F.sequence(F.lit(every).cast("long"), F.col("total") - 1, F.lit(every).cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )
    marks = F.array_union(
        F.transform(early, lambda k: F.struct(k.alias("cnt"), F.lit(False).alias("is_final"))),
        F.array(F.struct(F.col("total").alias("cnt"), F.lit(True).alias("is_final"))),
    )
    return totals.select("window_start", "window_end", F.explode(marks).alias("m")).select(
        "window_start", "window_end", "m.cnt", "m.is_final"
    )


EARLY_WINDOW_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
t AS (SELECT ts_ms // 10000 * 10000 AS s, count(*) AS total FROM c GROUP BY 1)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, CAST(k AS BIGINT) AS cnt, false AS is_final
FROM t, range(100, total, 100) AS r(k)
UNION ALL
SELECT epoch_ms(s), epoch_ms(s + 10000), total, true FROM t
"""


def trimmed_window_counts(spark: SparkSession, root: str, size_s: int = 10, keep: int = 3) -> DataFrame:
    """Evicting window: per user and window, aggregate only the last ``keep`` clicks."""
    c = W.windowed(_clicks_ts(spark, root, "user_name", "url", "ts_ms"), "ts", size_s)
    part = Window.partitionBy("user_name", "window_start")
    latest = Window.partitionBy("user_name", "window_start").orderBy(F.col("ts_ms").desc(), F.col("click_id").desc())
    kept = c.withColumn("_all", F.count(F.lit(1)).over(part)).withColumn("_r", F.row_number().over(latest)).filter(
        F.col("_r") <= keep
    )
    g = kept.groupBy("user_name", "window_start", "window_end").agg(
        F.first("_all").alias("cnt_all"),
        F.count(F.lit(1)).alias("cnt_kept"),
        F.sort_array(F.collect_list(F.struct("ts_ms", "click_id", "url"))).alias("_k"),
    )
    return g.select(
        "user_name", "window_start", "window_end", "cnt_all", "cnt_kept",
        F.transform("_k", lambda e: e["url"]).alias("kept_urls"),
    )


TRIMMED_WINDOW_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
r AS (SELECT *, ts_ms // 10000 * 10000 AS s,
        row_number() OVER (PARTITION BY user_name, ts_ms // 10000 ORDER BY ts_ms DESC, click_id DESC) AS rk,
        count(*) OVER (PARTITION BY user_name, ts_ms // 10000) AS n FROM c)
SELECT user_name, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, max(n) AS cnt_all,
       count(*) AS cnt_kept, list(url ORDER BY ts_ms, click_id) AS kept_urls
FROM r WHERE rk <= 3 GROUP BY user_name, s
"""


def hourly_url_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Hourly page views and unique visitors per URL."""
    c = clicks(spark, root).filter(F.col("url").isNotNull())
    c = c.withColumn("hour_start", event_time(bucket_start_ms("ts_ms", HOUR_MS)))
    return W.pv_uv(c, ["hour_start", "url"], "user_name")


HOURLY_URL_TRAFFIC_SQL = """
SELECT epoch_ms(ts_ms // 3600000 * 3600000) AS hour_start, url, count(*) AS pv, count(DISTINCT user_name) AS uv
FROM (SELECT DISTINCT * FROM click_events) WHERE url IS NOT NULL GROUP BY 1, 2
"""


def user_sex(spark: SparkSession, root: str) -> DataFrame:
    """One row per user name: the sex of its account with the smallest id."""
    return read_table(spark, root, "site_users").groupBy("user_name").agg(F.min_by("sex", "user_id").alias("sex"))


def traffic_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Hourly page views and visitors by the users' recorded sex.

    Clicks are first reduced to one row per hour and user, so the join with the user
    table sees at most one row per user and hour however busy a user is; visitors are
    then the rows of each (hour, sex) group.
    """
    c = clicks(spark, root).withColumn("hour_start", event_time(bucket_start_ms("ts_ms", HOUR_MS)))
    per_user = c.groupBy("hour_start", "user_name").agg(F.count(F.lit(1)).alias("_pv"))
    joined = per_user.join(user_sex(spark, root), "user_name", "left")
    return joined.groupBy("hour_start", "sex").agg(F.sum("_pv").alias("pv"), F.count(F.lit(1)).alias("uv"))


TRAFFIC_BY_SEX_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
u AS (SELECT user_name, arg_min(sex, user_id) AS sex FROM site_users GROUP BY user_name)
SELECT epoch_ms(ts_ms // 3600000 * 3600000) AS hour_start, u.sex, count(*) AS pv, count(DISTINCT c.user_name) AS uv
FROM c LEFT JOIN u ON c.user_name = u.user_name GROUP BY 1, 2
"""


def approx_hourly_uv(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Hourly exact page views and HyperLogLog++ visitor estimates (mergeable sketches,
    no per-hour set of users)."""
    c = clicks(spark, root).withColumn("hour_start", event_time(bucket_start_ms("ts_ms", HOUR_MS)))
    return c.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("user_name", rsd).cast("double").alias("uv_est"),
    )


def processing_time_counts(spark: SparkSession, root: str, size_s: int = 10) -> DataFrame:
    """Clicks per user in tumbling windows of arrival time instead of event time."""
    c = clicks(spark, root).withColumn("arrival", event_time("arrival_ms"))
    return W.window_counts(c, ["user_name"], "arrival", size_s)


PROCESSING_TIME_COUNTS_SQL = """
SELECT user_name, epoch_ms(arrival_ms // 10000 * 10000) AS window_start,
       epoch_ms(arrival_ms // 10000 * 10000 + 10000) AS window_end, count(*) AS cnt
FROM (SELECT DISTINCT * FROM click_events) GROUP BY 1, 2, 3
"""


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per day on which visitors were first seen: how many of them came on each later day, and
    their clicks. Clicks are summed up to one row per visitor and day before anything else."""
    day = F.to_date(event_time("ts_ms"))
    daily = clicks(spark, root, "click_id", "user_name", "ts_ms").groupBy("user_name", day.alias("day")).count()
    visits = daily.withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_name")))
    days = visits.groupBy("cohort_date", F.datediff("day", "cohort_date").alias("days_after")).agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("count").alias("clicks"))
    size = F.max(F.when(F.col("days_after") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_date"))
    return days.select("cohort_date", "days_after", size.alias("cohort_size"), "visitors", "clicks")


VISITOR_RETENTION_SQL = """
WITH c AS (SELECT DISTINCT click_id, user_name, CAST(epoch_ms(ts_ms) AS DATE) AS day FROM click_events),
f AS (SELECT user_name, min(day) AS cohort_date FROM c GROUP BY 1),
z AS (SELECT cohort_date, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS days_after, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_name) AS visitors, count(*) AS clicks
FROM c JOIN f USING (user_name) JOIN z USING (cohort_date) GROUP BY 1, 2
"""
