"""Click-level jobs: projections, filters, renderings, routing and simple counts."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import click_record, code_points, register_string_hash, split_fields
from eventlens.functions.time import bucket_start_ms, event_time, render_seconds
from eventlens.operators import routing
from eventlens.operators.sequence import with_position
from eventlens.session import fresh_dir
from eventlens.tables import clicks, logins, read_table

CRAWLER = "loadcheck.bot"


def project_clicks(spark: SparkSession, root: str) -> DataFrame:
    """One-to-one map: rename columns, derive event time and seconds, tag the source."""
    return read_table(spark, root, "click_events").select(
        "click_id",
        F.col("user_name").alias("user"),
        F.col("url").alias("page"),
        event_time("ts_ms").alias("ts"),
        F.expr("ts_ms div 1000").alias("ts_sec"),
        F.lit("web").alias("source"),
    )


PROJECT_CLICKS_SQL = """
SELECT click_id, user_name AS "user", url AS page, epoch_ms(ts_ms) AS ts,
       CAST(trunc(ts_ms / 1000) AS BIGINT) AS ts_sec, 'web' AS source
FROM click_events
"""


def keep_cart_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose URL contains 'cart' (case-sensitive), all columns unchanged."""
    return read_table(spark, root, "click_events").filter(F.col("url").contains("cart"))


KEEP_CART_CLICKS_SQL = """
SELECT click_id, user_name, url, ts_ms, arrival_ms FROM click_events WHERE contains(url, 'cart')
"""


def long_url_clicks(spark: SparkSession, root: str, min_len: int = 200) -> DataFrame:
    """Clicks with URLs longer than ``min_len`` code points, excluding the crawler."""
    c = clicks(spark, root, "click_id", "user_name", "url").withColumn("url_len", code_points("url"))
    return c.filter((F.col("url_len") > min_len) & (F.col("user_name") != CRAWLER)).select(
        "click_id", "user_name", F.col("url_len").cast("int").alias("url_len")
    )


LONG_URL_CLICKS_SQL = """
SELECT click_id, user_name, CAST(length(url) AS INTEGER) AS url_len
FROM (SELECT DISTINCT * FROM click_events)
WHERE length(url) > 200 AND user_name <> 'loadcheck.bot'
"""


def render_click_record(spark: SparkSession, root: str) -> DataFrame:
    """Each click as its one-line text record."""
    return clicks(spark, root).select("click_id", click_record("user_name", "url", "ts_ms").alias("text"))


RENDER_CLICK_RECORD_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
f AS (SELECT *, rtrim(lpad(CAST(ts_ms % 1000 AS VARCHAR), 3, '0'), '0') AS fr FROM c)
SELECT click_id, 'Click{user=''' || user_name || ''', url=''' || coalesce(url, 'null') || ''', timeStamp=' || strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') || '.' || CASE WHEN fr = '' THEN '0' ELSE fr END || '}' AS text
FROM f
"""


def time_formats(spark: SparkSession, root: str) -> DataFrame:
    """Event time with and without milliseconds, rendered text and 10-second bucket start."""
    return clicks(spark, root).select(
        "click_id",
        event_time("ts_ms").alias("ts"),
        event_time("ts_ms", whole_seconds=True).alias("ts_whole"),
        render_seconds(event_time("ts_ms")).alias("ts_text"),
        bucket_start_ms("ts_ms", 10_000).alias("bucket_start_ms"),
    )


TIME_FORMATS_SQL = """
SELECT click_id, epoch_ms(ts_ms) AS ts, date_trunc('second', epoch_ms(ts_ms)) AS ts_whole,
       strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') AS ts_text,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS bucket_start_ms
FROM (SELECT DISTINCT * FROM click_events)
"""


def url_string_hash(spark: SparkSession, root: str) -> DataFrame:
    """32-bit string hash of each click's URL through a function registered for SQL."""
    name = register_string_hash(spark, "string_hash")
    clicks(spark, root, "click_id", "url").createOrReplaceTempView("distinct_clicks")
    return spark.sql(f"SELECT click_id, url, {name}(url) AS url_hash FROM distinct_clicks")


URL_PARTS_SQL = """
WITH t AS (SELECT click_id, user_name, string_split(rtrim(url, '&'), '&') AS parts
           FROM (SELECT DISTINCT * FROM click_events) WHERE url IS NOT NULL AND rtrim(url, '&') <> '')
SELECT click_id, user_name, CAST(i AS INTEGER) AS pos, parts[i] AS piece
FROM t, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS i)
"""


def url_parts(spark: SparkSession, root: str) -> DataFrame:
    """Lateral table function: one row per '&'-separated piece of each URL."""
    c = clicks(spark, root, "click_id", "user_name", "url").filter(F.col("url").isNotNull())
    return c.select(
        "click_id", "user_name", F.posexplode(split_fields("url", "&")).alias("pos0", "piece")
    ).select("click_id", "user_name", (F.col("pos0") + 1).cast("int").alias("pos"), "piece")


def _url_length_batch(batch: pa.RecordBatch, ctx: dict) -> pa.RecordBatch:
    ctx["rows"] += batch.num_rows
    lengths = pc.utf8_length(batch.column("url")).cast(pa.int32())
    return pa.RecordBatch.from_arrays([batch.column("click_id"), lengths], names=["click_id", "url_len"])


def _url_length_setup() -> dict:
    return {"rows": 0}


def _url_length_teardown(ctx: dict) -> None:
    ctx.clear()


def url_lengths(spark: SparkSession, root: str) -> DataFrame:
    """URL length in code points from a partition-wise Arrow map with per-task setup/teardown."""
    c = clicks(spark, root, "click_id", "url")
    return routing.map_batches(
        c, _url_length_batch, "click_id long, url_len int", _url_length_setup, _url_length_teardown
    )


URL_LENGTHS_SQL = """
SELECT click_id, CAST(length(url) AS INTEGER) AS url_len FROM (SELECT DISTINCT * FROM click_events)
"""


def expand_cases(spark: SparkSession, root: str) -> DataFrame:
    """Crawler clicks give their rendered record, checkout clicks the user name, others nothing."""
    c = clicks(spark, root, "click_id", "user_name", "url", "ts_ms")
    cases = [
        (F.col("user_name") == CRAWLER, click_record("user_name", "url", "ts_ms")),
        (F.col("url") == "/checkout", F.col("user_name")),
    ]
    return routing.expand_cases(c, cases).select("click_id", "out")


EXPAND_CASES_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
f AS (SELECT *, rtrim(lpad(CAST(ts_ms % 1000 AS VARCHAR), 3, '0'), '0') AS fr FROM c)
SELECT click_id, CASE WHEN user_name = 'loadcheck.bot' THEN 'Click{user=''' || user_name || ''', url=''' || coalesce(url, 'null') || ''', timeStamp=' || strftime(epoch_ms(ts_ms), '%Y-%m-%d %H:%M:%S') || '.' || CASE WHEN fr = '' THEN '0' ELSE fr END || '}' ELSE user_name END AS out
FROM f WHERE user_name = 'loadcheck.bot' OR url = '/checkout'
"""


def route_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Exclusive split (first rule wins), each route written to its own folder and read back."""
    rules = [("crawler", F.col("user_name") == CRAWLER), ("cart", F.col("url").startswith("/cart"))]
    routed = routing.route(clicks(spark, root, "click_id", "user_name", "url"), rules, "other")
    path = fresh_dir(spark, "routes")
    routing.write_routes(routed.select("click_id", "route"), path)
    return spark.read.parquet(path).select("click_id", "route")


ROUTE_CLICKS_SQL = """
SELECT click_id, CASE WHEN user_name = 'loadcheck.bot' THEN 'crawler'
                      WHEN starts_with(url, '/cart') THEN 'cart' ELSE 'other' END AS route
FROM (SELECT DISTINCT * FROM click_events)
"""


def tap_crawler_clicks(spark: SparkSession, root: str) -> DataFrame:
    """All clicks to the main output; crawler clicks also copied to a separate side output."""
    c = clicks(spark, root, "click_id", "user_name")
    main_path, side_path = routing.write_tap(c, F.col("user_name") == CRAWLER, fresh_dir(spark, "tap"))
    main = spark.read.parquet(main_path)
    side = spark.read.parquet(side_path).select("click_id", F.lit(True).alias("in_side"))
    return main.join(side, "click_id", "left").select(
        "click_id", "user_name", F.coalesce("in_side", F.lit(False)).alias("in_side")
    )


TAP_CRAWLER_CLICKS_SQL = """
SELECT click_id, user_name, coalesce(user_name = 'loadcheck.bot', false) AS in_side
FROM (SELECT DISTINCT * FROM click_events)
"""


def spread_rows(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """All rows, unchanged, redistributed over ``partitions`` equal partitions."""
    return routing.spread(read_table(spark, root, "click_events"), partitions)


SPREAD_ROWS_SQL = "SELECT click_id, user_name, url, ts_ms, arrival_ms FROM click_events"


def bucket_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Crawler rows placed in bucket 0, all others in bucket 1."""
    c = read_table(spark, root, "click_events").select("click_id", "user_name")
    rule = F.when(F.col("user_name") == CRAWLER, 0).otherwise(1)
    return routing.place_by(c, fresh_dir(spark, "click-buckets"), rule)


BUCKET_BY_RULE_SQL = """
SELECT click_id, user_name, CAST(CASE WHEN user_name = 'loadcheck.bot' THEN 0 ELSE 1 END AS INTEGER) AS bucket
FROM click_events
"""


def sql_user_filter(spark: SparkSession, root: str) -> DataFrame:
    """Clicks registered as a view and queried with SQL text: the crawler's click times."""
    read_table(spark, root, "click_events").createOrReplaceTempView("clicks")
    return spark.sql(
        f"SELECT user_name, timestamp_millis(ts_ms) AS ts FROM clicks WHERE user_name = '{CRAWLER}'"
    )


SQL_USER_FILTER_SQL = """
SELECT user_name, epoch_ms(ts_ms) AS ts FROM click_events WHERE user_name = 'loadcheck.bot'
"""


def clicks_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user: all clicks and clicks with a known URL."""
    return clicks(spark, root).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("clicks"), F.count("url").alias("url_clicks")
    )


CLICKS_BY_USER_SQL = """
SELECT user_name, count(*) AS clicks, count(url) AS url_clicks
FROM (SELECT DISTINCT * FROM click_events) GROUP BY user_name
"""


def click_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and distinct clicks of the archive."""
    return read_table(spark, root, "click_events").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct("click_id").alias("distinct_clicks")
    )


CLICK_TOTALS_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT click_id) AS distinct_clicks FROM click_events
"""


def most_active_user(spark: SparkSession, root: str) -> DataFrame:
    """The user with the most clicks; ties go to the user whose last click came last.

    A user's m-th click is their last one, so one grouped pass gives both the count
    and the time it was reached; the single winner comes from a top-1 that merges
    per-partition winners.
    """
    per_user = clicks(spark, root).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("cnt"), F.max(F.struct("ts_ms", "click_id")).alias("last")
    )
    top = per_user.orderBy(F.col("cnt").desc(), F.col("last").desc()).limit(1)
    return top.select("user_name", "cnt", event_time("last.ts_ms").alias("reached_at"))


MOST_ACTIVE_USER_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
u AS (SELECT user_name, count(*) AS cnt, max(ts_ms) AS last_ts, max_by(click_id, (ts_ms, click_id)) AS k
      FROM c GROUP BY user_name)
SELECT user_name, cnt, epoch_ms(last_ts) AS reached_at FROM u
ORDER BY cnt DESC, last_ts DESC, k DESC LIMIT 1
"""


def weighted_avg(value: str, weight) -> F.Column:
    """Integer weighted mean ``sum(v * w) div sum(w)`` (truncating toward zero), summed
    as decimal so it cannot overflow; null when either sum is zero."""
    num = F.sum(F.col(value).cast("decimal(38,0)") * weight)
    den = F.sum(F.lit(1).cast("decimal(38,0)") * weight)
    a, b = F.abs(num), F.abs(den)
    magnitude = (a - F.pmod(a, b)) / b
    q = F.when(F.signum(num) * F.signum(den) < 0, -magnitude).otherwise(magnitude)
    return F.when((den == 0) | (num == 0), F.lit(None)).otherwise(q).cast("bigint")


def weighted_avg_ts(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate function example: integer weighted mean click time per user and URL."""
    return clicks(spark, root).groupBy("user_name", "url").agg(
        F.count(F.lit(1)).alias("clicks"), weighted_avg("ts_ms", F.lit(1)).alias("avg_ts_ms")
    )


WEIGHTED_AVG_TS_SQL = """
SELECT user_name, url, count(*) AS clicks,
       CASE WHEN sum(ts_ms) = 0 THEN NULL ELSE CAST(sum(CAST(ts_ms AS HUGEINT)) // count(*) AS BIGINT) END AS avg_ts_ms
FROM (SELECT DISTINCT * FROM click_events) GROUP BY user_name, url
"""


def first_n_clicks(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The first ``n`` clicks of the history in (time, id) order."""
    head = clicks(spark, root).orderBy("ts_ms", "click_id").limit(n)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy("ts_ms", "click_id")).cast("int"))
    return ranked.select("rank", "click_id", "user_name", "url", event_time("ts_ms").alias("ts"))


FIRST_N_CLICKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts_ms, click_id) AS INTEGER) AS rank, click_id, user_name, url,
       epoch_ms(ts_ms) AS ts
FROM (SELECT DISTINCT * FROM click_events) ORDER BY ts_ms, click_id LIMIT 2
"""


def number_user_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Number each user's clicks in (time, id) order, 1, 2, ... without gaps."""
    c = read_table(spark, root, "click_events").select("click_id", "user_name", "ts_ms")
    return with_position(c, ["user_name"], ["ts_ms", "click_id"], "ts_ms", out="row_num", distinct=True).select(
        "click_id", "user_name", "row_num"
    )


NUMBER_USER_CLICKS_SQL = """
SELECT click_id, user_name, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms, click_id) AS row_num
FROM (SELECT DISTINCT * FROM click_events)
"""


def top_users_all_time(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The ``n`` users with the most clicks; ties by name."""
    counts = clicks(spark, root).groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))
    head = counts.orderBy(F.col("cnt").desc(), "user_name").limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("cnt").desc(), "user_name")).cast("int")
    return head.select(rank.alias("rank"), "user_name", "cnt")


TOP_USERS_ALL_TIME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, user_name) AS INTEGER) AS rank, user_name, cnt
FROM (SELECT user_name, count(*) AS cnt FROM (SELECT DISTINCT * FROM click_events) GROUP BY user_name)
ORDER BY cnt DESC, user_name LIMIT 2
"""


def merge_click_streams(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of clicks and login attempts in one page-event shape."""
    shape = ["source", "event_id", "user_name", "url", "ts"]
    c = clicks(spark, root).select(
        F.lit("click").alias("source"), F.col("click_id").alias("event_id"), "user_name", "url",
        event_time("ts_ms").alias("ts"),
    )
    lg = logins(spark, root).select(
        F.lit("login").alias("source"), F.col("login_id").alias("event_id"), "user_name", "url",
        event_time("ts_ms").alias("ts"),
    )
    return c.select(shape).unionByName(lg.select(shape))


MERGE_CLICK_STREAMS_SQL = """
SELECT 'click' AS source, click_id AS event_id, user_name, url, epoch_ms(ts_ms) AS ts
FROM (SELECT DISTINCT * FROM click_events)
UNION ALL
SELECT 'login', login_id, user_name, url, epoch_ms(ts_ms) FROM (SELECT DISTINCT * FROM login_events)
"""
