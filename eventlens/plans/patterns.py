"""Sequence patterns: consecutive failed logins, small-then-large card charges and a
relaxed failure-then-success match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import folded_status
from eventlens.functions.time import event_time
from eventlens.operators.sequence import (
    CHUNK,
    DEFAULT_BUCKET_MS,
    DEFAULT_CHUNK_ROWS,
    HALO,
    chunk_window,
    drop_halo,
    time_bucket,
    with_halo,
    with_position,
    with_time_halo_ahead,
)
from eventlens.tables import clicks, logins, read_table


def match_consecutive(
    df: DataFrame, key: str, order: list[str], ts_ms: str, flag: str, steps: int, chunk_rows: int = DEFAULT_CHUNK_ROWS,
    distinct: bool = False,
) -> DataFrame:
    """Every run of ``steps`` adjacent rows of a key (in ``order``) whose ``flag`` is
    true; matches may overlap. Each match is reported on its last row, with
    ``_rows``: the matched rows' ``seq``, ``id`` (``order[-1]``) and ``t`` (``ts_ms``),
    oldest first. With ``distinct``, repeated rows are removed on the way in."""
    d = with_halo(with_position(df, [key], order, ts_ms, distinct=distinct), [key], "seq", steps - 1, chunk_rows)
    w = chunk_window([key], "seq")
    frame = w.rowsBetween(-(steps - 1), 0)
    d = d.withColumn("_n", F.count(F.when(F.col(flag), 1)).over(frame)).withColumn(
        "_rows", F.collect_list(F.struct("seq", F.col(order[-1]).alias("id"), F.col(ts_ms).alias("t"))).over(frame)
    )
    return drop_halo(d).filter(F.col("_n") == steps).withColumn("_rows", F.array_sort("_rows"))


def consecutive_login_failures(spark: SparkSession, root: str, steps: int = 3) -> DataFrame:
    """Three directly consecutive failed logins of a user, in event-time order."""
    raw = read_table(spark, root, "login_events")
    lg = raw.select("login_id", "user_name", "ts_ms", F.coalesce(folded_status("status") == "fail", F.lit(False)).alias("_fail"))
    m = match_consecutive(lg, "user_name", ["ts_ms", "login_id"], "ts_ms", "_fail", steps, distinct=True)
    return m.select(
        "user_name",
        F.col("_rows")[0]["id"].alias("first_login_id"),
        event_time(F.col("_rows")[0]["t"]).alias("first_ts"),
        event_time(F.col("_rows")[1]["t"]).alias("second_ts"),
        event_time(F.col("_rows")[2]["t"]).alias("third_ts"),
    )


CONSECUTIVE_LOGIN_FAILURES_SQL = """
WITH l AS (SELECT DISTINCT * FROM login_events),
f AS (SELECT user_name, login_id, ts_ms, coalesce(lower(trim(status)) = 'fail', false) AS fl FROM l),
w AS (SELECT *, lead(fl, 1) OVER w AS f1, lead(fl, 2) OVER w AS f2, lead(ts_ms, 1) OVER w AS t1,
             lead(ts_ms, 2) OVER w AS t2 FROM f WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, login_id))
SELECT user_name, login_id AS first_login_id, epoch_ms(ts_ms) AS first_ts, epoch_ms(t1) AS second_ts,
       epoch_ms(t2) AS third_ts
FROM w WHERE fl AND f1 AND f2
"""


def small_then_large(
    df: DataFrame, key: str, id_col: str, ts_ms: str, amount: str, low: float, high: float, within_ms: int,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Adjacent pairs (in ``ts_ms, id`` order per key) where the first amount is below
    ``low``, the next above ``high`` and the gap at most ``within_ms``."""
    d = with_halo(with_position(df, [key], [ts_ms, id_col], ts_ms), [key], "seq", 1, chunk_rows)
    w = chunk_window([key], "seq")
    d = d.withColumn("_pid", F.lag(id_col).over(w)).withColumn("_pt", F.lag(ts_ms).over(w)).withColumn(
        "_pa", F.lag(amount).over(w)
    )
    alerts = drop_halo(d).filter(
        (F.col("_pa") < low) & (F.col(amount) > high) & (F.col(ts_ms) - F.col("_pt") <= within_ms)
    )
    return alerts


def small_then_large_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert when an account's charge below 1 is directly followed by one above 500 within a minute."""
    t = read_table(spark, root, "account_txns").select("txn_id", "account_id", "ts_ms", "amount")
    a = small_then_large(t, "account_id", "txn_id", "ts_ms", "amount", 1.0, 500.0, 60_000)
    return a.select(
        "account_id",
        F.col("_pid").alias("small_txn_id"),
        F.col("txn_id").alias("large_txn_id"),
        event_time("_pt").alias("small_ts"),
        event_time("ts_ms").alias("large_ts"),
        F.col("_pa").alias("small_amount"),
        F.col("amount").alias("large_amount"),
    )


SMALL_THEN_LARGE_ALERTS_SQL = """
WITH w AS (SELECT *, lead(txn_id) OVER w AS nid, lead(ts_ms) OVER w AS nts, lead(amount) OVER w AS na
           FROM account_txns WINDOW w AS (PARTITION BY account_id ORDER BY ts_ms, txn_id))
SELECT account_id, txn_id AS small_txn_id, nid AS large_txn_id, epoch_ms(ts_ms) AS small_ts, epoch_ms(nts) AS large_ts,
       amount AS small_amount, na AS large_amount
FROM w WHERE amount < 1 AND na > 500 AND nts - ts_ms <= 60000
"""


def login_sequence_match(spark: SparkSession, root: str, within_ms: int = 10_000, bucket_ms: int = 60_000) -> DataFrame:
    """Each failed login with the user's next successful login, if it follows within
    ``within_ms`` (other attempts may come between).

    The success a failure needs lies at most ``within_ms`` ahead, so logins are
    processed in time buckets carrying a halo of the successes from the next
    ``within_ms``; no user is sorted in one task.
    """
    lg = logins(spark, root).withColumn("_st", folded_status("status"))
    lg = lg.select("login_id", "user_name", "ts_ms", "_st")
    d = with_time_halo_ahead(lg, "ts_ms", within_ms, max(bucket_ms, within_ms))
    d = d.filter(~F.col(HALO) | (F.col("_st") == "success"))
    after = Window.partitionBy("user_name", CHUNK).orderBy("ts_ms", "login_id").rowsBetween(1, Window.unboundedFollowing)
    nxt = F.first(F.when(F.col("_st") == "success", F.struct("ts_ms", "login_id")), ignorenulls=True).over(after)
    d = d.withColumn("_s", nxt).filter(~F.col(HALO) & (F.col("_st") == "fail"))
    d = d.filter(F.col("_s").isNotNull() & (F.col("_s.ts_ms") - F.col("ts_ms") <= within_ms))
    return d.select(
        "user_name",
        F.col("login_id").alias("fail_login_id"),
        F.col("_s.login_id").alias("success_login_id"),
        event_time("ts_ms").alias("fail_ts"),
        event_time("_s.ts_ms").alias("success_ts"),
    )


LOGIN_SEQUENCE_MATCH_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_name, ts_ms, lower(trim(status)) AS st FROM login_events),
m AS (SELECT f.user_name, f.login_id AS fid, f.ts_ms AS fts,
             min((s.ts_ms, s.login_id)) AS s
      FROM l f JOIN l s ON f.user_name = s.user_name AND s.st = 'success'
        AND (s.ts_ms > f.ts_ms OR (s.ts_ms = f.ts_ms AND s.login_id > f.login_id))
      WHERE f.st = 'fail' GROUP BY 1, 2, 3)
SELECT user_name, fid AS fail_login_id, s[2] AS success_login_id, epoch_ms(fts) AS fail_ts, epoch_ms(s[1]) AS success_ts
FROM m WHERE s[1] - fts <= 10000
"""


def with_stretch(
    df: DataFrame, key: str, order: list[str], ts_ms: str, closes: Column, bucket_ms: int = DEFAULT_BUCKET_MS
) -> DataFrame:
    """Add ``stretch``: the number of the key's earlier rows where ``closes`` holds, so a
    closing row is the last of its stretch.

    A sequence pattern whose steps must not be separated by certain rows is then a plain
    aggregate over ``(key, stretch)``: repeated steps are counted, optional ones may be
    null. Rows are counted inside ``(key, time bucket)``; earlier buckets add one number each.
    """
    d = df.withColumn("_b", time_bucket(ts_ms, bucket_ms)).withColumn("_c", F.coalesce(closes, F.lit(False)).cast("long"))
    before = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = d.groupBy(key, "_b").agg(F.sum("_c").alias("_n")).select(
        key, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return d.join(offsets, [key, "_b"]).withColumn("stretch", F.col("_in") + F.col("_off")).drop("_b", "_c", "_in", "_off")


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Checkouts that follow one or more cart views, with an optional login after the first
    of them, and no home page or other checkout in between."""
    page = F.lower(F.trim("url"))
    c = clicks(spark, root, "click_id", "user_name", "url", "ts_ms").withColumn("page", page)
    c = c.filter(F.col("page").isin("/home", "/cart", "/login", "/checkout"))
    c = with_stretch(c, "user_name", ["ts_ms", "click_id"], "ts_ms", F.col("page").isin("/home", "/checkout"))

    def on(name: str) -> Column:
        return F.when(F.col("page") == name, F.struct("ts_ms", "click_id"))

    steps = c.groupBy("user_name", "stretch").agg(
        F.max(on("/checkout")).alias("checkout"), F.min(on("/cart")).alias("cart"), F.max(on("/login")).alias("login"),
        F.count(on("/cart")).alias("cart_cnt"))
    return steps.filter("checkout is not null and cart is not null").select(
        F.col("checkout.click_id").alias("checkout_id"), "user_name", event_time("checkout.ts_ms").alias("checkout_ts"),
        event_time("cart.ts_ms").alias("first_cart_ts"), "cart_cnt",
        F.when(F.col("login") > F.col("cart"), event_time("login.ts_ms")).alias("login_ts"))


CHECKOUT_FUNNEL_SQL = """
WITH c AS (SELECT DISTINCT click_id, user_name, ts_ms, lower(trim(url, ' ')) AS page FROM click_events),
k AS (SELECT o.click_id, o.user_name, o.ts_ms, max((b.ts_ms, b.click_id)) FILTER (WHERE b.click_id IS NOT NULL) AS since
      FROM c o LEFT JOIN c b ON b.user_name = o.user_name AND b.page IN ('/home', '/checkout')
        AND (b.ts_ms, b.click_id) < (o.ts_ms, o.click_id)
      WHERE o.page = '/checkout' GROUP BY 1, 2, 3),
s AS (SELECT k.click_id, k.user_name, k.ts_ms, min((c.ts_ms, c.click_id)) FILTER (WHERE c.page = '/cart') AS cart,
             max((c.ts_ms, c.click_id)) FILTER (WHERE c.page = '/login') AS login,
             count(*) FILTER (WHERE c.page = '/cart') AS cart_cnt
      FROM k JOIN c ON c.user_name = k.user_name AND (c.ts_ms, c.click_id) < (k.ts_ms, k.click_id)
        AND (k.since IS NULL OR (c.ts_ms, c.click_id) > k.since)
      GROUP BY 1, 2, 3)
SELECT click_id AS checkout_id, user_name, epoch_ms(ts_ms) AS checkout_ts, epoch_ms(cart[1]) AS first_cart_ts, cart_cnt,
       CASE WHEN login > cart THEN epoch_ms(login[1]) END AS login_ts
FROM s WHERE cart IS NOT NULL
"""
