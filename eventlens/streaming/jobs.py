"""Streaming jobs. Each takes streaming DataFrames (a live topic, or files arriving
in a folder), a sink folder and a checkpoint folder, and runs until the available
input is consumed; running again with the same checkpoint resumes where the last
run stopped. Results land in exactly-once sinks and are read back as tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.text import folded_status
from eventlens.functions.time import event_time
from eventlens.operators.timers import reports_from
from eventlens.operators.windows import pv_uv, top_n
from eventlens.plans.text import word_count
from eventlens.streaming.histories import NUMBERS, last_clicks, numbered, window_end
from eventlens.streaming.ordered import Derived, run_ordered
from eventlens.streaming.runner import run_foreach_batch, run_to_files
from eventlens.streaming.sinks import latest_per_key, read_batches, write_batch

DELAY = "10 seconds"


def timed(stream: DataFrame, ms_col: str = "ts_ms", out: str = "ts", delay: str = DELAY) -> DataFrame:
    """Event-time column from epoch milliseconds with a watermark ``delay`` behind it."""
    return stream.withColumn(out, F.timestamp_millis(F.col(ms_col))).withWatermark(out, delay)


def distinct_by(stream: DataFrame, key: str, ts: str = "ts") -> DataFrame:
    """Drop redelivered copies (whole-row repeats share key and event time); the
    deduplication state of a key is dropped once the watermark passes its time."""
    return stream.dropDuplicates([key, ts])


# ---------------------------------------------------------------- windows


def _window_bounds(size_s: int) -> list[Column]:
    end = F.col("due_ms") + 1
    return [event_time(end - size_s * 1000).alias("window_start"), event_time(end).alias("window_end")]


def trending_urls(clicks: DataFrame, out: str, checkpoint: str, size_s: int = 10, slide_s: int = 5, n: int = 2) -> None:
    """Top ``n`` URLs per sliding window, each window written once after it closes. A click
    is late only in windows that have closed."""
    size, slide = size_s * 1000, slide_s * 1000
    into = F.pmod("ts_ms", F.lit(slide))
    # The earliest and the latest window that hold a click, by their last milliseconds.
    first = F.col("ts_ms") + F.pmod(size - 1 - into, F.lit(slide))

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        counts = rows.groupBy("due_ms", "url").agg(F.count(F.lit(1)).alias("cnt"))
        top = top_n(counts, ["due_ms"], [F.col("cnt").desc(), F.col("url")], n)
        return rows, top.select(*_window_bounds(size_s), "url", "cnt", "rank"), None

    last_ms = F.explode(F.sequence(first, F.col("ts_ms") - into + size - 1, F.lit(slide)))
    run_ordered(clicks.select("click_id", "url", "ts_ms"), derive, out, checkpoint, due=last_ms, wanted=F.col("url").isNotNull())


def window_pv_uv(clicks: DataFrame, out: str, checkpoint: str, size_s: int = 10) -> None:
    """PV and exact UV per tumbling window, each window written once after it closes."""

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        return rows, pv_uv(rows, ["due_ms"], "user_name").select(*_window_bounds(size_s), "pv", "uv"), None

    run_ordered(clicks.select("click_id", "user_name", "ts_ms"), derive, out, checkpoint, due=window_end(size_s * 1000))


def click_sessions(clicks: DataFrame, out: str, checkpoint: str, gap_s: int = 5) -> None:
    """Per-user gap sessions, each written once the watermark passes its end. An open
    session is kept as one row: its last click with its start and count."""
    gap = gap_s * 1000

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        order = Window.partitionBy("user_name").orderBy("ts_ms")
        begins = F.when(F.col("ts_ms") - F.lag("ts_ms").over(order) <= gap, 0).otherwise(1)
        facts = rows.withColumn("begins", begins).withColumn("s", F.sum("begins").over(order)).groupBy("user_name", "s").agg(
            F.max("ts_ms").alias("ts_ms"), F.max("click_id").alias("click_id"), F.max("due_ms").alias("due_ms"),
            F.min(F.coalesce("start_ms", "ts_ms")).alias("start_ms"), F.sum(F.coalesce("cnt", F.lit(1))).alias("cnt"))
        end = F.col("ts_ms") + gap
        found = facts.where(end < now).select(
            "user_name", event_time("start_ms").alias("session_start"), event_time(end).alias("session_end"), "cnt")
        return facts, found, facts.where(end >= now)

    run_ordered(clicks.select("user_name", "ts_ms", "click_id"), derive, out, checkpoint, kept="start_ms long, cnt long", key="user_name")


def word_count_running(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Running word totals in update mode: every batch writes the words it changed."""
    run_foreach_batch(word_count(lines), lambda b, i: write_batch(b, i, out), checkpoint, mode="update")


def read_word_totals(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, out), ["word"])


def interval_pairs(orders: DataFrame, clicks: DataFrame, out: str, checkpoint: str,
                   before_ms: int = 5_000, after_ms: int = 10_000) -> None:
    """Stream-stream join of orders with the same user's clicks in a time range; the
    watermarks on both sides bound the join state."""
    o = timed(orders, out="order_ts").select("order_id", F.col("user_name").alias("o_user"), "order_ts")
    c = distinct_by(timed(clicks, out="click_ts"), "click_id", "click_ts").select(
        "click_id", "user_name", "url", "click_ts"
    )
    cond = (
        (F.col("o_user") == F.col("user_name"))
        & (F.col("click_ts") >= F.col("order_ts") - F.expr(f"INTERVAL {before_ms} MILLISECONDS"))
        & (F.col("click_ts") <= F.col("order_ts") + F.expr(f"INTERVAL {after_ms} MILLISECONDS"))
    )
    pairs = o.join(c, cond).select("order_id", "click_id", "user_name", "order_ts", "click_ts", "url")
    run_to_files(pairs, out, checkpoint)


# ---------------------------------------------------------------- keyed patterns


def login_failures(logins: DataFrame, out: str, checkpoint: str) -> None:
    """Three directly consecutive failed logins per user in event-time order, each match
    written once. Of a user, only failures since the last success are kept, two at most."""

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        order = Window.partitionBy("user_name").orderBy("ts_ms", "login_id")
        earlier = {f"{c}_{k}": F.lag(c, k).over(order) for c in ("ts_ms", "login_id", "fail") for k in (1, 2)}
        facts = rows.withColumns(earlier | {
            "open": F.col("fail") & F.lead("ts_ms", 2).over(order).isNull() & F.coalesce(F.lead("fail").over(order), F.lit(True))})
        found = facts.where((F.col("due_ms") >= since) & F.col("fail") & F.col("fail_1") & F.col("fail_2")).select(
            "user_name", F.col("login_id_2").alias("first_login_id"), event_time("ts_ms_2").alias("first_ts"),
            event_time("ts_ms_1").alias("second_ts"), event_time("ts_ms").alias("third_ts"))
        return facts, found, facts.where("open")

    fail = F.coalesce(folded_status("status") == "fail", F.lit(False)).alias("fail")
    run_ordered(logins.select("user_name", "ts_ms", "login_id", fail), derive, out, checkpoint, kept="", key="user_name")


def fraud_alerts(txns: DataFrame, out: str, checkpoint: str, low: float = 1.0, high: float = 500.0,
                 within_ms: int = 60_000) -> None:
    """Small-then-large alerts per account, each written once; an account's last small
    charge is kept for ``within_ms``."""

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        order = Window.partitionBy("account_id").orderBy("ts_ms", "txn_id")
        facts = rows.withColumns({
            "small": F.lag(F.struct("ts_ms", "txn_id", "amount")).over(order), "last": F.lead("ts_ms").over(order).isNull()})
        alert = (F.col("small.amount") < low) & (F.col("amount") > high) & (F.col("ts_ms") - F.col("small.ts_ms") <= within_ms)
        found = facts.where(alert).select(
            "account_id", F.col("small.txn_id").alias("small_txn_id"), F.col("txn_id").alias("large_txn_id"),
            event_time("small.ts_ms").alias("small_ts"), event_time("ts_ms").alias("large_ts"),
            F.col("small.amount").alias("small_amount"), F.col("amount").alias("large_amount"))
        return facts, found, facts.where(F.col("last") & (F.col("amount") < low) & (F.col("ts_ms") + within_ms >= now))

    run_ordered(txns.select("account_id", "ts_ms", "txn_id", "amount"), derive, out, checkpoint, kept="", key="account_id")


def periodic_pv_report(clicks: DataFrame, out: str, checkpoint: str, wait_ms: int = 10_000) -> None:
    """Per-user event-time timers: a click arms a ``wait_ms`` timer when none is pending;
    a firing reports the user's clicks so far. The clicks since a pending timer was armed
    are kept with their numbers, or else the user's last click."""

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        user = Window.partitionBy("user_name")
        until = user.orderBy("ts_ms").rangeBetween(0, wait_ms)
        facts = numbered(rows).withColumn("open", F.coalesce("open", F.lit(True)))
        facts = facts.withColumns({"le": F.max("seq").over(until), "last": last_clicks(1)})
        waiting = facts.where("open").withColumn("entry", F.min("seq").over(user))
        fired = reports_from(waiting.select(F.col("user_name").alias("key"), F.lit(0).cast("long").alias("chunk"), "ts_ms", "seq", "le", "entry"),
                             wait_ms).where(F.col("report_ms") < now)
        told = fired.groupBy(F.col("key").alias("user_name")).agg(F.max("pv").alias("told"))
        keep = facts.join(told, "user_name", "left").withColumn("open", F.col("open") & (F.col("seq") > F.coalesce("told", F.lit(0))))
        return facts, fired.select(F.col("key").alias("user_name"), event_time("report_ms").alias("report_time"), "pv"), keep.where("open or last")

    run_ordered(clicks.select("user_name", "ts_ms", "click_id"), derive, out, checkpoint, kept=f"{NUMBERS}, open boolean", key="user_name")


def reconciliation(payments: DataFrame, receipts: DataFrame, out: str, checkpoint: str,
                   before_ms: int = 4_000, after_ms: int = 5_000) -> None:
    """Payments and receipts matched per order id as they arrive; a payment is reported
    once no receipt can still match it, an unmatched receipt once no payment can.
    Rows are kept only for the matching horizon."""
    paid = F.col("is_payment")

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        order = Window.partitionBy("order_id").orderBy("ts_ms")
        receipt = F.min(F.when(~paid, F.col("ts_ms"))).over(order.rangeBetween(-before_ms, after_ms))
        payment = F.min(F.when(paid, F.col("ts_ms"))).over(order.rangeBetween(-after_ms, before_ms))
        facts = rows.withColumn("match_ms", F.when(paid, receipt).otherwise(payment))
        told = F.col("ts_ms") + F.when(paid, after_ms).otherwise(before_ms)
        status = F.when(~paid, "right_only").when(F.col("match_ms").isNull(), "left_only").otherwise("matched")
        found = facts.where((told >= since) & (told < now) & (paid | F.col("match_ms").isNull())).select(
            "order_id", event_time(F.when(paid, F.col("ts_ms"))).alias("pay_ts"),
            event_time(F.when(paid, F.col("match_ms")).otherwise(F.col("ts_ms"))).alias("receipt_ts"), status.alias("status"))
        return facts, found, facts.where(F.col("ts_ms") + before_ms + after_ms >= now)

    none = F.lit(None)
    p = payments.select("order_id", "ts_ms", F.lit(True).alias("is_payment"), "item", none.cast("string").alias("status"), none.cast("int").alias("amount"))
    r = receipts.select("order_id", "ts_ms", F.lit(False).alias("is_payment"), none.cast("string").alias("item"), "status", "amount")
    run_ordered([p, r], derive, out, checkpoint, kept="", key="order_id")
