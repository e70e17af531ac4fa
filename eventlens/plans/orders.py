"""Order, payment and receipt jobs: attribution, reconciliation and message shaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.encode import json_payload, pack_fields
from eventlens.functions.time import event_time, render_seconds
from eventlens.operators.joins import interval_join, interval_matched
from eventlens.tables import clicks, read_table

# Receipts count for a payment from 4 s before to 5 s after it.
RECEIPT_BEFORE_MS, RECEIPT_AFTER_MS = 4_000, 5_000
# Clicks lead to an order from 5 s before to 10 s after it.
CLICK_BEFORE_MS, CLICK_AFTER_MS = 5_000, 10_000


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_orders")


def attributed_clicks(orders: DataFrame, cl: DataFrame) -> DataFrame:
    """Pairs of an order and a click of the same user from 5 s before to 10 s after it."""
    o = orders.select("order_id", F.col("user_name").alias("o_user"), F.col("ts_ms").alias("o_ts"))
    c = cl.select("click_id", "user_name", "url", F.col("ts_ms").alias("c_ts"))
    return interval_join(o, c, [("o_user", "user_name")], "o_ts", "c_ts", -CLICK_BEFORE_MS, CLICK_AFTER_MS)


def order_click_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each order paired with the same user's clicks from 5 s before to 10 s after it."""
    pairs = attributed_clicks(_orders(spark, root), clicks(spark, root))
    return pairs.select(
        "order_id", "click_id", "user_name", event_time("o_ts").alias("order_ts"),
        event_time("c_ts").alias("click_ts"), "url",
    )


ORDER_CLICK_ATTRIBUTION_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events)
SELECT o.order_id, c.click_id, c.user_name, epoch_ms(o.ts_ms) AS order_ts, epoch_ms(c.ts_ms) AS click_ts, c.url
FROM user_orders o JOIN c ON o.user_name = c.user_name
 AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000
"""


def _payments(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "app_payments").dropDuplicates()
    return p.select(F.col("order_id").alias("p_order"), F.col("item").alias("p_item"), F.col("ts_ms").alias("p_ts"))


def _receipts(spark: SparkSession, root: str) -> DataFrame:
    r = read_table(spark, root, "provider_receipts").dropDuplicates()
    return r.select(
        F.col("order_id").alias("r_order"), F.col("status").alias("r_status"),
        F.col("amount").alias("r_amount"), F.col("ts_ms").alias("r_ts"),
    )


def reconcile(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Matched and left-only payments and right-only receipts.

    ``payments``: ``p_order, p_item, p_ts``; ``receipts``: ``r_order, r_status,
    r_amount, r_ts`` (both already distinct). A receipt matches a payment with the
    same id from 4 s before to 5 s after it; a matched payment reports its earliest
    matching receipt (then the smallest amount, nulls last).
    """
    pairs = interval_join(
        payments, receipts, [("p_order", "r_order")], "p_ts", "r_ts", -RECEIPT_BEFORE_MS, RECEIPT_AFTER_MS
    )
    best = pairs.groupBy("p_order", "p_item", "p_ts").agg(
        F.min(F.struct("r_ts", F.col("r_amount").isNull().alias("_null"), "r_amount")).alias("_best")
    )
    paid = payments.join(best, ["p_order", "p_item", "p_ts"], "left").select(
        F.col("p_order").alias("order_id"),
        event_time("p_ts").alias("pay_ts"),
        event_time("_best.r_ts").alias("receipt_ts"),
        F.col("_best.r_amount").alias("amount"),
        F.when(F.col("_best").isNull(), F.lit("left_only")).otherwise(F.lit("matched")).alias("status"),
    )
    # Receipt r matches payment p  <=>  p lies from 5 s before to 4 s after r.
    flagged = interval_matched(
        receipts, payments, [("r_order", "p_order")], "r_ts", "p_ts", -RECEIPT_AFTER_MS, RECEIPT_BEFORE_MS,
        ["r_order", "r_status", "r_amount", "r_ts"],
    )
    unpaid = flagged.filter(~F.col("matched")).select(
        F.col("r_order").alias("order_id"),
        F.lit(None).cast("timestamp").alias("pay_ts"),
        event_time("r_ts").alias("receipt_ts"),
        F.col("r_amount").alias("amount"),
        F.lit("right_only").alias("status"),
    )
    return paid.unionByName(unpaid)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Payments reconciled with provider receipts by order id within a time bound."""
    return reconcile(_payments(spark, root), _receipts(spark, root))


PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT * FROM app_payments), r AS (SELECT DISTINCT * FROM provider_receipts),
m AS (SELECT p.order_id, p.item, p.ts_ms AS pts,
             min((r.ts_ms, r.amount IS NULL, r.amount)) AS b
      FROM p JOIN r ON p.order_id = r.order_id AND r.ts_ms BETWEEN p.ts_ms - 4000 AND p.ts_ms + 5000
      GROUP BY 1, 2, 3)
SELECT p.order_id, epoch_ms(p.ts_ms) AS pay_ts, epoch_ms(m.b[1]) AS receipt_ts, m.b[3] AS amount,
       CASE WHEN m.b IS NULL THEN 'left_only' ELSE 'matched' END AS status
FROM p LEFT JOIN m ON p.order_id = m.order_id AND p.item = m.item AND p.ts_ms = m.pts
UNION ALL
SELECT r.order_id, NULL, epoch_ms(r.ts_ms), r.amount, 'right_only' FROM r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.order_id = r.order_id AND r.ts_ms BETWEEN p.ts_ms - 4000 AND p.ts_ms + 5000)
"""


def attributed_paid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Per order: nearby clicks, whether the app reported a payment and whether the
    provider confirmed one within the reconciliation bound."""
    orders = _orders(spark, root)
    nearby = attributed_clicks(orders, clicks(spark, root)).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("nearby_clicks")
    )
    payments = _payments(spark, root)
    paid_ids = payments.select(F.col("p_order").alias("order_id")).distinct().withColumn("paid", F.lit(True))
    confirmed_ids = (
        interval_join(payments, _receipts(spark, root), [("p_order", "r_order")], "p_ts", "r_ts",
                      -RECEIPT_BEFORE_MS, RECEIPT_AFTER_MS)
        .select(F.col("p_order").alias("order_id"))
        .distinct()
        .withColumn("confirmed", F.lit(True))
    )
    out = orders.select("order_id", "user_name").join(nearby, "order_id", "left").join(
        paid_ids, "order_id", "left").join(confirmed_ids, "order_id", "left")
    return out.select(
        "order_id", "user_name",
        F.coalesce("nearby_clicks", F.lit(0)).alias("nearby_clicks"),
        F.coalesce("paid", F.lit(False)).alias("paid"),
        F.coalesce("confirmed", F.lit(False)).alias("confirmed"),
    )


ATTRIBUTED_PAID_ORDERS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events)
SELECT o.order_id, o.user_name,
  (SELECT count(*) FROM c WHERE c.user_name = o.user_name AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms + 10000)
    AS nearby_clicks,
  EXISTS (SELECT 1 FROM app_payments p WHERE p.order_id = o.order_id) AS paid,
  EXISTS (SELECT 1 FROM app_payments p JOIN provider_receipts r ON p.order_id = r.order_id
          AND r.ts_ms BETWEEN p.ts_ms - 4000 AND p.ts_ms + 5000 WHERE p.order_id = o.order_id) AS confirmed
FROM user_orders o
"""


def order_json_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The two-field JSON message published for each order."""
    o = _orders(spark, root)
    payload = json_payload(create_date=render_seconds(event_time("ts_ms")), task_node=F.col("user_name"))
    return o.select("order_id", payload.alias("payload"))


def pack_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Orders encoded as length-prefixed UTF-8 fields (user name, then address)."""
    return _orders(spark, root).select("order_id", pack_fields("user_name", "address").alias("payload"))


PACK_PAYLOADS_SQL = """
SELECT order_id,
  unhex(lpad(printf('%X', octet_length(encode(coalesce(user_name, '')))), 8, '0')) || encode(coalesce(user_name, ''))
  || unhex(lpad(printf('%X', octet_length(encode(coalesce(address, '')))), 8, '0')) || encode(coalesce(address, ''))
    AS payload
FROM user_orders
"""


def merge_mapped_events(spark: SparkSession, root: str) -> DataFrame:
    """Orders and payments mapped to one event shape and merged (bag union)."""
    o = _orders(spark, root).select(
        F.lit("order").alias("kind"), "order_id", F.col("address").alias("detail"), event_time("ts_ms").alias("ts")
    )
    p = read_table(spark, root, "app_payments").select(
        F.lit("payment").alias("kind"), "order_id", F.col("item").alias("detail"), event_time("ts_ms").alias("ts")
    )
    return o.unionByName(p)


MERGE_MAPPED_EVENTS_SQL = """
SELECT 'order' AS kind, order_id, address AS detail, epoch_ms(ts_ms) AS ts FROM user_orders
UNION ALL SELECT 'payment', order_id, item, epoch_ms(ts_ms) FROM app_payments
"""
