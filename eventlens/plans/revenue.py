"""Revenue of the shop's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import folded_status
from eventlens.operators.joins import latest_before
from eventlens.tables import clicks, read_table

LAST_PAGE_REVENUE_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
credited AS (
  SELECT o.order_id, arg_max(c.url, (c.ts_ms, c.click_id)) FILTER (c.url IS NOT NULL) AS any_url,
         max((c.ts_ms, c.click_id)) AS latest, max((c.ts_ms, c.click_id)) FILTER (c.url IS NOT NULL) AS with_url
  FROM user_orders o LEFT JOIN c ON c.user_name = o.user_name AND c.ts_ms BETWEEN o.ts_ms - 5000 AND o.ts_ms
  GROUP BY o.order_id),
r AS (SELECT DISTINCT * FROM provider_receipts WHERE lower(trim(status, ' ')) = 'success'),
paid AS (
  SELECT order_id, sum(coalesce(amount, 0)) AS amount FROM r
  WHERE EXISTS (SELECT 1 FROM app_payments p WHERE p.order_id = r.order_id AND r.ts_ms BETWEEN p.ts_ms - 4000 AND p.ts_ms + 5000)
  GROUP BY order_id)
SELECT CASE WHEN latest = with_url THEN any_url END AS url, count(*) AS orders, count(paid.order_id) AS paid_orders,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS revenue
FROM credited LEFT JOIN paid USING (order_id) GROUP BY 1
"""


def last_page_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders, paid orders and confirmed revenue of the last page each buyer saw in the five
    seconds before ordering. A payment is confirmed by a successful receipt from four seconds
    before to five seconds after it; each receipt counts once."""
    orders = read_table(spark, root, "user_orders").select("order_id", "user_name", "ts_ms")
    seen = latest_before(orders, clicks(spark, root, "click_id", "user_name", "url", "ts_ms"), "user_name", "ts_ms", "ts_ms",
                         5_000, "click_id", "url")
    payments = read_table(spark, root, "app_payments").select(F.col("order_id").alias("paid_id"), F.col("ts_ms").alias("paid_ms"))
    receipts = read_table(spark, root, "provider_receipts").where(folded_status("status") == "success").distinct()
    fits = (F.col("order_id") == F.col("paid_id")) & (F.col("ts_ms") - F.col("paid_ms")).between(-4_000, 5_000)
    paid = receipts.join(payments, fits, "left_semi").groupBy("order_id").agg(F.sum(F.coalesce("amount", F.lit(0))).alias("amount"))
    return seen.join(paid, "order_id", "left").groupBy(F.col("latest.url").alias("url")).agg(
        F.count("*").alias("orders"), F.count("amount").alias("paid_orders"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"))
