"""One live report over several streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import folded_status
from eventlens.operators.windows import seconds
from eventlens.streaming.jobs import timed
from eventlens.streaming.runner import run_to_files

COUNTS = ["page_views", "orders", "payments", "receipts"]


def _counted(stream: DataFrame, keys: list[str], name: str, revenue: Column | None = None) -> DataFrame:
    """Distinct rows with their window ``w``, as one more of ``name``. A row is late only once
    its window has closed."""
    rows = timed(stream).withColumn("w", F.window("ts", seconds(60))).drop("ts").dropDuplicates([*keys, "w"])
    ones = [F.lit(int(c == name)).cast("long").alias(c) for c in COUNTS]
    return rows.select("w", *ones, (F.lit(0) if revenue is None else revenue).cast("long").alias("revenue"))


def live_shop_report(clicks: DataFrame, orders: DataFrame, payments: DataFrame, receipts: DataFrame, out: str,
                     checkpoint: str) -> None:
    """Page views, orders, payments, receipts and confirmed revenue of each minute.

    Each stream has its own watermark and Spark goes by the least of them, so a minute is
    written, once, when all four streams have passed its end. A stream without rows in a
    minute adds zeros. Tasks add up their rows before the shuffle, so a minute is a few rows
    there however busy it was.
    """
    paid = F.when(folded_status("status") == "success", F.coalesce("amount", F.lit(0))).otherwise(0)
    rows = _counted(clicks, ["click_id"], "page_views")
    for stream, name, revenue in ((orders, "orders", None), (payments, "payments", None), (receipts, "receipts", paid)):
        rows = rows.unionByName(_counted(stream, stream.columns, name, revenue))
    report = rows.groupBy("w").agg(*(F.sum(c).alias(c) for c in [*COUNTS, "revenue"]))
    run_to_files(report.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *COUNTS, "revenue"),
                 out, checkpoint)


LIVE_SHOP_REPORT_SQL = """
WITH e AS (
  SELECT ts_ms, 1 AS v, 0 AS o, 0 AS p, 0 AS r, 0 AS cents FROM (SELECT DISTINCT * FROM click_events)
  UNION ALL SELECT ts_ms, 0, 1, 0, 0, 0 FROM (SELECT DISTINCT * FROM user_orders)
  UNION ALL SELECT ts_ms, 0, 0, 1, 0, 0 FROM (SELECT DISTINCT * FROM app_payments)
  UNION ALL SELECT ts_ms, 0, 0, 0, 1, CASE WHEN lower(trim(status, ' ')) = 'success' THEN coalesce(amount, 0) ELSE 0 END
  FROM (SELECT DISTINCT * FROM provider_receipts))
SELECT epoch_ms(ts_ms // 60000 * 60000) AS window_start, epoch_ms(ts_ms // 60000 * 60000 + 60000) AS window_end,
       sum(v)::BIGINT AS page_views, sum(o)::BIGINT AS orders, sum(p)::BIGINT AS payments, sum(r)::BIGINT AS receipts,
       sum(cents)::BIGINT AS revenue
FROM e GROUP BY ts_ms // 60000
"""
