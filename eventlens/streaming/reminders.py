"""Notices that wait on event time and are withdrawn by a later event."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import event_time
from eventlens.streaming.ordered import Derived, run_ordered


def abandoned_carts(clicks: DataFrame, out: str, checkpoint: str, wait_ms: int = 10_000) -> None:
    """A notice ``wait_ms`` after each view of a user's cart, unless the user has gone to the
    checkout by then. Views and checkouts are kept for ``wait_ms``. Each notice is written once."""
    page = F.lower(F.trim("url"))

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        after = Window.partitionBy("user_name").orderBy("ts_ms").rangeBetween(1, wait_ms)
        facts = rows.withColumn("answered", F.max(F.when(page == "/checkout", True)).over(after))
        notice = F.col("ts_ms") + wait_ms
        found = facts.where((page == "/cart") & F.col("answered").isNull() & (notice >= since) & (notice < now))
        found = found.select("user_name", event_time("ts_ms").alias("cart_ts"), event_time(notice).alias("notice_time")).distinct()
        return facts, found, facts.where(notice >= now)

    run_ordered(clicks.select("user_name", "ts_ms", "url"), derive, out, checkpoint, wanted=page.isin("/cart", "/checkout"), kept="")


ABANDONED_CARTS_SQL = """
WITH c AS (SELECT DISTINCT user_name, ts_ms, lower(trim(url, ' ')) AS page FROM click_events)
SELECT user_name, epoch_ms(ts_ms) AS cart_ts, epoch_ms(ts_ms + 10000) AS notice_time
FROM c WHERE page = '/cart' AND NOT EXISTS (
  SELECT 1 FROM c o WHERE o.user_name = c.user_name AND o.page = '/checkout' AND o.ts_ms > c.ts_ms AND o.ts_ms <= c.ts_ms + 10000)
"""
