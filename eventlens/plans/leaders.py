"""Who leads the click count at any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.sequence import time_bucket, with_position
from eventlens.tables import clicks

RUNNING_LEADER_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms, click_id) AS n FROM (SELECT DISTINCT * FROM click_events)),
m AS (SELECT click_id, ts_ms, max((n, ts_ms, click_id, user_name)) OVER (ORDER BY ts_ms, click_id) AS m FROM n)
SELECT click_id, epoch_ms(ts_ms) AS ts, m[4] AS leader, m[1] AS leader_cnt FROM m
"""


def running_leader(spark: SparkSession, root: str, bucket_ms: int = 1_000) -> DataFrame:
    """After every click, the user with the most clicks so far and their number; of several,
    the one who reached it last.

    A click's place among its user's clicks is a count that somebody has reached at that
    moment. The leader is the holder of the greatest one so far, the latest on a tie: a
    running maximum, taken inside short stretches of time and carried on by a table with
    one row for each stretch, so no task sorts all clicks.
    """
    c = clicks(spark, root, "click_id", "user_name", "ts_ms")
    c = with_position(c, ["user_name"], ["ts_ms", "click_id"], "ts_ms", out="n").withColumn("stretch", time_bucket("ts_ms", bucket_ms))
    reached = F.struct("n", "ts_ms", "click_id", "user_name")
    ends = c.groupBy("stretch").agg(F.max(reached).alias("most"))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("stretch", F.max("most").over(earlier).alias("before"))
    so_far = F.max(reached).over(Window.partitionBy("stretch").orderBy("ts_ms", "click_id").rowsBetween(Window.unboundedPreceding, 0))
    led = c.withColumn("most", so_far).join(ends, "stretch").withColumn("most", F.greatest("most", "before"))
    return led.select("click_id", F.timestamp_millis("ts_ms").alias("ts"), F.col("most.user_name").alias("leader"),
                      F.col("most.n").cast("long").alias("leader_cnt"))
