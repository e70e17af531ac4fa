"""Jobs joining clicks with the versioned URL rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.time import event_time
from eventlens.operators.joins import window_cogroup, window_join
from eventlens.operators.sequence import carried_max, time_bucket
from eventlens.tables import clicks, read_table


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "url_rules")


def url_rule_window_join(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Clicks paired with rule records of the same URL in the same tumbling window."""
    c = clicks(spark, root, "click_id", "url", "ts_ms").filter(F.col("url").isNotNull())
    r = _rules(spark, root).select("rule_id", F.col("url").alias("r_url"), "cnt", F.col("ts_ms").alias("r_ts"))
    j = window_join(c, r, [("url", "r_url")], "ts_ms", "r_ts", size_ms)
    return j.select(
        event_time("window_start_ms").alias("window_start"), "url", "click_id", "rule_id", "cnt",
        event_time("ts_ms").alias("click_ts"),
    )


URL_RULE_WINDOW_JOIN_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events)
SELECT epoch_ms(c.ts_ms // 10000 * 10000) AS window_start, c.url, c.click_id, r.rule_id, r.cnt,
       epoch_ms(c.ts_ms) AS click_ts
FROM c JOIN url_rules r ON c.url = r.url AND c.ts_ms // 10000 = r.ts_ms // 10000
"""


def url_window_cogroup(spark: SparkSession, root: str, size_ms: int = 10_000) -> DataFrame:
    """Per URL and tumbling window, the click ids and rule ids side by side."""
    c = clicks(spark, root).filter(F.col("url").isNotNull())
    r = _rules(spark, root).filter(F.col("url").isNotNull())
    g = window_cogroup(c, r, "url", "ts_ms", "ts_ms", "click_id", "rule_id", size_ms)
    return g.select(
        "url",
        event_time("window_start_ms").alias("window_start"),
        event_time(F.col("window_start_ms") + size_ms).alias("window_end"),
        F.col("left").alias("click_ids"),
        F.col("right").alias("rule_ids"),
    )


URL_WINDOW_COGROUP_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events WHERE url IS NOT NULL),
u AS (SELECT url, ts_ms // 10000 * 10000 AS s, click_id, NULL::BIGINT AS rule_id FROM c
      UNION ALL SELECT url, ts_ms // 10000 * 10000, NULL, rule_id FROM url_rules WHERE url IS NOT NULL)
SELECT url, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end,
       coalesce(list_sort(list(click_id) FILTER (WHERE click_id IS NOT NULL)), []) AS click_ids,
       coalesce(list_sort(list(rule_id) FILTER (WHERE rule_id IS NOT NULL)), []) AS rule_ids
FROM u GROUP BY url, s
"""


def rule_in_force(events: DataFrame, rules: DataFrame, ts_ms: str, bucket_ms: int = 60_000) -> DataFrame:
    """Attach ``_rule`` (struct ``ts_ms, rule_id, url``): the latest rule issued at or
    before each event's time, ties to the larger rule id; null before the first rule.

    Events and rules are merged in time buckets. Inside a bucket the running maximum
    of rule versions gives the rule in force; the last rule of all earlier buckets
    comes from a table of one row per bucket, so no task sees the whole timeline.
    """
    tagged_rules = rules.select(
        time_bucket("ts_ms", bucket_ms).alias("_b"),
        F.struct("ts_ms", "rule_id", "url").alias("_ver"),
        F.lit(None).cast(events.schema[ts_ms].dataType).alias("_t"),
        F.lit(0).alias("_kind"),
    )
    ev = events.withColumn("_b", time_bucket(ts_ms, bucket_ms)).withColumn("_kind", F.lit(1))
    ev = ev.withColumn("_ver", F.lit(None).cast(tagged_rules.schema["_ver"].dataType)).withColumn("_t", F.col(ts_ms))
    merged = ev.unionByName(tagged_rules, allowMissingColumns=True)
    order_t = F.coalesce(F.col("_t"), F.col("_ver.ts_ms"))
    upto = Window.partitionBy("_b").orderBy(order_t, "_kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = merged.withColumn("_inb", F.max("_ver").over(upto))
    # One row per bucket holding events or rules: the latest rule of all earlier buckets.
    carry = carried_max(merged.select("_b", "_ver"), [], "_b", F.col("_ver"))
    out = merged.filter(F.col("_kind") == 1).join(carry, "_b")
    return out.withColumn("_rule", F.coalesce("_inb", "_carry")).drop("_b", "_kind", "_ver", "_t", "_inb", "_carry")


def rule_matched_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Clicks whose URL equals that of the rule in force at the click's time."""
    c = clicks(spark, root, "click_id", "user_name", "url", "ts_ms")
    d = rule_in_force(c, _rules(spark, root), "ts_ms")
    return d.filter(F.col("_rule.url") == F.col("url")).select(
        "click_id", "user_name", "url", event_time("ts_ms").alias("ts"), F.col("_rule.rule_id").alias("rule_id")
    )


RULE_MATCHED_CLICKS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
m AS (SELECT c.click_id, c.user_name, c.url, c.ts_ms, max((r.ts_ms, r.rule_id, r.url)) AS v
      FROM c JOIN url_rules r ON r.ts_ms <= c.ts_ms GROUP BY 1, 2, 3, 4)
SELECT click_id, user_name, url, epoch_ms(ts_ms) AS ts, v[2] AS rule_id FROM m WHERE v[3] = url
"""
