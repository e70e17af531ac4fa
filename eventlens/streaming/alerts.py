"""Alerts that join two streams.

Rows of both streams wait until the watermark, which follows the slower stream, has
passed them. So an alert does not depend on which stream is read faster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import folded_status
from eventlens.functions.time import event_time
from eventlens.streaming.ordered import Derived, run_ordered

FAIL, SUCCESS, OTHER, ORDER, RUN, SUSPECT = range(6)


def risky_orders(logins: DataFrame, orders: DataFrame, out: str, checkpoint: str, least: int = 3,
                 within_ms: int = 86_400_000) -> None:
    """Orders placed up to ``within_ms`` after a login that succeeded directly after ``least``
    or more failures in a row, with the latest such login. Each order is written once.

    Of a user, the number of failures since the last other attempt is kept, and the latest
    suspect login until no order can follow it in time; nothing of a user without any of these.
    """
    kind = F.col("kind")

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        # An order follows the logins of its own time.
        order = Window.partitionBy("user_name").orderBy("ts_ms", kind == ORDER, "login_id")
        own = F.when(kind == FAIL, 1).when(kind == RUN, F.col("failures")).otherwise(0)
        facts = rows.withColumn("all", F.sum(own).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        # What had failed in all by the last other attempt does not count any more.
        other = F.max(F.when(kind.isin(SUCCESS, OTHER), F.col("all")))
        over = F.coalesce(other.over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        facts = facts.withColumns({
            "failures": F.when(kind == SUSPECT, F.col("failures")).otherwise(F.col("all") - own - over),
            "run": F.col("all") - F.coalesce(other.over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))})
        suspect = (kind == SUSPECT) | ((kind == SUCCESS) & (F.col("failures") >= least))
        login = F.when(suspect, F.struct("ts_ms", "login_id", "failures"))
        facts = facts.withColumns({
            "login": F.last(login, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
            "last": F.lead("ts_ms").over(order).isNull()})
        found = facts.where((kind == ORDER) & (F.col("ts_ms") - F.col("login.ts_ms") <= within_ms)).select(
            "order_id", "user_name", event_time("ts_ms").alias("order_ts"), "login.login_id",
            event_time("login.ts_ms").alias("login_ts"), "login.failures")
        last, gone = facts.where("last"), F.lit(None).cast("string").alias("order_id")
        runs = last.where("run > 0").select(
            "user_name", "ts_ms", F.lit(RUN).alias("kind"), F.lit(0).cast("long").alias("login_id"), gone, "due_ms",
            F.col("run").alias("failures"))
        logins = last.where(F.col("login.ts_ms") + within_ms >= now).select(
            "user_name", "login.ts_ms", F.lit(SUSPECT).alias("kind"), "login.login_id", gone, "due_ms", "login.failures")
        return facts, found, runs.unionByName(logins)

    status = folded_status("status")
    tried = logins.select("user_name", "ts_ms", F.when(status == "fail", FAIL).when(status == "success", SUCCESS).otherwise(OTHER).alias("kind"),
                          "login_id", F.lit(None).cast("string").alias("order_id"))
    placed = orders.select("user_name", "ts_ms", F.lit(ORDER).alias("kind"), F.lit(0).cast("long").alias("login_id"), "order_id")
    run_ordered([tried, placed], derive, out, checkpoint, kept="failures long", key="user_name")


RISKY_ORDERS_SQL = """
WITH l AS (SELECT DISTINCT login_id, user_name, ts_ms, coalesce(lower(trim(status, ' ')), '') AS status FROM login_events),
n AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms, login_id) AS i FROM l),
b AS (SELECT *, i - 1 - coalesce(max(CASE WHEN status <> 'fail' THEN i END) OVER (
        PARTITION BY user_name ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failures FROM n)
SELECT o.order_id, o.user_name, epoch_ms(o.ts_ms) AS order_ts, b.login_id, epoch_ms(b.ts_ms) AS login_ts, b.failures
FROM (SELECT DISTINCT order_id, user_name, ts_ms FROM user_orders) o
JOIN b ON b.user_name = o.user_name AND o.ts_ms BETWEEN b.ts_ms AND b.ts_ms + 86400000
WHERE b.status = 'success' AND b.failures >= 3
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY b.ts_ms DESC, b.login_id DESC) = 1
"""


def url_threshold_alerts(clicks: DataFrame, rules: DataFrame, out: str, checkpoint: str) -> None:
    """An alert when a URL has had as many clicks as its rule in force asks for, counted by
    arrival from the rule's own time. A newer rule of the URL replaces the older one and counts
    from 0; each rule raises one alert at most, and none if it asks for less than one click.

    A URL's rule in force is kept with its clicks so far, until it has raised its alert.
    """

    def derive(rows: DataFrame, since: int, now: int) -> Derived:
        # A rule counts the clicks of its own time.
        order = Window.partitionBy("url").orderBy("ts_ms", ~F.col("is_rule"), "id")
        so_far = order.rowsBetween(Window.unboundedPreceding, 0)
        facts = rows.withColumn("clicks", F.count(F.when(~F.col("is_rule"), 1)).over(so_far))
        begun = F.struct("id", "cnt", (F.col("clicks") - F.coalesce("counted", F.lit(0))).alias("before"))
        facts = facts.withColumn("rule", F.last(F.when(F.col("is_rule"), begun), ignorenulls=True).over(so_far))
        facts = facts.withColumns({"nth": F.col("clicks") - F.col("rule.before"), "last": F.lead("ts_ms").over(order).isNull()})
        found = facts.where(~F.col("is_rule") & (F.col("nth") == F.col("rule.cnt"))).select(
            F.col("rule.id").alias("rule_id"), "url", F.col("rule.cnt").cast("int").alias("cnt"), F.col("id").alias("click_id"),
            event_time("ts_ms").alias("alert_ts"))
        keep = facts.where(F.col("last") & (F.col("nth") < F.col("rule.cnt"))).select(
            "url", "ts_ms", "rule.id", "rule.cnt", F.lit(True).alias("is_rule"), "due_ms", F.col("nth").alias("counted"))
        return facts, found, keep

    seen = clicks.select("url", F.col("arrival_ms").alias("ts_ms"), F.col("click_id").alias("id"), F.lit(0).cast("long").alias("cnt"),
                         F.lit(False).alias("is_rule"))
    asked = rules.select("url", "ts_ms", F.col("rule_id").alias("id"), F.col("cnt").cast("long"), F.lit(True).alias("is_rule"))
    run_ordered([seen, asked], derive, out, checkpoint, wanted=F.col("url").isNotNull(), kept="counted long", key="url")


URL_THRESHOLD_ALERTS_SQL = """
WITH c AS (SELECT DISTINCT click_id, url, arrival_ms FROM click_events WHERE url IS NOT NULL),
r AS (SELECT url, ts_ms, max(rule_id) AS rule_id, arg_max(cnt, rule_id) AS cnt FROM url_rules GROUP BY url, ts_ms),
m AS (SELECT r.rule_id, r.url, r.cnt, c.click_id, c.arrival_ms
      FROM c ASOF JOIN r ON c.url = r.url AND c.arrival_ms >= r.ts_ms)
SELECT rule_id, url, cnt, click_id, epoch_ms(arrival_ms) AS alert_ts FROM m
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY arrival_ms, click_id) = cnt
"""
