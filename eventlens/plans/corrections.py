"""An hourly report that daily runs keep current, late clicks included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import event_time
from eventlens.session import fresh_dir, has_parts
from eventlens.streaming.sinks import read_batches, write_batch
from eventlens.tables import read_table

DAY_MS, HOUR_MS = 86_400_000, 3_600_000
VISITORS = "hour_ms long, url string, user_name string, n long, run int, day int"
REPORT = "hour_ms long, url string, pv long, uv long, run int, day int"


def _kept(spark: SparkSession, path: str, schema: str, before: int, days: list[int]) -> DataFrame:
    """What runs before ``before`` kept of these event days; other folders are not read."""
    if not has_parts(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where((F.col("run") < before) & F.col("day").isin(days))


def _keep(df: DataFrame, path: str, run: int) -> None:
    df.drop("run").write.mode("overwrite").partitionBy("day").parquet(f"{path}/run={run}")


def _latest(rows: DataFrame) -> DataFrame:
    """Each run writes the event days that it touched whole; the latest one counts."""
    return rows.join(rows.groupBy("day").agg(F.max("run").alias("run")), ["day", "run"])


def publish_day(arrived: DataFrame, run: int, store: str) -> None:
    """Add the clicks that arrived on one date (``run``, in days since 1970) to the report below ``store``.

    The run reads these clicks and, of the event days that they fall on, what earlier runs
    kept: clicks for each hour, URL and user in ``visitors``, and the report itself. It
    publishes the hours and URLs that it changed in ``published``. Each run writes folders of
    its own only, so a repeated run gives the same tables again. Copies of a click arrive
    together, so no ids are kept.
    """
    spark = arrived.sparkSession
    hour = F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS))
    clicks = arrived.where(F.col("url").isNotNull()).dropDuplicates(["click_id"])
    added = clicks.groupBy(hour.alias("hour_ms"), "url", "user_name").agg(F.count(F.lit(1)).alias("n"))
    _keep(added.withColumn("day", F.floor(F.col("hour_ms") / DAY_MS).cast("int")), f"{store}/visitors", run)
    if has_parts(spark, f"{store}/visitors/run={run}"):
        new = spark.read.schema(VISITORS).parquet(f"{store}/visitors/run={run}").withColumn("run", F.lit(run))
    else:
        new = spark.createDataFrame([], VISITORS)
    days = [r.day for r in new.select("day").distinct().collect()]
    touched = new.select("day", "hour_ms", "url").distinct()
    before = _kept(spark, f"{store}/visitors", VISITORS, run, days).join(touched, ["day", "hour_ms", "url"], "left_semi")
    users = before.unionByName(new).groupBy("day", "hour_ms", "url", "user_name").agg(F.sum("n").alias("n"), F.min("run").alias("first"))
    changed = users.groupBy("day", "hour_ms", "url").agg(
        F.sum("n").alias("pv"), F.count(F.lit(1)).alias("uv"), (F.min("first") < run).alias("is_correction"))
    write_batch(changed, run, f"{store}/published")
    changed = spark.read.schema(changed.schema).parquet(f"{store}/published/batch_id={run}")
    same = _latest(_kept(spark, f"{store}/report", REPORT, run, days)).drop("run").join(touched, ["day", "hour_ms", "url"], "left_anti")
    _keep(same.unionByName(changed.drop("is_correction")), f"{store}/report", run)


def current_report(spark: SparkSession, store: str) -> DataFrame:
    """Page views and visitors of each hour and URL after the latest run."""
    rows = _latest(spark.read.schema(REPORT).parquet(f"{store}/report"))
    return rows.select(event_time("hour_ms").alias("hour_start"), "url", "pv", "uv")


def published_changes(spark: SparkSession, store: str) -> DataFrame:
    """What each run published."""
    rows = read_batches(spark, f"{store}/published")
    return rows.select(F.date_from_unix_date(F.col("batch_id").cast("int")).alias("run_date"), event_time("hour_ms").alias("hour_start"),
                       "url", "pv", "uv", "is_correction")


def traffic_corrections(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One run for each date on which clicks arrived, in order; returns what they published."""
    store = store or fresh_dir(spark, "traffic")
    clicks = read_table(spark, root, "click_events").select("click_id", "user_name", "url", "ts_ms", "arrival_ms")
    runs = clicks.select(F.floor(F.col("arrival_ms") / DAY_MS).cast("int").alias("run")).distinct().collect()
    for run in sorted(r.run for r in runs):
        publish_day(clicks.where(F.col("arrival_ms").between(run * DAY_MS, (run + 1) * DAY_MS - 1)), run, store)
    return published_changes(spark, store)


TRAFFIC_CORRECTIONS_SQL = """
WITH c AS (SELECT DISTINCT click_id, user_name, url, ts_ms // 3600000 AS h, arrival_ms // 86400000 AS d FROM click_events WHERE url IS NOT NULL),
p AS (SELECT h, url, d, count(*) AS n FROM c GROUP BY ALL),
u AS (SELECT h, url, d, count(*) AS n FROM (SELECT h, url, user_name, min(d) AS d FROM c GROUP BY ALL) GROUP BY ALL)
SELECT DATE '1970-01-01' + d::INT AS run_date, epoch_ms(h * 3600000) AS hour_start, url, (sum(p.n) OVER w)::BIGINT AS pv,
       (sum(coalesce(u.n, 0)) OVER w)::BIGINT AS uv, row_number() OVER w > 1 AS is_correction
FROM p LEFT JOIN u USING (h, url, d) WINDOW w AS (PARTITION BY h, url ORDER BY d)
"""
