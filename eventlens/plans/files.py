"""File jobs: declared event tables, clean ingest into a partitioned table, rolling text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import event_time
from eventlens.session import fresh_dir
from eventlens.sources import files
from eventlens.tables import read_table, stream_table, table_path


def event_table_declare(spark: SparkSession, root: str) -> DataFrame:
    """The click table declared with a whole-second event time, a 5 s watermark and a
    processing-time column; every input row is returned."""
    files.declare_event_table(read_table(spark, root, "click_events"), "click_event_table", "ts_ms", "5 seconds")
    return spark.table("click_event_table").select("click_id", "user_name", "url", "et")


EVENT_TABLE_DECLARE_SQL = """
SELECT click_id, user_name, url, date_trunc('second', epoch_ms(ts_ms)) AS et FROM click_events
"""


def clean_clicks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid clicks in the clean shape, invalid rows): one row per click id; clicks
    without a URL are invalid."""
    # Copies share their URL: parted first, each click is shuffled once.
    valid = raw.filter(F.col("url").isNotNull()).dropDuplicates(["click_id"]).select(
        "click_id", "user_name", "url",
        event_time("ts_ms").alias("ts"),
        F.to_date(event_time("ts_ms")).alias("event_date"),
        event_time("arrival_ms").alias("arrival_ts"),
    )
    return valid, raw.filter(F.col("url").isNull()).dropDuplicates(["click_id"])


def ingest_clean_clicks(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> None:
    """Merge the valid clicks into ``table`` on click id (partitioned by event date) and
    append invalid rows to ``quarantine``."""
    valid, invalid = clean_clicks(raw)
    invalid.write.mode("append").parquet(quarantine)
    files.merge_new_rows(spark, valid, table, "click_id", "event_date")


def clean_click_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw click archive into a clean, date-partitioned click table; run twice here to
    show that a rerun on the same input leaves one row per click."""
    table, quarantine = fresh_dir(spark, "clean-clicks"), fresh_dir(spark, "click-quarantine")
    raw = read_table(spark, root, "click_events")
    ingest_clean_clicks(spark, raw, table, quarantine)
    ingest_clean_clicks(spark, raw, table, quarantine)
    return spark.read.parquet(table).select("click_id", "user_name", "url", "ts", "event_date", "arrival_ts")


CLEAN_CLICK_INGEST_SQL = """
SELECT click_id, user_name, url, epoch_ms(ts_ms) AS ts, CAST(epoch_ms(ts_ms) AS DATE) AS event_date,
       epoch_ms(arrival_ms) AS arrival_ts
FROM (SELECT DISTINCT * FROM click_events) WHERE url IS NOT NULL
"""


def click_line(df: DataFrame) -> DataFrame:
    """``user,url,ts_ms`` text lines (empty url when null)."""
    return df.select(
        F.concat_ws(",", F.col("user_name"), F.coalesce(F.col("url"), F.lit("")), F.col("ts_ms").cast("string"))
        .alias("value")
    )


def rolling_click_files(spark: SparkSession, root: str, max_rows: int = 100_000) -> DataFrame:
    """Stream every click row as a text line into part files of at most ``max_rows`` lines."""
    stream = click_line(stream_table(spark, table_path(root, "click_events"), "click_events"))
    out, chk = fresh_dir(spark, "click-lines"), fresh_dir(spark, "click-lines-chk")
    files.write_rolling_text(stream, out, chk, max_rows)
    return spark.read.text(out).withColumnRenamed("value", "line")


ROLLING_CLICK_FILES_SQL = """
SELECT user_name || ',' || coalesce(url, '') || ',' || CAST(ts_ms AS VARCHAR) AS line FROM click_events
"""
