"""Message-log jobs over an archive of stored records (``log_records``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.sequence import with_position
from eventlens.session import fresh_dir, has_parts
from eventlens.sources import log as L
from eventlens.sources.topic import follow
from eventlens.tables import LOG_RECORDS, clicks, read_table, table_path

CLICK_TOPIC = "click-log"
CLICK_PARTITIONS = 9
ORDER_TOPIC = "order-events"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_records")


def topic_ingest(spark: SparkSession, root: str, start: str = L.EARLIEST, out: str | None = None,
                 checkpoint: str | None = None) -> DataFrame:
    """Subscribe to the click topic and land its records as text with their position.

    A job that runs again passes the same ``out`` and ``checkpoint`` folders and reads only
    what is new; without them, a new subscription is opened. ``latest`` leaves out the
    records stored before the subscription."""
    out = out or fresh_dir(spark, "topic-ingest")
    follow(spark, table_path(root, "log_records"), CLICK_TOPIC, out, checkpoint or fresh_dir(spark, "topic-ingest-chk"), start)
    return L.as_text(spark.read.schema(LOG_RECORDS).parquet(out)).drop("topic")


def order_message() -> Column:
    """An order as a JSON message: its UTC time in whole seconds and its buyer."""
    at = F.date_format(F.timestamp_millis("ts_ms"), "yyyy-MM-dd HH:mm:ss")
    return F.to_json(F.struct(at.alias("create_date"), F.col("user_name").alias("task_node")))


def received_orders(spark: SparkSession, out: str) -> DataFrame:
    """The order messages that a subscription has written to ``out``, taken apart again."""
    records = L.as_text(spark.read.schema(LOG_RECORDS).parquet(out))
    message = F.from_json("value_text", "create_date string, task_node string")
    return records.select(F.col("key_text").alias("order_id"), "partition", "offset", message.alias("m")).select(
        "order_id", "partition", "offset", "m.create_date", "m.task_node")


def publish_records(spark: SparkSession, root: str) -> DataFrame:
    """Clicks shaped as keyed records with an explicit partition (i mod 9 in time order)
    and published to the click topic's archive; returns the published records."""
    c = clicks(spark, root, "click_id", "user_name", "url", "ts_ms")
    c = with_position(c, [], ["ts_ms", "click_id"], "ts_ms", out="_i")
    value = F.concat_ws(",", F.col("user_name"), F.coalesce(F.col("url"), F.lit("")), F.col("ts_ms").cast("string"))
    rec = L.to_records(c, CLICK_TOPIC, F.col("user_name"), value, F.pmod(F.col("_i") - 1, F.lit(CLICK_PARTITIONS)))
    rec = rec.select("click_id", "topic", "partition", "key", "value")
    path = fresh_dir(spark, "published")
    rec.write.partitionBy("topic", "partition").parquet(path)
    return spark.read.parquet(path).select("click_id", "topic", F.col("partition").cast("int"), "key", "value")


PUBLISH_RECORDS_SQL = """
WITH c AS (SELECT DISTINCT * FROM click_events),
n AS (SELECT *, row_number() OVER (ORDER BY ts_ms, click_id) - 1 AS i FROM c)
SELECT click_id, 'click-log' AS topic, CAST(i % 9 AS INTEGER) AS "partition", encode(user_name) AS key,
       encode(user_name || ',' || coalesce(url, '') || ',' || CAST(ts_ms AS VARCHAR)) AS value
FROM n
"""


def read_log_partitions(
    spark: SparkSession, root: str, partitions: tuple[int, ...] = (0, 1, 2), bucket_offsets: int = 100_000
) -> DataFrame:
    """Selected partitions of the click topic, each numbered in offset order.
    Numbering runs in offset ranges, so a busy partition is spread over many tasks."""
    lg = _log(spark, root).filter((F.col("topic") == CLICK_TOPIC) & F.col("partition").isin(*partitions))
    lg = lg.select("topic", "partition", "offset", F.octet_length("value").alias("value_len"))
    n = with_position(lg, ["topic", "partition"], ["offset"], "offset", out="seq", bucket_ms=bucket_offsets)
    return n.select("partition", "offset", "seq", F.col("value_len").cast("int"))


READ_LOG_PARTITIONS_SQL = """
SELECT "partition", "offset", row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS seq,
       CAST(octet_length(value) AS INTEGER) AS value_len
FROM log_records WHERE topic = 'click-log' AND "partition" IN (0, 1, 2)
"""


def replay_from_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Click topic from offset 700 on partitions 0-2 and offset 100 elsewhere."""
    lg = _log(spark, root).filter(F.col("topic") == CLICK_TOPIC)
    r = L.replay_from_offsets(lg, {0: 700, 1: 700, 2: 700}, 100)
    return r.select("partition", "offset", F.col("timestamp").alias("ts"))


REPLAY_FROM_OFFSETS_SQL = """
SELECT "partition", "offset", "timestamp" AS ts FROM log_records
WHERE topic = 'click-log' AND "offset" >= CASE WHEN "partition" IN (0, 1, 2) THEN 700 ELSE 100 END
"""


def replay_from_time(spark: SparkSession, root: str, t: str = "2026-05-07 12:00:00") -> DataFrame:
    """Every partition from its first record stamped at or after ``t`` (UTC)."""
    r = L.replay_from_time(_log(spark, root), F.to_timestamp(F.lit(t)))
    return r.select("topic", "partition", "offset", F.col("timestamp").alias("ts"))


REPLAY_FROM_TIME_SQL = """
WITH s AS (SELECT topic, "partition", min("offset") AS st FROM log_records
           WHERE "timestamp" >= TIMESTAMPTZ '2026-05-07 12:00:00+00' GROUP BY 1, 2)
SELECT l.topic, l."partition", l."offset", l."timestamp" AS ts
FROM log_records l JOIN s ON l.topic = s.topic AND l."partition" = s."partition" AND l."offset" >= s.st
"""


class LedgerStore:
    """Consumer-offset ledger kept as an append-only Parquet table of versions.

    Writing a new version is an upsert keyed by (topic, partition): the version holds
    the whole merged ledger, and readers take the highest committed version. A write
    interrupted before its job commit leaves no version behind.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _table(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path) if has_parts(self.spark, self.path) else None

    def version(self) -> int:
        t = self._table()
        if t is None:
            return 0
        v = t.agg(F.max("version")).first()[0]
        return int(v or 0)

    def read(self, version: int | None = None) -> DataFrame:
        t = self._table()
        if t is None:
            return self.spark.createDataFrame([], "topic string, partition int, next_offset long")
        v = self.version() if version is None else version
        return t.filter(F.col("version") == v).select("topic", "partition", "next_offset")

    def commit(self, ledger: DataFrame, version: int) -> None:
        ledger.select("topic", "partition", "next_offset", F.lit(version).alias("version")).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)


def seed_ledger(spark: SparkSession, root: str, path: str) -> LedgerStore:
    """A ledger store whose first version is the stored ``offset_ledger`` table."""
    store = LedgerStore(spark, path)
    if store.version() == 0:
        store.commit(read_table(spark, root, "offset_ledger"), 1)
    return store


def advance_offset_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the ledger after consuming the whole log as one batch."""
    store = seed_ledger(spark, root, fresh_dir(spark, "ledger"))
    v = store.version()
    store.commit(L.advance_ledger(store.read(v), _log(spark, root)), v + 1)
    return store.read()


ADVANCE_OFFSET_LEDGER_SQL = """
WITH b AS (SELECT topic, "partition", max("offset") + 1 AS n FROM log_records GROUP BY 1, 2)
SELECT coalesce(l.topic, b.topic) AS topic, coalesce(l."partition", b."partition") AS "partition",
       greatest(l.next_offset, b.n) AS next_offset
FROM offset_ledger l FULL OUTER JOIN b ON l.topic = b.topic AND l."partition" = b."partition"
"""


def resume_from_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Records from the ledger's stored position (0 without an entry), deletions skipped."""
    r = L.resume(_log(spark, root), read_table(spark, root, "offset_ledger"))
    return r.select("topic", "partition", "offset", "value")


RESUME_FROM_LEDGER_SQL = """
SELECT l.topic, l."partition", l."offset", l.value FROM log_records l
LEFT JOIN offset_ledger o ON l.topic = o.topic AND l."partition" = o."partition"
WHERE l.value IS NOT NULL AND l."offset" >= coalesce(o.next_offset, 0)
"""


def parse_click_records(spark: SparkSession, root: str) -> DataFrame:
    """Click lines of the log parsed into typed columns; bad records written to quarantine."""
    parsed, bad = L.parse_delimited(_log(spark, root).filter(F.col("topic") == CLICK_TOPIC))
    bad.write.parquet(fresh_dir(spark, "click-quarantine"))
    return parsed.select("partition", "offset", "user_name", "url", "ts_ms")


def ingest_clicks(
    spark: SparkSession, log: DataFrame, ledger: LedgerStore, table: str, quarantine: str, topic: str = CLICK_TOPIC
) -> int:
    """One restartable ingest step: read the topic from the ledger's positions, append
    parsed clicks to ``table`` and bad records to ``quarantine`` under the batch
    number, then commit the advanced ledger as that batch number.

    Output folders are named by the batch number and overwritten, so a step that
    stops before its ledger commit is redone identically on restart and nothing is
    written twice. Returns the committed batch number.
    """
    v = ledger.version()
    current = ledger.read(v)
    consumed = log.filter(F.col("topic") == topic).join(
        current.select("topic", "partition", "next_offset"), ["topic", "partition"], "left"
    ).filter(F.col("offset") >= F.coalesce("next_offset", F.lit(0))).drop("next_offset")
    parsed, bad = L.parse_delimited(consumed.filter(F.col("value").isNotNull()))
    parsed.write.mode("overwrite").parquet(f"{table}/batch={v + 1}")
    bad.write.mode("overwrite").parquet(f"{quarantine}/batch={v + 1}")
    ledger.commit(L.advance_ledger(current, consumed), v + 1)
    return v + 1


def read_ingested(spark: SparkSession, table: str, ledger: LedgerStore) -> DataFrame:
    """The ingested click table: only batches committed in the ledger."""
    t = spark.read.parquet(table)
    return t.filter(F.col("batch") <= ledger.version()).drop("batch")


def log_click_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Resume the click topic from the stored ledger, parse and quarantine, append the
    clicks and advance the ledger; returns the click table."""
    store = seed_ledger(spark, root, fresh_dir(spark, "ingest-ledger"))
    table, quarantine = fresh_dir(spark, "ingested-clicks"), fresh_dir(spark, "ingest-quarantine")
    ingest_clicks(spark, _log(spark, root), store, table, quarantine)
    return read_ingested(spark, table, store).select("partition", "offset", "user_name", "url", "ts_ms")
