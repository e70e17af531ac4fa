"""Partitioned message logs: subscriptions, offset replays, ledgers and record shaping.

A log is a DataFrame with the columns of a log source: ``topic, partition, offset,
timestamp, key, value``. It comes from a live topic (the ``kafka`` source, when its
connector is on the classpath) or from a Parquet archive of stored records; every
job below works on either.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.encode import utf8_bytes, utf8_text

EARLIEST, LATEST = "earliest", "latest"


def subscribe_options(servers: str, topic: str, start: str = EARLIEST, **extra: str) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` subscribing to ``topic``."""
    if start not in (EARLIEST, LATEST):
        raise ValueError("start must be 'earliest' or 'latest'")
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": start, **extra}


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = EARLIEST) -> DataFrame:
    """Stream a live topic (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**subscribe_options(servers, topic, start)).load()


def write_topic_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def subscribe_archive(log: DataFrame, topic: str, start: str = EARLIEST) -> DataFrame:
    """The records a new subscription to ``topic`` reads from stored data: everything from
    the earliest offset, or nothing when starting at the latest offset."""
    if start not in (EARLIEST, LATEST):
        raise ValueError("start must be 'earliest' or 'latest'")
    sel = log.filter(F.col("topic") == topic)
    return sel if start == EARLIEST else sel.limit(0)


def as_text(log: DataFrame) -> DataFrame:
    """Log position with key and value decoded as UTF-8 (invalid bytes become U+FFFD)."""
    return log.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        utf8_text("key").alias("key_text"), utf8_text("value").alias("value_text"),
    )


def by_partition_in_offset_order(log: DataFrame, partitions: int | None = None) -> DataFrame:
    """Co-locate each (topic, partition) in one task, ordered by offset, for per-partition
    sequential processing (``mapInPandas``/``foreachPartition`` afterwards)."""
    d = log.repartition(partitions, "topic", "partition") if partitions else log.repartition("topic", "partition")
    return d.sortWithinPartitions("topic", "partition", "offset")


def start_offsets_expr(starts: Mapping[int, int], default: int) -> Column:
    """Start offset per partition number as an expression (a literal mapping)."""
    e = None
    for p, o in sorted(starts.items()):
        e = F.when(F.col("partition") == p, F.lit(o)) if e is None else e.when(F.col("partition") == p, F.lit(o))
    return F.lit(default) if e is None else e.otherwise(F.lit(default))


def replay_from_offsets(log: DataFrame, starts: Mapping[int, int], default: int) -> DataFrame:
    """Records at or after their partition's start offset."""
    return log.filter(F.col("offset") >= start_offsets_expr(starts, default).cast("long"))


def first_offsets_at(log: DataFrame, t: Column) -> DataFrame:
    """Per (topic, partition): the smallest offset stamped at or after ``t``; partitions
    with no such record are absent. One row per partition."""
    return log.filter(F.col("timestamp") >= t).groupBy("topic", "partition").agg(F.min("offset").alias("start"))


def replay_from_time(log: DataFrame, t: Column) -> DataFrame:
    """Every record from each partition's first offset stamped at or after ``t``,
    including later offsets stamped earlier; partitions with no such record give none."""
    starts = first_offsets_at(log, t)
    return log.join(starts, ["topic", "partition"]).filter(F.col("offset") >= F.col("start")).drop("start")


def advance_ledger(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """New ledger after ``batch``: per (topic, partition) the larger of the stored next
    offset and the batch's last offset + 1. Idempotent: the same batch twice changes nothing."""
    done = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_next"))
    merged = ledger.select("topic", "partition", F.col("next_offset").alias("_old")).join(
        done, ["topic", "partition"], "full_outer"
    )
    return merged.select("topic", "partition", F.greatest("_old", "_next").alias("next_offset"))


def resume(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records from the ledger's next offset of their partition (0 without an entry),
    skipping deleted records (null value). The ledger has one row per partition."""
    starts = ledger.select("topic", "partition", "next_offset")
    d = log.join(starts, ["topic", "partition"], "left")
    return d.filter(F.col("value").isNotNull() & (F.col("offset") >= F.coalesce("next_offset", F.lit(0)))).drop(
        "next_offset"
    )


def to_records(df: DataFrame, topic: str, key: Column, value: Column, partition: Column) -> DataFrame:
    """Rows shaped for publishing: ``topic, partition, key, value`` (UTF-8 bytes)."""
    return df.select(
        "*",
        F.lit(topic).alias("topic"),
        partition.cast("int").alias("partition"),
        utf8_bytes(key).alias("key"),
        utf8_bytes(value).alias("value"),
    )


_INT64 = r"^-?[0-9]+\z"


def parse_delimited(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``user,url,ts_ms`` click lines into (parsed, quarantined) records.

    A value parses when it is valid UTF-8 with at least two commas and the text after
    the last comma is a base-10 integer that fits in 64 bits; the url is everything
    between the first and last commas. Quarantined rows keep their log position.
    """
    text = F.col("value").cast("string")
    d = log.withColumn("_t", text)
    valid = F.col("value").isNotNull() & F.is_valid_utf8(F.col("_t"))
    first = F.substring_index(F.col("_t"), ",", 1)
    last = F.substring_index(F.col("_t"), ",", -1)
    n_commas = F.size(F.split(F.col("_t"), ",", -1)) - 1
    ts = F.when(last.rlike(_INT64), F.expr("try_cast(substring_index(_t, ',', -1) AS BIGINT)"))
    d = d.withColumn("_ok", F.coalesce(valid & (n_commas >= 2) & ts.isNotNull(), F.lit(False)))
    middle = F.expr("substring(_t, char_length(substring_index(_t, ',', 1)) + 2, "
                    "char_length(_t) - char_length(substring_index(_t, ',', 1)) "
                    "- char_length(substring_index(_t, ',', -1)) - 2)")
    parsed = d.filter("_ok").select(
        "topic", "partition", "offset", first.alias("user_name"), middle.alias("url"), ts.alias("ts_ms")
    )
    bad = d.filter(~F.col("_ok")).drop("_t", "_ok")
    return parsed, bad
