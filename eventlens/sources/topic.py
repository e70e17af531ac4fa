"""A message topic kept as a folder of stored records: publishing to it and following it.

The folder has the columns of a log source, so what is written here can be replayed,
resumed and parsed like any archive. With a Kafka connector on the classpath, a live
topic takes its place (see :mod:`eventlens.sources.log`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.sequence import with_position
from eventlens.session import has_parts
from eventlens.sources.log import EARLIEST, LATEST, start_offsets_expr
from eventlens.streaming.runner import run_to_files
from eventlens.tables import LOG_RECORDS, stream_table


def publish(rows: DataFrame, path: str, topic: str, key: str, value: Column, ts_ms: str) -> None:
    """Append one record per row to ``topic`` in the folder ``path``.

    ``key`` names a column that tells all rows apart. Its hash picks one of the partitions
    that the topic has stored records in (0 if none). Within a partition offsets go on from
    the last stored one without gaps: rows are numbered per short stretch of time, in many
    tasks, and each stretch starts where the earlier ones end. One job publishes at a time.
    """
    spark = rows.sparkSession
    stored = spark.read.schema(LOG_RECORDS).parquet(path).where(F.col("topic") == topic)
    ends = stored.groupBy("partition").agg((F.max("offset") + 1).alias("next"))
    ends = dict(sorted(map(tuple, ends.collect()))) or {0: 0}  # one row for each partition
    place = F.element_at(F.array(*map(F.lit, ends)), (F.pmod(F.xxhash64(key), F.lit(len(ends))) + 1).cast("int"))
    records = rows.select(F.col(key).alias("id"), F.col(ts_ms).alias("ms"), value.alias("value"), place.alias("partition"))
    records = with_position(records, ["partition"], ["ms", "id"], "ms", out="position")
    offset = start_offsets_expr(ends, 0) + F.col("position") - 1
    records.select(
        F.lit(topic).alias("topic"), F.col("partition").cast("int"), offset.cast("long").alias("offset"),
        F.timestamp_millis("ms").alias("timestamp"), F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value")).write.mode("append").parquet(path)


def follow(spark: SparkSession, path: str, topic: str, out: str, checkpoint: str, start: str = EARLIEST) -> None:
    """Append the records of ``topic`` that this subscription has not read yet to ``out``.

    The first call opens the subscription. With ``latest`` it notes where each partition
    ends at that moment, beside the checkpoint, and leaves out what was stored before.
    Later calls with the same checkpoint go on where the last one stopped, so every newer
    record arrives once.
    """
    if start not in (EARLIEST, LATEST):
        raise ValueError("start must be 'earliest' or 'latest'")
    opened = f"{checkpoint}-start"
    if not has_parts(spark, opened):
        stored = spark.read.schema(LOG_RECORDS).parquet(path).where((F.col("topic") == topic) & F.lit(start == LATEST))
        ends = stored.groupBy("partition").agg((F.max("offset") + 1).alias("first"))
        ends.coalesce(1).write.mode("append").parquet(opened)
    first = spark.read.schema("partition int, first long").parquet(opened)
    new = stream_table(spark, path, "log_records").where(F.col("topic") == topic).join(first, "partition", "left")
    new = new.where(F.col("offset") >= F.coalesce("first", F.lit(0)))
    run_to_files(new.select(*LOG_RECORDS.names), out, checkpoint)
