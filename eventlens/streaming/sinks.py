"""Exactly-once micro-batch sinks.

Structured Streaming replays a failed micro-batch with the same id and the same
rows, so every sink here writes under the batch id and overwrites: a replay
replaces its own earlier partial output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.session import has_parts


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to ``path/batch_id=<id>``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All micro-batch outputs written with :func:`write_batch` (with ``batch_id``)."""
    if schema is not None and not has_parts(spark, path):
        return spark.createDataFrame([], schema + ", batch_id long")
    return spark.read.parquet(path)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """From an update-mode changelog written per batch: the newest row of every key."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return changes.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")
