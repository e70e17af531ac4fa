"""Text and CSV files: line readers, declared CSV tables, rolling text sinks and an
idempotent merge into a date-partitioned Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import has_parts, use_utc


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row (``value``) per text line, as a batch or a stream."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headerless CSV with a declared schema; a malformed line fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    df.write.mode(mode).option("header", "false").csv(path)


def declare_csv_table(spark: SparkSession, name: str, path: str, columns: str) -> None:
    """Declare ``name`` as a headerless CSV table at ``path`` with the given column DDL;
    reads fail on malformed lines."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING csv "
        f"OPTIONS (path '{path}', header 'false', mode 'FAILFAST')"
    )


def copy_rows_sql(
    spark: SparkSession, source_path: str, sink_path: str, user: str, source: str = "click_source",
    sink: str = "click_sink",
) -> DataFrame:
    """SQL job over headerless CSV: declare the click source and a sink table, insert
    the given user's rows (user name and time) into the sink, return the sink's rows."""
    declare_csv_table(spark, source, source_path, "user_name STRING, url STRING, ts_ms BIGINT")
    declare_csv_table(spark, sink, sink_path, "user_name STRING, ts_ms BIGINT")
    spark.sql(f"INSERT INTO {sink} SELECT user_name, ts_ms FROM {source} WHERE user_name = '{user}'")
    return read_csv(spark, sink_path, "user_name STRING, ts_ms BIGINT")


def declare_event_table(
    df: DataFrame, name: str, ms_col: str, delay: str, whole_seconds: bool = True, event_col: str = "et",
    proc_col: str = "pt",
) -> DataFrame:
    """Register ``df`` as view ``name`` with an event-time column computed from epoch
    milliseconds (floored to whole seconds if asked), a watermark ``delay`` behind it,
    and a processing-time column."""
    use_utc(df.sparkSession)
    ts = F.timestamp_millis(F.col(ms_col))
    if whole_seconds:
        ts = F.date_trunc("second", ts)
    t = df.withColumn(event_col, ts).withWatermark(event_col, delay).withColumn(proc_col, F.current_timestamp())
    t.createOrReplaceTempView(name)
    return t


def merge_new_rows(
    spark: SparkSession, rows: DataFrame, table: str, key: str, partition_col: str, writers_per_partition: int = 8,
    max_rows_per_file: int = 5_000_000,
) -> None:
    """Append to the Parquet table at ``table`` (partitioned by ``partition_col``) the
    rows whose ``key`` it does not hold yet. Only the partitions present in ``rows``
    are read to find existing keys, so re-running on the same or overlapping input
    (also after a run that failed half-way) appends nothing twice. ``key`` must
    determine ``partition_col``.

    Each table partition is written by up to ``writers_per_partition`` tasks, chosen
    by a hash of the key, so one busy day never lands in a single task; files are cut
    at ``max_rows_per_file`` rows."""
    fresh = rows
    if has_parts(spark, table):
        existing = spark.read.parquet(table)
        parts = rows.select(partition_col).distinct()
        have = existing.join(parts, partition_col, "left_semi").select(key)
        fresh = fresh.join(have, key, "left_anti")
    fresh = fresh.dropDuplicates([key])
    spread = F.pmod(F.xxhash64(F.col(key)), F.lit(writers_per_partition))
    (fresh.repartition(F.col(partition_col), spread).write.mode("append")
     .option("maxRecordsPerFile", str(max_rows_per_file)).partitionBy(partition_col).parquet(table))


def write_rolling_text(stream: DataFrame, path: str, checkpoint: str, max_rows: int, timeout_s: float | None = None) -> None:
    """Stream a single string column into UTF-8 text part files holding at most
    ``max_rows`` lines; every trigger starts new files; the checkpoint and the file
    sink log make a restart neither lose nor repeat files."""
    from eventlens.streaming.runner import run_to_files

    run_to_files(stream, path, checkpoint, fmt="text", options={"maxRecordsPerFile": str(max_rows)},
                 timeout_s=timeout_s)
