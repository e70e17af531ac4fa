"""Declared schemas of the shop's raw tables and their loaders.

Readers always pass an explicit schema: nothing is inferred from the data, and
a file that does not match fails instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.session import is_file, use_utc

CLICK_EVENTS = T.StructType(
    [
        T.StructField("click_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
    ]
)

LOGIN_EVENTS = T.StructType(
    [
        T.StructField("login_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

SITE_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)

USER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

APP_PAYMENTS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

PROVIDER_RECEIPTS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

ACCOUNT_TXNS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("ts", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

LOG_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

OFFSET_LEDGER = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
    ]
)

URL_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("cnt", T.IntegerType()),
        T.StructField("ts_ms", T.LongType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "click_events": CLICK_EVENTS,
    "login_events": LOGIN_EVENTS,
    "site_users": SITE_USERS,
    "user_orders": USER_ORDERS,
    "app_payments": APP_PAYMENTS,
    "provider_receipts": PROVIDER_RECEIPTS,
    "account_txns": ACCOUNT_TXNS,
    "log_records": LOG_RECORDS,
    "offset_ledger": OFFSET_LEDGER,
    "url_rules": URL_RULES,
    "text_lines": TEXT_LINES,
    "rush_clicks": CLICK_EVENTS,
}

# Columns whose equal values mark redelivered copies of one record.
IDENTITY = {
    "click_events": ["click_id"],
    "login_events": ["login_id"],
    "rush_clicks": ["click_id"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table below ``root`` with its declared schema (session set to UTC)."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read Parquet files of one table as a stream with its declared schema. ``path`` is
    a folder of part files, or a single file (then its folder, filtered to that name)."""
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        folder, _, base = path.rpartition("/")
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


def distinct_records(df: DataFrame, name: str) -> DataFrame:
    """One row per record identity; redelivered copies are whole-row repeats, so any copy will do."""
    keys = IDENTITY.get(name)
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def clicks(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Distinct clicks (one per ``click_id``). Given the columns a job needs (with
    ``click_id``), only those are read and copies, being whole-row repeats, are removed
    by a hash aggregate over them."""
    if cols:
        if "click_id" not in cols:
            raise ValueError("the columns must include click_id")
        return read_table(spark, root, "click_events").select(*cols).dropDuplicates()
    return distinct_records(read_table(spark, root, "click_events"), "click_events")


def logins(spark: SparkSession, root: str) -> DataFrame:
    """Distinct login attempts (one per ``login_id``)."""
    return distinct_records(read_table(spark, root, "login_events"), "login_events")
