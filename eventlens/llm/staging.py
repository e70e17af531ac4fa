"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import fresh_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written files, so the loss of an executor never
    repeats the work before them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
