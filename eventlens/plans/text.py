"""Word counting and tokenizing over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields, words
from eventlens.tables import read_table


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of every word (runs of characters other than blank and tab); works
    on batch and streaming lines (running totals in update mode)."""
    return lines.select(F.explode(words(col)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_table(spark: SparkSession, root: str) -> DataFrame:
    """Word count over the ``text_lines`` table."""
    return word_count(read_table(spark, root, "text_lines"))


WORD_COUNT_SQL = """
SELECT w AS word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(value, '[ \\t]+')) AS w FROM text_lines WHERE value IS NOT NULL)
WHERE w <> '' GROUP BY w
"""


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per blank-separated token of each line (trailing empty tokens dropped)."""
    t = read_table(spark, root, "text_lines").filter(F.col("value").isNotNull())
    return t.select("line_id", F.posexplode(split_fields("value", " ")).alias("p", "token")).select(
        "line_id", (F.col("p") + 1).cast("int").alias("pos"), "token"
    )


TOKENIZE_LINES_SQL = """
WITH t AS (SELECT line_id, string_split(rtrim(value, ' '), ' ') AS parts FROM text_lines
           WHERE value IS NOT NULL AND rtrim(value, ' ') <> '')
SELECT line_id, CAST(i AS INTEGER) AS pos, parts[i] AS token
FROM t, LATERAL (SELECT unnest(generate_series(1, len(parts))) AS i)
"""
