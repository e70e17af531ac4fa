"""Labelled documents for fitting the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no classifier learns from. A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, column: str, per_class: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``per_class`` documents of either label.

    The rows are drawn by a hash of their id among all labelled rows not held out. The
    drawn ids are at most twice ``per_class``, so they are broadcast to the documents,
    which are not shuffled.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(column).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & F.col("_id").isNotNull() & ~held_out(F.col("_id")))
    drawn = [known.where(F.col("label") == label).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for label in (0, 1)]
    texts = docs.select(F.col("doc_id").alias("_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(drawn[0].union(drawn[1])), "_id").select("text", "label")
