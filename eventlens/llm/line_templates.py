"""Removal of boilerplate lines by their template.

Lines descend a tree of fixed depth: first by their number of words, then by each of the
first three. Words with digits count as one variable field everywhere. The commonest form
of a leaf is its template; lines of the leaf that agree with more than half of what follows
the leading words belong to it, and what differs is taken for variable fields. A template that recurs in many
documents is dropped from all but the first of them.

Whole copies of documents repeat their lines too. They are left to document deduplication:
a group of copies counts as one document, whatever its size, for its own lines and for the
boilerplate it holds. Copies are told by marks, the least hashes of a text's word triples,
since copies with small changes share most of them and different texts with common lines do not.
All steps are column expressions, joins and groupings over short hashes of the lines. No
joined table has a bounded size, so none is broadcast, and a small corpus runs like a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.quality_rules import WORD, let
from eventlens.llm.staging import stage
from eventlens.tables import table_path

LEADING, PARTS = 3, 8
"""Words that lead to a leaf, and parts of the rest of a line whose agreement is counted."""
MARKS = 16
"""Marks of a document. It counts as one of as many copies as share more than half of them."""


def _parsed(line: Column) -> Column:
    """``leaf`` (hash of word count and leading words) and ``parts`` (hashes of the eighths of the
    other words; fewer than eight words make a part each)."""

    def parse(words: Column) -> Column:
        n = F.size(words)
        edge = lambda k: LEADING + F.floor(F.greatest(n - LEADING, F.lit(0)) * k / PARTS).cast("int")
        part = lambda a, b: F.when(b > a, F.hash(F.slice(words, a + 1, b - a)))
        parts = F.array_compact(F.array(*(part(edge(k), edge(k + 1)) for k in range(PARTS))))
        return F.struct(F.xxhash64(n, F.slice(words, 1, LEADING)).alias("leaf"), parts.alias("parts"))

    masked = F.regexp_replace(line, r"[^\x20\x09-\x0D]*[0-9][^\x20\x09-\x0D]*", "<*>")
    return let(F.regexp_extract_all(masked, F.lit(WORD), F.lit(0)), parse)


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line with a word: ``doc_id``, ``line`` (from 0), ``leaf`` and ``parts``."""
    numbered = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("text"))),
                        lambda x: x["text"].rlike(WORD))
    parsed = F.transform(numbered, lambda x: F.struct(x["line"].alias("line"), _parsed(x["text"]).alias("p")))
    return docs.where("doc_id is not null").select("doc_id", F.inline(parsed)).select("doc_id", "line", "p.leaf", "p.parts")


def _copies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``copies`` (2 or more) of the documents that others share most marks with."""
    triples = lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    hashes = let(F.split(F.trim("text"), r"[\x20\x09-\x0D]+"), triples)
    marks = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.slice(F.sort_array(F.array_distinct(hashes)), 1, MARKS).alias("marks"))
    marks = marks.groupBy("doc_id").agg(F.min("marks").alias("marks"))  # repeated rows are one document
    marks = stage(marks.select("doc_id", F.size("marks").alias("n_marks"), F.explode("marks").alias("mark")), "marks")
    shared = stage(marks.groupBy("mark").agg(F.count("*").alias("holders")).where("holders > 1"), "shared")
    met = stage(marks.join(shared.hint("merge"), "mark").select("doc_id", "n_marks", "holders"), "met")
    most = F.get(F.sort_array(F.collect_list("holders"), asc=False), F.floor(F.max("n_marks") / 2).cast("int"))
    return met.groupBy("doc_id").agg(most.alias("copies")).where("copies is not null")


def recurring_lines(docs: DataFrame, least_docs: int = 5) -> DataFrame:
    """``doc_id`` and ``lines``: the places of its lines to drop, from 0. A template recurs
    if at least ``least_docs`` documents hold it, where a group of copies counts as one."""
    lines = stage(_lines(docs), "lines")
    forms = lines.groupBy("leaf", "parts").count()
    common = forms.groupBy("leaf").agg(F.max(F.struct("count", "parts")).alias("m"), F.sum("count").alias("n"))
    common = common.where(F.col("n") >= least_docs).select("leaf", F.col("m.parts").alias("common"))
    common = stage(common, "common")  # between written tables, Spark can split the join's large keys
    agree = F.size(F.filter(F.zip_with("parts", "common", lambda a, b: a == b), lambda same: same))
    template = F.when((2 * agree > F.size("common")) | (F.size("common") == 0), F.xxhash64("leaf")).otherwise(F.xxhash64("leaf", "parts"))
    placed = stage(lines.join(common.hint("merge"), "leaf").select("doc_id", "line", template.alias("template")), "placed")
    copies = stage(_copies(docs), "copies")
    held = placed.select("doc_id", "template").join(copies.hint("merge"), "doc_id", "left")
    held = held.groupBy("doc_id", "template").agg((1 / F.coalesce(F.max("copies"), F.lit(1))).alias("share"))
    documents = held.groupBy("template").agg(F.sum("share").alias("docs"), F.min("doc_id").alias("first"))
    recurring = documents.where(F.round("docs", 6) >= least_docs).select("template", "first")  # shares add up inexactly
    recurring = stage(recurring, "recurring")
    late = placed.join(recurring.hint("merge"), "template").where("doc_id > first")
    return late.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, least_docs: int = 5) -> DataFrame:
    """All documents with all columns; ``text`` loses its recurring lines.

    Lines end at ``\\n``; lines without words always stay, as do texts that are null or
    empty and rows without a ``doc_id``. Repeated rows of a ``doc_id`` count as one
    document, whose lines go or stay together. An empty table stays empty.
    """
    dropped = stage(recurring_lines(docs.select(F.col("doc_id"), F.col("text")), least_docs), "dropped")
    dropped = dropped.select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    left = lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_lines"), lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), left))
    joined = docs.join(dropped.hint("merge"), docs["doc_id"] == dropped["_id"], "left")
    return joined.select(*(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id`` and ``text`` of every document after recurring lines are dropped."""
    return drop_recurring_lines(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without the lines that recur among them."""
    return drop_recurring_lines(docs)
