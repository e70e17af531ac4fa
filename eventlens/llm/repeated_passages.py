"""Removal of long passages that already stand in an earlier document.

A passage is repeated if a window of 50 consecutive words also starts in a document with a
smaller id. Every window has an anchor, the run of 10 words in it with the least hash, so
equal windows have equal anchors. Neighbouring windows with one anchor form a segment.
Segments whose anchor occurs in one document only are settled. The others are dealt by
anchor to shards, equal segments once; each shard builds a compressed FM-index over its
segments, and backward search finds the first document of every window.

An anchor shared by very many different segments (the edge of a passage that many
documents quote) would fill a shard. Its windows are told apart one by one, by a hash of
their words, and grouped by that, which spreads them evenly and gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.fm_index import FmIndex
from eventlens.llm.staging import stage
from eventlens.llm.words import mix64, powers, shingle_hashes, word_slices
from eventlens.tables import table_path

ANCHOR = 10
CROWDED = 2000
"""Different segments of one anchor beyond which its windows are told apart one by one."""
SHARD_WORDS = 1_000_000
"""Words in one index; anchors are never divided between two."""


def _sliding_least(values: np.ndarray, span: int) -> np.ndarray:
    """Position of the least of each ``span`` consecutive values, the first on a tie."""
    at, reach = np.arange(len(values)), 1
    while reach < span:
        step = min(reach, span - reach)
        left, right = at[: len(at) - step], at[step:]
        at, reach = np.where(values[right] < values[left], right, left), reach + step
    return at


def segments(docs: DataFrame, window: int) -> DataFrame:
    """Each segment of each document: ``anchor`` and ``content`` (hashes of the ten words and of all its words), ``doc_id``, ``start`` (its first word) and ``n`` (its windows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in word_slices(batch.column(1)):
                words = part.hashes
                if len(words) < window:
                    continue
                rows = np.repeat(np.arange(part.rows), np.diff(part.bounds))
                grams = shingle_hashes(words, ANCHOR)
                least = _sliding_least(grams, window - ANCHOR + 1)
                whole = rows[: len(least)] == rows[window - 1 :]  # windows inside one document
                fresh = whole.copy()
                fresh[1:] &= (least[1:] != least[:-1]) | ~whole[:-1] | (rows[1 : len(least)] != rows[: len(least) - 1])
                starts = np.flatnonzero(fresh)
                stops = np.flatnonzero(np.append(fresh[1:] | ~whole[1:], True) & whole) + 1
                up, down = powers(len(words))
                total = np.append(np.uint64(0), np.cumsum(words * up))
                ends = stops + window - 1
                content = mix64((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
                own = rows[starts]
                yield pa.record_batch(
                    [pa.array(grams[least[starts]].view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[part.first + own]),
                     pa.array((starts - part.bounds[own]).astype(np.int32)), pa.array((stops - starts).astype(np.int32))],
                    ["anchor", "content", "doc_id", "start", "n"])

    return docs.where("doc_id is not null").mapInArrow(run, "anchor long, content long, doc_id long, start int, n int")


def _segment_words(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """``wanted`` with ``words``, a 32-bit hash of each word of the segment."""
    lists = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "anchor", "content", "crowded")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(2)
            for part in word_slices(batch.column(1)):
                small = (part.hashes >> np.uint64(32)).astype(np.uint32)
                for i in range(part.rows):
                    rows = lists[part.first + i].values
                    start, n, *rest = (rows.field(k) for k in range(5))
                    begins = part.bounds[i] + start.to_numpy()
                    words = [small[a:b].tobytes() for a, b in zip(begins, begins + n.to_numpy() + window - 1)]
                    own = np.full(len(words), ids[part.first + i])
                    yield pa.record_batch([*rest, pa.array(own), pa.array(words, pa.binary())],
                                          ["anchor", "content", "crowded", "first", "words"])

    return docs.join(lists, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        run, "anchor long, content long, crowded boolean, first long, words binary")


def _search(shards: DataFrame, window: int) -> DataFrame:
    """``firsts`` of each segment: for each of its windows, the first document that has it."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        found = FmIndex([np.frombuffer(r[3], np.uint32) for r in rows], window).least(np.array([r[2] for r in rows]))
        return pa.record_batch([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]), pa.array(found, pa.list_(pa.int64()))],
                               ["anchor", "content", "firsts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD_WORDS and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3]) // 4
        if rows:
            yield solve(rows)

    dealt = shards.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.select("anchor", "content", "first", "words").mapInArrow(run, "anchor long, content long, firsts array<long>")


def _one_by_one(crowded: DataFrame, window: int) -> DataFrame:
    """The same as :func:`_search` for crowded anchors, by grouping single windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, first, words in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = mix64(np.frombuffer(words, np.uint32).astype(np.uint64))
                keys = shingle_hashes(hashes, window), shingle_hashes(mix64(hashes + np.uint64(1)), window)
                n = len(keys[0])
                yield pa.record_batch(
                    [pa.array(np.full(n, anchor)), pa.array(np.full(n, content)), pa.array(np.full(n, first)), pa.array(np.arange(n)),
                     *(pa.array(k.view(np.int64)) for k in keys)], ["anchor", "content", "first", "place", "k1", "k2"])

    kind = "anchor long, content long, first long, place long, k1 long, k2 long"
    windows = stage(crowded.select("anchor", "content", "first", "words").mapInArrow(run, kind), "windows")
    least = windows.groupBy("k1", "k2").agg(F.min("first").alias("least"))
    placed = windows.join(least, ["k1", "k2"]).groupBy("anchor", "content").agg(
        F.sort_array(F.collect_list(F.struct("place", "least"))).alias("w"))
    return placed.select("anchor", "content", F.col("w.least").alias("firsts"))


def repeated_windows(docs: DataFrame, window: int = 50, crowded: int = CROWDED) -> DataFrame:
    """``doc_id`` and ``starts``: the first words of all its windows that an earlier document
    has too. Documents without any are left out."""
    found = segments(docs, window)
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    shared = stage(shared, "shared")  # between two written tables, Spark can split the join's large keys
    found = stage(found.join(shared, "anchor", "left_semi"), "segments")
    distinct = found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "n")).alias("f"))
    distinct = stage(distinct.select("anchor", "content", "f.*"), "distinct")
    full = distinct.groupBy("anchor").count().select("anchor", (F.col("count") > crowded).alias("crowded"))
    words = stage(_segment_words(docs, distinct.join(full, "anchor"), window), "words")
    firsts = _search(words.where("not crowded"), window).union(_one_by_one(words.where("crowded"), window))
    late = F.filter(F.transform("firsts", lambda f, i: F.when(f < F.col("doc_id"), F.col("start") + i)), lambda s: s.isNotNull())
    late = found.join(stage(firsts, "firsts"), ["anchor", "content"]).select("doc_id", late.alias("s")).where(F.size("s") > 0)
    return stage(late.groupBy("doc_id").agg(F.flatten(F.collect_list("s")).alias("starts")), "late")


def remove_repeated_passages(docs: DataFrame, window: int = 50, crowded: int = CROWDED) -> DataFrame:
    """Every document without its repeated passages: ``doc_id``, ``n_words`` (before),
    ``n_removed`` and ``text`` (the words left, with one blank between).

    Each word of a repeated window goes, judged on the texts as given. Words are kept as
    they are; null texts and texts without words give an empty text. Repeated rows of a
    ``doc_id`` are treated alike; rows with a null one stay whole. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, starts in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                words = text.as_py().split()  # at the same six characters
                counts.append(len(words))
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    cover = np.zeros(len(words) + window + 1, np.int64)
                    np.add.at(cover, at, 1)
                    np.subtract.at(cover, at + window, 1)
                    words = list(compress(words, np.cumsum(cover)[: len(words)] == 0))
                removed.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    late = repeated_windows(docs, window, crowded)
    return docs.join(late, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document and a digest of the words that are left of it."""
    left = remove_repeated_passages(spark.read.parquet(table_path(root, "documents")))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
