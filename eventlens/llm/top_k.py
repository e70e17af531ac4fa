"""Exact search for the vectors with the highest integer inner products.

Vectors are packed into blocks in order of descending length. A block of queries meets
block after block and keeps its current k-th best scores. By the Cauchy-Schwarz
inequality, a block whose lengths are too small is skipped at once. Otherwise products
over the first axes of a rotation that gathers most of the vectors' length (from a
singular value decomposition of all vectors), plus the product of what is left of both
lengths, bound each score from above; only vectors that may still enter are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import stage
from eventlens.tables import table_path

BLOCK, ASKED = 4096, 1024
"""Vectors and queries in a block; a task holds one of each and their scores at a time."""


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width), np.int64)
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _gram(vectors: DataFrame, width: int) -> np.ndarray:
    """The sum of all outer products: ``width`` squared numbers, whatever the number of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = _matrix(batch.column(0), width).astype(float)
            total += m.T @ m
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "part"])

    cells = vectors.select("v").mapInArrow(run, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("s"))
    out = np.zeros(width * width)
    for cell, value in cells.collect():
        out[cell] = value
    return out.reshape(width, width)


def _blocks(vectors: DataFrame, width: int, size: int) -> DataFrame:
    """Vectors packed by descending length: ``ids`` and ``data`` of up to ``size`` of them a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                ids = part.column(0).to_numpy().astype(np.int64)
                yield pa.record_batch(
                    [pa.array([ids.tobytes()]), pa.array([_matrix(part.column(1), width).tobytes()])], ["ids", "data"])

    # Equal vectors are told apart by id, so that many copies of one still spread over the blocks.
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    ordered = vectors.withColumn("length", length).repartitionByRange(F.desc("length"), F.col("id"))
    return ordered.sortWithinPartitions(F.desc("length"), "id").select("id", "v").mapInArrow(run, "ids binary, data binary")


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores of each row; on a tie, the earlier column."""
    n = scores.shape[1]
    if n <= k:
        return np.tile(np.arange(n), (len(scores), 1))
    if np.abs(scores).max() < (1 << 62) // n:  # score and column in one number: all differ
        return np.argpartition(scores * n - np.arange(n), n - k, axis=1)[:, n - k :]
    return np.argsort(-scores.astype(object), axis=1, kind="stable")[:, :k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``id`` (long) and ``v`` (array of long). All vectors count but those
    with the query's own id; on equal scores the smaller id comes first. Repeated vectors
    each count, a repeated query is answered once. Shorter vectors are filled up with
    zeros. Rows with a null id or vector take no part; without vectors the result is empty.
    Scores are exact while they fit 64 bits.
    """
    vectors = stage(vectors.select("id", "v").where("id is not null and v is not null"), "vectors")
    queries = queries.select("id", "v").where("id is not null and v is not null").dropDuplicates(["id"])
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 1
    rotation = np.linalg.eigh(_gram(vectors, width))[1][:, ::-1].copy()
    head = max(1, width // 4)
    found_type = "query_id long, vec_id long, score long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, floor = None, None
        for batch in batches:
            for q_ids, q_data, v_ids, v_data in zip(*(c.to_pylist() for c in batch.columns)):
                if q_ids != last:  # the k-th best scores so far, for the block of queries at hand
                    last, floor = q_ids, None
                qi, vi = np.frombuffer(q_ids, np.int64), np.frombuffer(v_ids, np.int64)
                q, v = (np.frombuffer(x, np.int64).reshape(-1, width) for x in (q_data, v_data))
                qf, vf = q @ rotation, v @ rotation
                if floor is None:
                    floor = np.full(len(q), -np.inf)
                lengths = np.linalg.norm(qf, axis=1), np.linalg.norm(vf, axis=1)
                slack = 1 + 1e-9 * lengths[0] * lengths[1].max(initial=0)  # for rounding
                rows = np.flatnonzero(lengths[0] * lengths[1].max(initial=0) + slack >= floor)
                rest = np.linalg.norm(qf[rows, head:], axis=1)[:, None] * np.linalg.norm(vf[:, head:], axis=1)
                bound = qf[rows, :head] @ vf[:, :head].T + rest
                may = bound + slack[rows, None] >= floor[rows, None]
                rows, cols = rows[may.any(axis=1)], np.flatnonzero(may.any(axis=0))
                if not len(rows) or not len(cols):
                    continue
                cols = cols[np.argsort(vi[cols], kind="stable")]
                exact = np.abs(q).max(initial=0) * float(np.abs(v).max(initial=0)) * width < 2.0**53
                scores = (q[rows].astype(float) @ v[cols].T.astype(float)).astype(np.int64) if exact else q[rows] @ v[cols].T
                own = qi[rows][:, None] == vi[cols]
                scores[own] = np.iinfo(np.int32).min if exact and np.abs(scores).max() < 2**31 - 1 else np.iinfo(np.int64).min + 1
                best = _top(scores, k)
                kept = np.take_along_axis(scores, best, axis=1)
                real = ~np.take_along_axis(own, best, axis=1)
                if best.shape[1] == k:
                    floor[rows] = np.maximum(floor[rows], np.where(real.all(axis=1), kept.min(axis=1), -np.inf))
                yield pa.record_batch(
                    [pa.array(np.repeat(qi[rows], best.shape[1])[real.ravel()]), pa.array(vi[cols][best][real]), pa.array(kept[real])],
                    ["query_id", "vec_id", "score"])

    asked = stage(_blocks(queries, width, ASKED), "queries").toDF("q_ids", "q_data")
    stored = stage(_blocks(vectors, width, BLOCK), "blocks")
    found = asked.crossJoin(stored).mapInArrow(search, found_type)
    place = "row_number() over (partition by query_id order by score desc, vec_id)"
    return found.selectExpr("query_id", f"{place} as rank", "vec_id", "score").where(f"rank <= {int(k)}")


def whole_steps(column: str, steps: int = 256) -> Column:
    """Each component times ``steps``, rounded down. Null if a component is null or not finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(column, lambda x: F.floor(x.cast("double") * steps)))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches in ``embeddings`` for every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("id"), whole_steps("embedding").alias("v"))
    return top_k(vectors, vectors.where("id % 50 = 0"), 5)
