"""Whitening of vectors with exact integer statistics.

Components become whole steps. Every dimension, less its smallest value, is then a few bit
planes: for each bit, one word holds that bit of 64 vectors. The sum of the products of two
dimensions is the sum over pairs of their planes of the number of common ones, weighted by
the bits' values. These counts are whole numbers, so the covariance is exact until its
eigenvectors are computed, whatever the number of vectors and the order of the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import stage
from eventlens.llm.top_k import whole_steps
from eventlens.tables import table_path

ROWS = 1 << 15
"""Vectors whose planes are counted together."""


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` whole numbers as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The bit planes of each column of non-negative numbers: bits x columns x words."""
    rows, width = values.shape
    padded = np.zeros((-(-rows // 64) * 64, width), np.uint64)
    padded[:rows] = values
    packed = np.stack([np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8).T, axis=1) for b in range(bits)])
    return np.ascontiguousarray(packed).view(np.uint64)


def common_ones(p: np.ndarray) -> np.ndarray:
    """For every weight w, summed over plane pairs b + c = w: the common ones of each two columns."""
    bits, width, _ = p.shape
    out = np.zeros((2 * bits - 1, width, width), np.int64)
    for b in range(bits):
        for c in range(b, bits):
            ones = np.stack([np.bitwise_count(column & p[c]).sum(axis=1, dtype=np.int64) for column in p[b]])
            out[b + c] += ones if b == c else ones + ones.T
    return out


def cross_products(vectors: DataFrame, low: list[int], bits: int) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors ``x``, their sums and the sums of all products, of values less ``low``, as exact integers."""
    width = len(low)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, own, rows = np.zeros((2 * bits - 1, width, width), np.int64), np.zeros((bits, width), np.int64), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                x = matrix(batch.column(0).slice(at, ROWS), width)
                p = planes((x - np.array(low)).astype(np.uint64), bits)
                pairs += common_ones(p)
                own += np.bitwise_count(p).sum(axis=2, dtype=np.int64)
                rows += len(x)
        ones = np.concatenate([pairs.ravel(), own.ravel(), [rows]])
        yield pa.record_batch([pa.array(np.arange(len(ones))), pa.array(ones)], ["cell", "ones"])

    counted = vectors.select("x").mapInArrow(run, "cell long, ones long").groupBy("cell").agg(F.sum("ones").alias("ones"))
    ones = [count for _, count in sorted(counted.collect())]  # as many as width and bits need, whatever the rows
    of_pairs, of_bits, (rows,) = np.split(np.array(ones, object), [(2 * bits - 1) * width**2, len(ones) - 1])
    weighed = lambda counts, layers: sum(layer << w for w, layer in enumerate(counts.reshape(layers, -1)))
    return rows, list(weighed(of_bits, bits)), weighed(of_pairs, 2 * bits - 1).reshape(width, width).tolist()


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each vector on the axes of greatest variance, scaled to variance one.

    ``vectors`` has ``id`` and ``x``, an array of long; all of one length. Every distinct
    vector counts once for the statistics, so copies do not pull the axes. One row for each
    vector and component (numbered from 1 by falling variance): all columns but ``x``, then
    ``component``, ``n`` (distinct vectors), ``deviation`` (sum over dimensions of the
    squared n * x - sum, exact; null if beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (largest difference between
    the covariance of the whitened distinct vectors and the identity).

    Null vectors take no part. Directions without variance have no component, so equal
    vectors alone, like an empty table, give no rows. Vectors of different lengths fail.
    """
    vectors = vectors.where("x is not null")
    distinct = stage(vectors.select("x").distinct(), "distinct-vectors")
    shape = distinct.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if shape[0] != shape[1]:
        raise ValueError(f"vectors have {shape[0]} to {shape[1]} components")
    width = shape[0] or 0
    ends = distinct.agg(*(f(F.get("x", F.lit(i))) for f in (F.min, F.max) for i in range(width))).first() if width else []
    low, high = list(ends[:width]), list(ends[width:])
    bits = max([1, *((b - a).bit_length() for a, b in zip(low, high))])
    n, sums, products = cross_products(distinct, low, bits) if width else (0, [], [])
    # n * products - sums * sums: the covariance times n squared, as integers; shifts cancel out.
    centred = [[n * products[i][j] - sums[i] * sums[j] for j in range(width)] for i in range(width)]
    covariance = np.array([[c / (n * n) for c in row] for row in centred]).reshape(width, width)
    values, axes = np.linalg.eigh(covariance)
    kept = [k for k in range(width - 1, -1, -1) if values[k] > 1e-12 * values[-1] > 0][:components]
    axes, values = axes[:, kept], values[kept]
    trace = sum(centred[i][i] for i in range(width)) / (n * n or 1)
    total = np.array([s + n * a for s, a in zip(sums, low)], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = n * max([1, *map(abs, low + high)]) < 2**62
        for batch in batches:
            x = matrix(batch.column("x"), width)
            off = x * n - total.astype(np.int64) if small else x.astype(object) * n - total
            largest = max(1, int(np.abs(off).max(initial=0)))
            fits = width * largest**2 < 2**63
            squares = (off * off if fits else off.astype(object) ** 2).sum(axis=1)
            squares = squares if fits else [s if s < 2**63 else None for s in squares]
            scaled = (off / n).astype(float) @ axes / np.sqrt(values)
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(kept)), pa.array(scaled.ravel()))
            rest = [c for c in batch.schema.names if c != "x"]
            yield pa.record_batch(
                [*(batch.column(c) for c in rest), pa.array(squares, pa.int64()), flat], [*rest, "deviation", "w"])

    def scaled(df: DataFrame) -> DataFrame:
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "x"]
        return df.mapInArrow(run, ", ".join([*columns, "deviation long, w array<double>"]))

    if not kept:
        error = 0.0
    else:
        at = lambda i: F.get("w", F.lit(i))
        pairs = [(i, j) for i in range(len(kept)) for j in range(i, len(kept))]
        found = scaled(distinct).agg(*(F.covar_pop(at(i), at(j)) for i, j in pairs)).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
    out = scaled(vectors if kept else vectors.limit(0))
    rest = [F.col(f"`{c}`") for c in vectors.columns if c != "x"]
    share = F.array(*(F.lit(float(v / trace)) for v in values)) if kept else F.array(F.lit(0.0))
    return out.select(*rest, "deviation", F.posexplode("w").alias("component", "whitened")).select(
        *rest, (F.col("component") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened components of every vector in ``embeddings``, in steps of 1/256."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return whiten(vectors.select(F.col("vec_id").cast("long"), whole_steps("embedding").alias("x")))
