"""Byte-level byte-pair encoding of text columns, and decoding.

Texts are split by the tokenizer's pattern. The distinct pieces of a batch that are not
yet known are merged together: pieces of similar length form the rows of a matrix of
token ids, and in every round each row merges its leftmost pair of least rank, found
through a hash table of all pairs that make a token. Finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.tables import table_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How texts are split before merging; merges never cross these pieces."""

NONE = np.int32(2**31 - 1)
LONG = 256
"""Pieces of more bytes are merged one by one with a heap, whose time hardly exceeds their length."""
KNOWN = 500_000
"""Pieces a task remembers; beyond, it starts afresh."""


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ids."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


@dataclass
class PairTable:
    """Open addressing from a pair of token ids to the id of the token that both make."""

    keys: np.ndarray
    ids: np.ndarray

    @staticmethod
    def of(tokens: list[bytes]) -> PairTable:
        rank = {t: i for i, t in enumerate(tokens)}
        found = [
            (rank[t[:k]] << 32 | rank[t[k:]], i)
            for i, t in enumerate(tokens) for k in range(1, len(t)) if t[:k] in rank and t[k:] in rank
        ]
        keys, ids = (np.array(x, np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        slots = 1 << max(4, int(len(keys) * 3).bit_length())
        table = PairTable(np.full(slots, -1, np.int64), np.full(slots, NONE, np.int32))
        at = table._slot(keys)
        while len(keys):
            free = table.keys[at] < 0
            table.keys[at[free]], table.ids[at[free]] = keys[free], ids[free]  # of several for one slot, the last stays
            left = table.keys[at] != keys
            keys, ids, at = keys[left], ids[left], (at[left] + 1) & (slots - 1)
        return table

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(40)).astype(np.int64) & (len(self.keys) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged tokens, or NONE. Negative ids stand for the end of a row."""
        keys = left.astype(np.int64) << 32 | np.maximum(right, 0)
        out = np.full(keys.shape, NONE, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        keys = keys[open_]
        at = self._slot(keys)
        while len(open_):
            there = self.keys[at]
            hit = there == keys
            out[open_[hit]] = self.ids[at[hit]]
            on = ~hit & (there >= 0)
            open_, keys, at = open_[on], keys[on], (at[on] + 1) & (len(self.keys) - 1)
        return out


def merge_rows(ids: np.ndarray, pairs: PairTable) -> list[np.ndarray]:
    """Merge each row of token ids (filled up with -1) until no pair makes a token."""
    out: list[np.ndarray] = [None] * len(ids)
    rows = np.arange(len(ids))
    ends = np.full((len(ids), 1), -1, ids.dtype)
    made = pairs.find(ids.ravel(), np.hstack([ids[:, 1:], ends]).ravel()).reshape(ids.shape)
    while len(rows):
        at = made.argmin(axis=1)
        new = made[np.arange(len(rows)), at]
        over = new == NONE
        if over.any():
            for r, row in zip(rows[over], ids[over]):
                out[r] = row[row >= 0]
            rows, ids, made, at, new = (x[~over] for x in (rows, ids, made, at, new))
            if not len(rows):
                break
        n, width = ids.shape
        each, columns = np.arange(n), np.arange(width)
        source = np.minimum(columns + (columns > at[:, None]), width - 1)  # closes the gap behind the merged pair
        ids, made = np.take_along_axis(ids, source, axis=1), np.take_along_axis(made, source, axis=1)
        ids[:, -1], made[:, -1] = -1, NONE
        ids[each, at] = new
        made[each, at] = pairs.find(new, ids[each, np.minimum(at + 1, width - 1)])
        before = np.flatnonzero(at > 0)
        made[before, at[before] - 1] = pairs.find(ids[before, at[before] - 1], new[before])
        used = int((ids >= 0).sum(axis=1).max())
        ids, made = ids[:, :used], made[:, :used]
        if used == 1:
            made[:] = NONE
    return out


def merge_long(ids: list[int], pairs: dict[int, int]) -> np.ndarray:
    """The same merges for one long piece, with a heap of pairs over a linked list."""
    after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
    heap = [(new, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (new := pairs.get(a << 32 | b)) is not None]
    heapq.heapify(heap)
    while heap:
        new, i, a, b = heapq.heappop(heap)
        j = after[i]
        if ids[i] != a or j < 0 or ids[j] != b:
            continue  # one of the two has changed since
        ids[i], ids[j], after[i] = new, -1, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for left, right in ((before[i], i), (i, after[i])):
            if left >= 0 and right >= 0 and (made := pairs.get(ids[left] << 32 | ids[right])) is not None:
                heapq.heappush(heap, (made, left, ids[left], ids[right]))
    return np.array([i for i in ids if i >= 0], np.int32)


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start : start + size]`` one after the other."""
    begins = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts - begins, sizes) + np.arange(int(sizes.sum()))]


class _Pieces(dict):
    """Numbers pieces in the order they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


@dataclass
class Encoder:
    tokens: list[bytes]
    pairs: PairTable
    pattern: str = PATTERN
    known: _Pieces = field(default_factory=_Pieces)
    flat: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __post_init__(self) -> None:
        self.split = regex.compile(self.pattern)
        self.whole = {t: i for i, t in enumerate(self.tokens)}
        self.bytes = np.array([self.whole[bytes([b])] for b in range(256)], np.int32)
        self.slow: dict[int, int] = {}

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of each piece."""
        out: list[np.ndarray] = [None] * len(pieces)
        groups: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (token := self.whole.get(piece)) is not None:
                out[i] = np.array([token], np.int32)
            elif len(piece) > LONG:
                if not self.slow:
                    used = self.pairs.keys >= 0
                    self.slow = dict(zip(self.pairs.keys[used].tolist(), self.pairs.ids[used].tolist()))
                out[i] = merge_long(self.bytes[np.frombuffer(piece, np.uint8)].tolist(), self.slow)
            else:
                groups.setdefault(-(-len(piece) // 4), []).append(i)
        for size, members in groups.items():
            for at in range(0, len(members), 8192):
                part = members[at : at + 8192]
                sizes = np.array([len(pieces[i]) for i in part])
                ids = np.full((len(part), 4 * size), -1, np.int32)
                ids[np.arange(4 * size) < sizes[:, None]] = self.bytes[np.frombuffer(b"".join(pieces[i] for i in part), np.uint8)]
                for i, merged in zip(part, merge_rows(ids, self.pairs)):
                    out[i] = merged
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of token ids; a null text has none."""
        if len(self.known) > KNOWN:
            self.known, self.flat, self.sizes = _Pieces(), self.flat[:0], self.sizes[:0]
        number, numbers = self.known.__getitem__, []
        for text in texts:
            text = text.as_py() or ""
            pieces = self.split.findall(text) if len(text) < 1 << 22 else (m[0] for m in self.split.finditer(text))
            numbers.append(np.fromiter(map(number, pieces), np.int32))
        new = list(self.known)[len(self.sizes) :]
        if new:
            merged = self.merge([p.encode() for p in new])
            self.flat = np.concatenate([self.flat, *merged])
            self.sizes = np.append(self.sizes, [len(m) for m in merged])
        starts = np.cumsum(self.sizes) - self.sizes
        ids = [_gather(self.flat, starts[n], self.sizes[n]) for n in numbers]
        offsets = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*ids, self.flat[:0]])))


def _with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])


def encode(docs: DataFrame, ranks: str, column: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of ``column``, to a table; null and empty texts get an empty list.

    ``ranks`` is the path of a rank file: a line for each token with its bytes in base64
    and its id. The file is read once and travels with the tasks. A column already named
    ``ids`` is replaced.
    """
    tokens = read_ranks(ranks)
    pairs = PairTable.of(tokens)
    shared = docs.sparkSession.sparkContext.broadcast((tokens, pairs.keys, pairs.ids))
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, keys, ids = shared.value
        encoder = Encoder(tokens, PairTable(keys, ids))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.record_batch([*part.columns, encoder.encode(part.column(column))], [*part.schema.names, "ids"])

    return docs.mapInArrow(run, _with(docs, "ids", T.ArrayType(T.IntegerType())))


def decode(encoded: DataFrame, ranks: str, column: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids of ``column`` stand for. A null list has
    no bytes. Bytes need not be valid UTF-8 where ids were cut. An id outside the rank file fails."""
    tokens = read_ranks(ranks)
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.frombuffer(b"".join(shared.value), np.uint8)
        sizes = np.array([len(t) for t in shared.value])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            out = []
            for ids in batch.column(column):
                n = np.zeros(0, np.int64) if ids.values is None else ids.values.to_numpy(zero_copy_only=False)
                out.append(_gather(flat, starts[n], sizes[n]).tobytes())
            yield pa.record_batch([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, _with(encoded, "decoded", T.BinaryType()))


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the decoded text."""
    ranks = rank_file()
    docs = spark.read.parquet(table_path(root, "documents")).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    both = decode(encode(docs, ranks).select("doc_id", "ids"), ranks)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def with_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids and whether decoding gives back the exact text."""
    ranks = rank_file()
    both = decode(encode(docs, ranks), ranks)
    exact = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return both.withColumn("n_tokens", F.size("ids")).withColumn("exact", exact).drop("decoded", "text")
