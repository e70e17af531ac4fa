"""Text quality by a small convolutional network over raw bytes.

A text is cut into overlapping chunks that cover all of it. Learned filters slide over
each chunk's bytes and keep their highest response; a hidden layer reads these, keeps its
own highest response over all chunks of the text, and turns it into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.labelled import training_sample
from eventlens.llm.toxicity import score_texts
from eventlens.llm.words import column_bytes
from eventlens.tables import table_path

CHUNK, STEP = 512, 384
"""Bytes in a chunk and from one chunk's start to the next."""
SAMPLE, SAMPLE_CHUNKS = 2000, 16
"""A fit learns from at most this many documents of either label, and chunks of each."""


def chunk_starts(size: int) -> np.ndarray:
    """Starts of the chunks that cover ``size`` bytes; the last one ends with the text."""
    return np.append(np.arange(0, max(0, size - CHUNK), STEP), max(0, size - CHUNK))


def cut(data: np.ndarray, begin: int, end: int, starts: np.ndarray) -> np.ndarray:
    """Chunks of one text as rows of bytes; a short text is filled up with zeros."""
    if end - begin < CHUNK:
        out = np.zeros((1, CHUNK), np.uint8)
        out[0, : end - begin] = data[begin:end]
        return out
    return data[begin + starts[:, None] + np.arange(CHUNK)]


@dataclass
class ByteNet:
    """``filters`` holds the weight of every byte value at every place of every filter."""

    width: int = 6
    filters: np.ndarray = field(default=None)
    parts: dict[str, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def fresh(width: int = 6, count: int = 24, hidden: int = 12, seed: int = 1) -> ByteNet:
        rnd = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rnd.standard_normal(shape) * scale).astype(np.float32)
        return ByteNet(width, draw(width, 256, count, scale=0.3), {
            "bias": np.zeros(count, np.float32), "w1": draw(count, hidden, scale=0.3), "b1": np.zeros(hidden, np.float32) + 0.1,
            "w2": draw(hidden, scale=0.3), "b2": np.zeros(1, np.float32)})

    def pooled(self, chunks: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's highest response in each chunk and, if asked, the place of it."""
        best = np.empty((len(chunks), self.filters.shape[2]), np.float32)
        where = np.empty(best.shape, np.int64) if places else None
        span = CHUNK - self.width + 1
        for at in range(0, len(chunks), 16):  # few enough for the responses to stay in the cache
            part = chunks[at : at + 16]
            sums = self.filters[0][part[:, :span]]
            for j in range(1, self.width):
                sums += self.filters[j][part[:, j : j + span]]
            if places:
                where[at : at + 16] = sums.argmax(axis=1)
            best[at : at + 16] = sums.max(axis=1)
        return best, where

    def forward(self, best: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.parts
        seen = np.maximum(best + p["bias"], 0)
        hidden = np.maximum(seen @ p["w1"] + p["b1"], 0)
        top = np.maximum.reduceat(hidden, firsts, axis=0)
        return seen, hidden, top, 1 / (1 + np.exp(-np.clip(top @ p["w2"] + p["b2"], -40, 40)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label 1 for each text."""
        data, offsets = column_bytes(texts)
        out = np.empty(len(texts))
        first = 0
        while first < len(texts):  # texts of about a megabyte together; a longer one alone
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + (1 << 20), "right")) - 1)
            last = min(last, len(texts))
            best, firsts, done = [], [], 0
            for begin, end in zip(offsets[first:last], offsets[first + 1 : last + 1]):
                starts = chunk_starts(end - begin)
                firsts.append(done)
                done += len(starts)
                for at in range(0, len(starts), 2048):
                    best.append(cut(data, begin, end, starts[at : at + 2048]))
            best = np.concatenate([self.pooled(b)[0] for b in _joined(best)])
            out[first:last] = self.forward(best, np.array(firsts))[3]
            first = last
        return out


def _joined(parts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """The same chunks in larger groups."""
    at = 0
    while at < len(parts):
        end, size = at, 0
        while end < len(parts) and size < 2048:
            size += len(parts[end])
            end += 1
        yield np.concatenate(parts[at:end])
        at = end


def fit(texts: list[np.ndarray], labels: np.ndarray, passes: int = 8, rate: float = 0.01, batch: int = 32) -> ByteNet:
    """Gradient descent with adaptive steps (Adam). ``texts`` are given as their chunks."""
    net = ByteNet.fresh()
    values = net.parts | {"filters": net.filters}
    first, second = ({k: np.zeros_like(v) for k, v in values.items()} for _ in range(2))
    rnd, step = np.random.default_rng(0), 0
    share = np.clip(np.mean(labels), 0.02, 0.98) if len(labels) else 0.5
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    total = passes * -(-len(texts) // batch)
    for _ in range(passes):
        order = rnd.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            sizes = np.array([len(texts[i]) for i in rows])
            chunks, firsts = np.concatenate([texts[i] for i in rows]), np.cumsum(sizes) - sizes
            best, where = net.pooled(chunks, places=True)
            seen, hidden, top, p = net.forward(best, firsts)
            g = ((p - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
            g_top = g[:, None] * net.parts["w2"]
            g_hidden = np.where((hidden == np.repeat(top, sizes, axis=0)) & (hidden > 0), np.repeat(g_top, sizes, axis=0), 0)
            g_seen = np.where(seen > 0, g_hidden @ net.parts["w1"].T, 0)
            grads = {"w2": top.T @ g, "b2": g.sum(keepdims=True), "w1": seen.T @ g_hidden, "b1": g_hidden.sum(axis=0),
                     "bias": g_seen.sum(axis=0), "filters": np.zeros_like(net.filters)}
            for j in range(net.width):
                values_at = np.take_along_axis(chunks, where + j, axis=1)
                np.add.at(grads["filters"][j], (values_at, np.arange(values_at.shape[1])), g_seen)
            step += 1
            pace = rate * (1 - step / (total + 1)) + rate / 20
            for k, v in values.items():
                first[k] += 0.1 * (grads[k] - first[k])
                second[k] += 0.01 * (grads[k] ** 2 - second[k])
                v -= pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, column: str = "quality", per_class: int = SAMPLE) -> ByteNet:
    """Fit on a bounded sample: tasks cut the texts, the driver gets at most
    ``SAMPLE_CHUNKS`` chunks of each, evenly spread over the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(0))
            out = []
            for begin, end in zip(offsets[:-1], offsets[1:]):
                starts = chunk_starts(end - begin)
                some = np.unique(np.linspace(0, len(starts) - 1, SAMPLE_CHUNKS).astype(int))
                out.append(cut(data, begin, end, starts[some]).tobytes())
            yield pa.record_batch([pa.array(out, pa.binary()), batch.column(1)], ["chunks", "label"])

    sample = training_sample(docs, labels, column, per_class).mapInArrow(run, "chunks binary, label int").toArrow()
    texts = [np.frombuffer(c, np.uint8).reshape(-1, CHUNK) for c in sample["chunks"].to_pylist()]
    return fit(texts, sample["label"].to_numpy())


def quality_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a score of 0.7 or more predicts the label 1."""
    docs, labels = (spark.read.parquet(table_path(root, t)) for t in ("documents", "labels"))
    return score_texts(docs, learn_quality(docs, labels), 0.7)
