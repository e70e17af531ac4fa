"""Toxicity of texts by logistic regression over hashed word n-grams and skip-grams.

The weights are learned by follow-the-regularised-leader with a learning rate of its own
for every coordinate. The L1 penalty leaves a few thousand weights at most that are not
zero, so the model is small enough to travel with every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.labelled import held_out, training_sample
from eventlens.llm.words import mix64, word_slices
from eventlens.tables import table_path

SAMPLE = 3000
"""Labelled documents of either label that a fit learns from, at most."""


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of a text column: first row, number of rows, and (row in the slice, hashed
    feature) of every word, pair of neighbours and pair with one word between. ASCII
    punctuation is left out and A-Z counts as lower case."""
    for part in word_slices(texts, lower=True, marks=False):
        words, rows = part.hashes, np.repeat(np.arange(part.rows), np.diff(part.bounds))
        found = [(rows, words)]
        for gap in (1, 2):
            same = rows[gap:] == rows[:-gap]
            pairs = mix64(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:])
            found.append((rows[gap:][same], pairs[same]))
        yield (part.first, part.rows, np.concatenate([r for r, _ in found]),
               (np.concatenate([f for _, f in found]) >> np.uint64(32)).astype(np.uint32))


@dataclass
class SparseModel:
    """Sorted feature hashes, their weights, and a constant."""

    keys: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label 1 for each text; each feature counts once a text."""
        out = np.full(len(texts), self.constant)
        likely = np.zeros(1 << 16, bool)  # most features have no weight: one look tells
        likely[self.keys & np.uint32(0xFFFF)] = True
        for first, _, rows, found in features(texts):
            near = np.flatnonzero(likely[found & np.uint32(0xFFFF)])
            at = np.minimum(np.searchsorted(self.keys, found[near]), max(0, len(self.keys) - 1))
            hit = self.keys[at] == found[near] if len(near) else np.zeros(0, bool)
            once = np.unique(rows[near][hit] * np.int64(len(self.keys)) + at[hit])
            np.add.at(out, first + once // max(1, len(self.keys)), self.weights[once % max(1, len(self.keys))])
        return 1 / (1 + np.exp(-np.clip(out, -40, 40)))


def fit(examples: list[np.ndarray], labels: np.ndarray, rate: float = 1.0, l1: float = 5.0, l2: float = 0.5,
        passes: int = 8, least: int = 3) -> SparseModel:
    """FTRL-proximal over examples given as arrays of distinct feature hashes. Features of
    fewer than ``least`` examples are left out."""
    keys, counts = np.unique(np.concatenate([*examples, np.zeros(0, np.uint32)]), return_counts=True)
    keys = keys[counts >= least]
    at = []
    for example in examples:
        near = np.minimum(np.searchsorted(keys, example), max(0, len(keys) - 1))
        at.append(near[keys[near] == example] if len(keys) else np.zeros(0, int))
    z, n = np.zeros(len(keys)), np.zeros(len(keys))
    share = float(np.mean(labels)) if len(labels) else 0.5
    constant, seen = float(np.log((share + 1e-3) / (1 - share + 1e-3))), 1.0

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            a = at[i]
            w = solved(z[a], n[a])
            p = 1 / (1 + np.exp(-np.clip(w.sum() + constant, -40, 40)))
            g = p - labels[i]
            z[a] += g - (np.sqrt(n[a] + g * g) - np.sqrt(n[a])) / rate * w
            n[a] += g * g
            seen += g * g
            constant -= 0.1 * g / np.sqrt(seen)
    w = solved(z, n)
    kept = np.flatnonzero(w)
    return SparseModel(keys[kept], w[kept], constant)


def learn_toxicity(docs: DataFrame, labels: DataFrame, column: str = "toxic", per_class: int = SAMPLE) -> SparseModel:
    """Fit on a bounded sample: tasks hash the texts, the driver gets their distinct features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, n, rows, found in features(batch.column(0)):
                both = np.unique(rows.astype(np.uint64) << np.uint64(32) | found)
                cuts = np.searchsorted(both, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
                out += [both[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([pa.array(out, pa.binary()), batch.column(1)], ["f", "label"])

    sample = training_sample(docs, labels, column, per_class).mapInArrow(run, "f binary, label int").toArrow()
    examples = [np.frombuffer(f, np.uint32) for f in sample["f"].to_pylist()]
    return fit(examples, sample["label"].to_numpy())


def score_texts(docs: DataFrame, model, threshold: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row; null texts count as
    empty. ``model`` has a method ``score`` from a text column to probabilities. It travels
    with its code, so workers need no copy of this package."""
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = cloudpickle.loads(shared.value)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(batch.column(1)))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a score of 0.3 or more predicts the label 1."""
    docs, labels = (spark.read.parquet(table_path(root, t)) for t in ("documents", "labels"))
    return score_texts(docs, learn_toxicity(docs, labels), 0.3)
