"""Document rates that bring the domains of a corpus to target weights.

A classifier learned from a labelled table gives each text a probability for every domain,
so a text may belong to several. Projected gradient descent then finds a rate for each
document, the expected number of times to use it, such that the expected words of every
domain meet its target. A step needs only the domains' totals under the present rates,
which Spark sums up, and every document's rate follows from the steps so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import stage
from eventlens.llm.words import word_slices
from eventlens.tables import table_path

BUCKETS, EVIDENCE = 1 << 14, 20
"""Buckets of word hashes, and the number of words that a whole text's evidence counts for."""
SAMPLE = 1000
"""Labelled texts of each domain that the classifier learns from, at most."""
TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
"""Share of the words for each language."""


def learn_domains(labelled: DataFrame, domains: list[str], per_domain: int = SAMPLE) -> np.ndarray:
    """Log-probability of each word bucket (rows) in each domain (columns), from up to
    ``per_domain`` different texts of ``labelled`` (``text``, ``domain``) of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(domains), BUCKETS), np.int64)
        for batch in batches:
            rows = np.array([domains.index(d) for d in batch.column(1).to_pylist()], np.int64)
            for part in word_slices(batch.column(0), lower=True):
                own = np.repeat(rows[part.first : part.first + part.rows], np.diff(part.bounds))
                counts += np.bincount(own * BUCKETS + (part.hashes % np.uint64(BUCKETS)).astype(np.int64),
                                      minlength=counts.size).reshape(counts.shape)
        at = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(at), pa.array(counts.ravel()[at])], ["cell", "n"])

    def draw(domain: str) -> DataFrame:
        own = labelled.where(F.col("domain") == domain).select("text", "domain", F.xxhash64("text").alias("place"))
        last = own.select("place").distinct().orderBy("place").limit(per_domain).agg(F.max("place")).first()[0]
        return own.where(F.col("place") <= F.lit(last)).dropDuplicates(["place"]).select("text", "domain")

    labelled = labelled.select("text", "domain").where("text is not null")
    drawn = [draw(d) for d in domains]
    counts = np.ones(len(domains) * BUCKETS) * 0.1
    for sample in drawn:
        for cell, n in sample.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
            counts[cell] += n
    counts = counts.reshape(len(domains), BUCKETS).T
    return np.log(counts / counts.sum(axis=0))


def posteriors(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words`` and ``p0``, ``p1``...: the probability of each domain. A text
    without words belongs to all domains alike."""
    shared, width = docs.sparkSession.sparkContext.broadcast(model.astype(np.float32)), model.shape[1]
    names = [f"p{k}" for k in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, odds = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, width))
            for part in word_slices(batch.column(1), lower=True):
                sizes = np.diff(part.bounds)
                rows = part.first + np.flatnonzero(sizes)
                counts[part.first : part.first + part.rows] = sizes
                if len(rows):
                    seen = shared.value[(part.hashes % np.uint64(BUCKETS)).astype(np.int64)]
                    odds[rows] = np.add.reduceat(seen, part.bounds[:-1][sizes > 0], axis=0, dtype=np.float64)
            odds *= (np.minimum(counts, EVIDENCE) / np.maximum(counts, 1))[:, None]
            p = np.exp(odds - odds.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            yield pa.record_batch([batch.column(0), pa.array(counts), *(pa.array(np.ascontiguousarray(c)) for c in p.T)],
                                  ["doc_id", "n_words", *names])

    kind = ", ".join(["doc_id long, n_words long", *(f"{n} double" for n in names)])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, kind)


def fit_rates(weighted: DataFrame, targets: list[float], least: float = 0.0, total: float | None = None, passes: int = 40,
              close: float = 1e-4) -> DataFrame:
    """Add ``rate``, at least ``least``, to a table of :func:`posteriors`.

    Expected words of domain k come to ``targets[k]`` of ``total``. Without a total it is
    the least for which no domain has to shrink. The squared error is measured in units of
    the domains' own spread, which makes a full gradient step safe; documents at the least
    rate stay there while the others take over their share.
    """
    p = [F.col(f"p{k}") for k in range(len(targets))]
    n = F.col("n_words")
    cells = weighted.agg(*(F.coalesce(F.sum(n * a * b), F.lit(0.0)) for a in p for b in p)).first()
    spread = np.array(cells, float).reshape(len(p), len(p))
    now, share = spread.sum(axis=1), np.array(targets, float) / sum(targets)
    goal = share * (total if total is not None else (now / share).max())
    inverse, rate = np.linalg.pinv(spread), F.lit(1.0)
    steps: list[np.ndarray] = []
    for _ in range(passes):
        if np.abs(now - goal).max() <= close * max(1.0, goal.sum()):
            break
        steps.append(inverse @ (now - goal))
        taken = F.array(*(F.array(*(F.lit(float(g)) for g in s)) for s in steps))
        move = lambda r, s: F.greatest(F.lit(least), r - sum((a * s[k] for k, a in enumerate(p)), F.lit(0.0)))
        rate = F.aggregate(taken, F.lit(1.0), move)
        now = np.array(weighted.agg(*(F.coalesce(F.sum(rate * n * a), F.lit(0.0)) for a in p)).first(), float)
    return weighted.withColumn("rate", rate)


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 0.0, total: float | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, the domains' probabilities, ``rate`` and ``copies`` of every document.

    ``copies`` is the rate rounded down or up, by a hash of the id, so that the expected
    number is the rate. Null and empty texts have no words and a rate near one; every row
    gets a result, repeated rows and null ids too. ``labelled`` has ``text`` and ``domain``.
    """
    weighted = stage(posteriors(docs, learn_domains(labelled, list(targets))), "posteriors")
    rated = fit_rates(weighted, list(targets.values()), least, total)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    copies = (F.floor("rate") + F.when(draw < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int")
    named = [F.col(f"p{k}").alias(f"p_{d}") for k, d in enumerate(targets)]
    return rated.select("doc_id", "n_words", *named, "rate", copies.alias("copies"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document for the target share of each language."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return mix(docs, docs.select("text", F.col("lang").alias("domain")), TARGETS, total=None)


def repeat_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents, those of scarce languages repeated until the target weights are met. None is lost."""
    rates = mix(docs, docs.select("text", F.col("lang").alias("domain")), TARGETS, least=1.0)
    more = stage(rates.where("copies > 1 and doc_id is not null").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_n")), "more")
    joined = docs.join(more, docs["doc_id"] == more["_id"], "left")
    times = F.explode(F.array_repeat(F.lit(0), F.coalesce("_n", F.lit(1))))
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns), times.alias("_time")).drop("_time")
