"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

Every document gets one 16-bit register per hash bucket: the number of leading zeros of
the bucket's least hash and the ten bits after them. Runs of registers form bands;
documents that agree on a whole band meet. Instead of all pairs of such a group, each
member is compared with the group's first document only. Members that this leaves apart
can still be alike: those pairs are found by prefix filtering, which is exact, since two
alike sets must share one of the first few elements in any common order. Near copies of one
text share these even when too many words differ, so that parity bits of both sets must
agree as well. Their registers are compared next, with the share of chance collisions taken
out, and every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.id_filter import split_by_ids
from eventlens.llm.staging import stage
from eventlens.llm.words import mix64, shingle_hashes, word_slices
from eventlens.tables import table_path

BANDS, ROWS, MANTISSA = 40, 7, 10
"""At a similarity of 0.85 a pair misses all 40 bands of 7 registers with a chance of 2e-7."""
MISSED = 2e-7
"""Lower similarities use the first registers of each band only, so few that no more pairs are missed."""
SLACK = 0.15
"""An estimate from 280 registers is off by more than this with a chance below 2e-9."""
PARITY_LONGS = 8
"""64-bit numbers of parity bits for each set; sets of some thousand shingles fill them and are told apart later."""

_BUCKETS = BANDS * ROWS
_SEEDS = mix64(np.arange(1, 2 * _BUCKETS + 1, dtype=np.uint64)).astype(np.uint32)
_XOR, _ODD = _SEEDS[:_BUCKETS, None], _SEEDS[_BUCKETS:, None] | np.uint32(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct word shingles of each text. A text of fewer words has one
    shingle, all its words; a text without words has none."""
    for part in word_slices(texts, lower=True):
        for a, b in zip(part.bounds[:-1], part.bounds[1:]):
            words = part.hashes[a:b]
            found = shingle_hashes(words, min(size, max(1, len(words))))
            found.sort()
            yield found[np.flatnonzero(np.diff(found, prepend=~found[:1]))] if len(found) else found


def registers(shingles: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits after them of the least hash in each bucket."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_BUCKETS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(small), 2048):
        np.minimum(least, ((small[None, at : at + 2048] ^ _XOR) * _ODD).min(axis=1), out=least)
    exponent = np.frexp(least.astype(np.float64))[1]  # bits in use: 32 less the leading zeros
    below = least.astype(np.uint64) << (33 - exponent).astype(np.uint64)  # drops the leading one
    kept = (below >> np.uint64(32 - MANTISSA)) & np.uint64((1 << MANTISSA) - 1)
    return ((32 - exponent).astype(np.uint16) << MANTISSA) | kept.astype(np.uint16)


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each of the bits, whether an odd number of shingles falls on it. Two sets differ in at
    least as many shingles as bits: each shingle that only one of them has flips one bit."""
    counts = np.bincount((shingles % np.uint64(64 * PARITY_LONGS)).astype(np.int64), minlength=64 * PARITY_LONGS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _chance() -> float:
    """How often registers of unrelated sets agree: the squared odds of every register value."""
    edges = np.concatenate([2.0**-k * (1 + np.arange(1 << MANTISSA) / (1 << MANTISSA)) for k in range(33, 0, -1)])
    reached = np.exp(-1000 * np.append(edges, 1.0))
    return float(np.sum((reached[:-1] - reached[1:]) ** 2))


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, corrected for chance collisions."""
    chance = _chance()
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def sketch(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``registers`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, regs = [], [], []
            for s in shingle_sets(batch.column(1), size):
                counts.append(len(s))
                keys.append(np.array([s.sum(), mix64(s).sum()], np.uint64).tobytes() if len(s) else None)
                regs.append(registers(s).tobytes() if len(s) else None)
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(regs, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "registers"])

    schema = "doc_id long, n_shingles long, set_key binary, registers binary"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def band_rows(percent: int) -> int:
    """How many registers of a band must agree for documents of this similarity to meet."""
    return max((r for r in range(1, ROWS + 1) if (1 - (percent / 100) ** r) ** BANDS <= MISSED), default=1)


def _bands(sketches: DataFrame, rows: int) -> DataFrame:
    """One row per document and band: ``band`` (a hash of its first ``rows`` registers) and ``doc_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix64(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        numbers = mix64(np.arange(BANDS, dtype=np.uint64) + np.uint64(77))
        for batch in batches:
            if batch.num_rows:
                regs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, BANDS, ROWS)[:, :, :rows]
                keys = mix64((regs.astype(np.uint64) * weights).sum(axis=2) ^ numbers).view(np.int64)
                ids = np.repeat(batch.column(0).to_numpy(), BANDS)
                yield pa.record_batch([pa.array(keys.ravel()), pa.array(ids)], ["band", "doc_id"])

    return sketches.select("doc_id", "registers").mapInArrow(run, "band long, doc_id long")


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the full shingle sets of pairs ``a``, ``b``. Adds ``linked``, ``n`` (the size of a's set), ``bits`` (its
    parity bits) and ``prefix``: the first elements of a's set when the shingles that b lacks come first. Of two sets
    alike enough, both compared with the same b, the prefixes share an element."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_text, last = None, np.zeros(0, np.uint64)
        for batch in batches:
            linked, prefixes, sizes, bits = [], [], [], []
            for mine, other in zip(shingle_sets(batch.column(2), size), batch.column(3)):
                if last_text is None or not other.equals(last_text):
                    last_text, last = other, next(shingle_sets(pa.array([other.as_py()], pa.string()), size))
                at = np.searchsorted(last, mine)
                shared = np.zeros(len(mine), bool)
                inside = at < len(last)
                shared[inside] = last[at[inside]] == mine[inside]
                both = int(shared.sum())
                linked.append(100 * both >= percent * (len(mine) + len(last) - both))
                sizes.append(len(mine))
                bits.append(parity(mine))
                length = len(mine) - -(-percent * len(mine) // 100) + 1
                prefixes.append(np.concatenate([mine[~shared], mine[shared]])[:length].view(np.int64))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(sizes, pa.int64()), pa.array(bits, pa.list_(pa.int64()))], ["a", "b", "linked", "prefix", "n", "bits"])

    first, second = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    both = pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(run, "a long, b long, linked boolean, prefix array<long>, n long, bits array<long>")


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose registers do not rule out the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, _BUCKETS) for i in (2, 3))
                keep = pa.array(estimate(a, b) >= percent / 100 - SLACK)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(keep)

    regs = sketches.select("doc_id", "registers")
    both = pairs.join(regs.toDF("a", "ra"), "a").join(regs.toDF("b", "rb"), "b").select("a", "b", "ra", "rb")
    return both.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """Groups of near-duplicate documents: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when their sets of ``size``-word shingles (A-Z folded to
    lower case) have a Jaccard similarity of ``percent`` / 100 or more. ``component_id``
    is the least ``doc_id`` that links lead to; that document is kept.

    Documents without words or text have no shingles and stay alone. Every row gives one
    result row, repeated rows too; a ``doc_id`` is expected to name one text. Rows with a
    null ``doc_id`` stay alone with a null ``component_id`` and are kept. Other columns
    are ignored. An empty table gives an empty result.
    """
    sketches = stage(sketch(docs, size), "sketches")
    # Equal sets first: from here on, one document stands for all its copies.
    with_words = sketches.where("set_key is not null and doc_id is not null")
    classes = stage(with_words.groupBy("set_key").agg(F.min("doc_id").alias("first")), "classes")
    ids = classes.select(F.col("first").alias("doc_id")).distinct()
    firsts = sketches.where("set_key is not null").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    firsts = stage(firsts.select("doc_id", "registers"), "firsts")

    bands = _bands(firsts, band_rows(percent))
    groups = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = stage(groups, "groups")  # between written tables, Spark can split the join's large keys
    stars = bands.join(groups, "band").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    stars = stage(stars, "stars")
    met = stage(stars.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "met")
    texts, _ = split_by_ids(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), "doc_id", met)
    texts = texts.join(met, "doc_id", "left_semi")
    texts = stage(texts.groupBy("doc_id").agg(F.min("text").alias("text")), "texts")
    compared = stage(_confirm(stars, texts, size, percent), "compared")

    links = compared.where("linked").select("a", "b")
    joined = stage(connected_components(links), "joined")
    # Members that one first document leaves in different components, by shared prefix elements.
    own = compared.join(joined.toDF("a", "c"), "a", "left").select(
        "b", "a", "n", F.coalesce("c", "a").alias("c"), F.posexplode("prefix").alias("place", "element"))
    mixed = own.groupBy("b", "element").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high")
    # At most one first document for each band; two members meet at the least they share only.
    heads = compared.groupBy("a").agg(F.collect_set("b").alias("heads"), F.first("bits").alias("bits"))
    own = stage(own.join(mixed.select("b", "element"), ["b", "element"]).join(heads, "a"), "shared")
    right = own.select("b", "element", *(F.col(x).alias(f"{x}2") for x in ("a", "c", "n", "place", "heads", "bits")))
    # Sets of these sizes must share so many elements that both have one this early.
    needed = f"({percent} * (n + n2) + {99 + percent}) div {100 + percent}"
    early = f"c < c2 and place <= n - {needed} and place2 <= n2 - {needed}"
    # What only one of them has may not be more than this.
    early += f" and {' + '.join(f'bit_count(bits[{i}] ^ bits2[{i}])' for i in range(PARITY_LONGS))} <= n + n2 - 2 * ({needed})"
    early += " and b = array_min(array_intersect(heads, heads2))"
    more = own.join(right, ["b", "element"]).where(early).select("a", F.col("a2").alias("b")).distinct()
    likely = stage(_likely(more, firsts, percent), "likely")
    late = _confirm(likely, texts, size, percent).where("linked").select("a", "b")
    groups = stage(connected_components(links.union(late)), "groups")

    classes = classes.join(groups.toDF("first", "component"), "first", "left").select(
        "set_key", F.coalesce("component", "first").alias("component"))
    out = sketches.drop("registers").join(classes, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of every near-duplicate group, with all its columns. Documents of a
    similarity of 0.8 or more count as near duplicates. Of rows with the same ``doc_id`` and
    text one stays; where a ``doc_id`` names different texts, all of these stay, as do rows
    without a ``doc_id``. Only documents that may have to go are shuffled."""
    found = near_duplicates(docs, percent=80)
    text = F.xxhash64("text")
    ids = docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    repeated = ids.agg(F.count("*").alias("n"), (F.min(text) < F.max(text)).alias("differ")).where("n > 1")
    repeated = stage(repeated.select("doc_id", "differ"), "repeated")
    copies = found.where("not kept").select("doc_id").join(repeated.where("differ"), "doc_id", "left_anti")
    copies = stage(copies.distinct(), "copies")
    doubtful, clear = split_by_ids(docs, "doc_id", copies.union(repeated.select("doc_id")))
    return clear.union(doubtful.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns))
