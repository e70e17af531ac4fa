"""Per-key timer chains without sending a key's history to one task.

The chain: a key's earliest event arms a deadline ``t + wait``; at the deadline a
report counts the key's events up to it; the next deadline is armed by the key's
earliest event after the previous deadline. Each deadline depends on the one before,
so a key that never pauses longer than ``wait`` forms one unbroken chain.

Events are numbered per key (``seq``, in time order). ``le(s)`` is the number of the
key's events with time at most ``t_s + wait``: the report of chain event ``s`` counts
``le(s)`` events and the next chain event is ``le(s) + 1``. ``le`` comes from a range
window over time buckets with a look-ahead halo, so the chain is a walk over numbers.

That walk is cut into chunks of ``chunk_rows`` consecutive numbers. The chain enters
a chunk at one of its first few events (those some earlier event jumps to), so every
chunk first walks all of its possible entries at once (vectorized) to find where each
leaves the chunk. Pointer doubling over those entry-to-exit links (a table far smaller
than the events, materialized per round) finds the entry the chain really takes in
every chunk, and a second walk from that entry emits the reports. Every step works
on one chunk or on the link table; no task holds more than one chunk of a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.sequence import CHUNK, DEFAULT_CHUNK_ROWS, drop_halo, with_time_halo_ahead
from eventlens.session import fresh_dir

LINKS_SCHEMA = "key string, entry long, exit long"
REPORTS_SCHEMA = "key string, report_ms long, pv long"


def counts_within(numbered: DataFrame, key: str, ts_ms: str, seq: str, wait_ms: int) -> DataFrame:
    """Add ``le``: the key's number of events with time at most ``ts_ms + wait_ms``."""
    bucket_ms = max(60_000, 4 * wait_ms)
    d = with_time_halo_ahead(numbered, ts_ms, wait_ms, bucket_ms)
    ahead = Window.partitionBy(key, CHUNK).orderBy(ts_ms).rangeBetween(0, wait_ms)
    return drop_halo(d.withColumn("le", F.max(seq).over(ahead)))


def _walk(seq: np.ndarray, le: np.ndarray, group: np.ndarray, starts: np.ndarray, trace: bool):
    """Follow ``s -> le(s) + 1`` from the rows ``starts`` of a frame holding whole chunks
    (rows sorted by chunk, then number). A walk stops when it leaves its chunk; return
    each walk's exit number and, with ``trace``, the rows visited. All walks of all
    chunks advance together, one vectorized step at a time."""
    change = np.ones(len(seq), dtype=bool)
    change[1:] = group[1:] != group[:-1]
    gid = np.cumsum(change) - 1
    gstart = np.flatnonzero(change)
    glen = np.diff(np.append(gstart, len(seq)))
    gfirst = seq[gstart]
    cur = starts.astype(np.int64).copy()
    exits = np.empty(len(cur), dtype=np.int64)
    active = np.ones(len(cur), dtype=bool)
    seen = []
    while active.any():
        a = np.flatnonzero(active)
        if trace:
            seen.append(cur[a])
        g = gid[cur[a]]
        nxt = le[cur[a]] + 1
        off = nxt - gfirst[g]
        out = off >= glen[g]
        exits[a[out]] = nxt[out]
        cur[a[~out]] = gstart[g[~out]] + off[~out]
        active[a[out]] = False
    return exits, (np.concatenate(seen) if seen else np.empty(0, dtype=np.int64))


def _whole_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup Arrow batches (sorted by key, chunk, number) so no chunk is split: the
    last chunk of a batch is held back and joined to the next (at most one chunk)."""
    held = None
    for b in batches:
        if held is not None:
            b = pd.concat([held, b], ignore_index=True)
        if b.empty:
            continue
        last = (b["key"] == b["key"].iloc[-1]) & (b["chunk"] == b["chunk"].iloc[-1])
        held = b[last]
        if (~last).any():
            yield b[~last].reset_index(drop=True)
    if held is not None and len(held):
        yield held.reset_index(drop=True)


def _group_codes(pdf: pd.DataFrame) -> np.ndarray:
    change = np.ones(len(pdf), dtype=bool)
    k = pdf["key"].to_numpy(dtype=object)
    c = pdf["chunk"].to_numpy(dtype=np.int64)
    change[1:] = (k[1:] != k[:-1]) | (c[1:] != c[:-1])
    return np.cumsum(change)


def _chunk_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in _whole_chunks(batches):
        seq = pdf["seq"].to_numpy(dtype=np.int64)
        starts = np.flatnonzero(pdf["entry_candidate"].to_numpy(dtype=bool))
        exits, _ = _walk(seq, pdf["le"].to_numpy(dtype=np.int64), _group_codes(pdf), starts, trace=False)
        yield pd.DataFrame({"key": pdf["key"].to_numpy(dtype=object)[starts], "entry": seq[starts], "exit": exits})


def _chunk_reports(wait_ms: int):
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in _whole_chunks(batches):
            seq = pdf["seq"].to_numpy(dtype=np.int64)
            le = pdf["le"].to_numpy(dtype=np.int64)
            starts = np.flatnonzero(seq == pdf["entry"].to_numpy(dtype=np.int64))
            _, rows = _walk(seq, le, _group_codes(pdf), starts, trace=True)
            yield pd.DataFrame({"key": pdf["key"].to_numpy(dtype=object)[rows],
                                "report_ms": pdf["ts_ms"].to_numpy(dtype=np.int64)[rows] + wait_ms,
                                "pv": le[rows]})

    return fn


def _sorted_chunks(df: DataFrame) -> DataFrame:
    return df.repartition("key", "chunk").sortWithinPartitions("key", "chunk", "seq")


def _doubling_levels(links: DataFrame, rounds: int) -> list[DataFrame]:
    """``levels[k]``: each entry with the entry reached after ``2^k`` chunk hops (null
    once the chain has ended). Each level is checkpointed, cutting the lineage."""
    # An exit past the key's last event is no entry: the chain ends there.
    known = links.select(F.col("key").alias("k2"), F.col("entry").alias("to"))
    first = links.join(known, (F.col("key") == F.col("k2")) & (F.col("exit") == F.col("to")), "left")
    levels = [first.select("key", "entry", "to").checkpoint()]
    for _ in range(rounds):
        a, b = levels[-1].alias("a"), levels[-1].alias("b")
        nxt = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.to") == F.col("b.entry")), "left").select(
            F.col("a.key").alias("key"), F.col("a.entry").alias("entry"), F.col("b.to").alias("to"))
        levels.append(nxt.checkpoint())
    return levels


def _entries_on_chain(levels: list[DataFrame], heads: DataFrame) -> DataFrame:
    """All entries the chain visits from each key's head: grow the visited set from the
    longest hops down, doubling the covered distance at each level."""
    visited = heads
    for lvl in reversed(levels):
        hops = visited.join(lvl, ["key", "entry"]).filter(F.col("to").isNotNull()).select(
            "key", F.col("to").alias("entry"))
        visited = visited.unionByName(hops).distinct().checkpoint()
    return visited


def reports_from(events: DataFrame, wait_ms: int) -> DataFrame:
    """Reports of the chains that enter each ``key`` and ``chunk`` at the number ``entry``.
    ``events`` also hold ``ts_ms``, ``seq`` and ``le``."""
    return _sorted_chunks(events).mapInPandas(_chunk_reports(wait_ms), REPORTS_SCHEMA)


def timer_chain_reports(
    events: DataFrame, key: str, ts_ms: str, seq: str, wait_ms: int, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Reports ``key, report_ms, pv`` of the timer chain of every key. ``events`` holds
    one row per event with ``seq`` numbering the key's events 1, 2, ... in time order."""
    spark = events.sparkSession
    d = counts_within(events.select(F.col(key).alias("key"), ts_ms, seq), "key", ts_ms, seq, wait_ms)
    d = d.select("key", F.col(ts_ms).alias("ts_ms"), F.col(seq).alias("seq"), "le",
                 F.floor((F.col(seq) - 1) / F.lit(chunk_rows)).cast("long").alias("chunk"))
    # Several steps below read it: written once to the shared folder, no executor's loss repeats it.
    path = fresh_dir(spark, "timer-events")
    d.write.parquet(path)
    d = spark.read.schema(d.schema).parquet(path)
    # Numbers some event of an earlier chunk jumps to, and each key's first event.
    jumps = d.select("key", "chunk", (F.col("le") + 1).alias("seq"))
    targets = jumps.filter(F.floor((F.col("seq") - 1) / F.lit(chunk_rows)) > F.col("chunk")).select("key", "seq")
    heads = d.filter(F.col("seq") == 1).select("key", F.col("seq").alias("entry"))
    cand = targets.unionByName(heads.select("key", F.col("entry").alias("seq"))).distinct().withColumn(
        "entry_candidate", F.lit(True))
    marked = d.join(cand, ["key", "seq"], "left").withColumn(
        "entry_candidate", F.coalesce("entry_candidate", F.lit(False)))
    hops = d.agg(F.max("chunk")).first()[0] or 0
    links = _sorted_chunks(marked).mapInPandas(_chunk_links, LINKS_SCHEMA)
    entries = _entries_on_chain(_doubling_levels(links, int(hops).bit_length()), heads)
    taken = entries.select("key", "entry", F.floor((F.col("entry") - 1) / F.lit(chunk_rows)).cast("long").alias("chunk"))
    return reports_from(d.join(taken, ["key", "chunk"]), wait_ms).withColumnRenamed("key", key)
