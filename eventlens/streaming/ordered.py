"""Streams whose results need complete rows in event order.

Rows wait until the watermark has passed them. Then they are settled: Spark drops nothing
that belongs before them, and one batch job over all keys derives the results. What later
results still need of them is kept as a table, one version for each micro-batch, beside
the checkpoint's own files. A replayed micro-batch reads the version before it and
overwrites its own, so every result is written once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import has_parts
from eventlens.streaming.runner import run_foreach_batch, run_to_files
from eventlens.streaming.sinks import write_batch

DELAY_MS = 10_000
ALWAYS = -(2**63)
# Cached rows, too, are dealt over as many tasks and files as they need, each small enough to be sorted in memory.
FEW_PARTS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

Derived = tuple[DataFrame, DataFrame, DataFrame | None]
"""The rows with what was derived from them, the results, and the rows to keep."""


def run_ordered(
    streams: DataFrame | list[DataFrame],
    derive: Callable[[DataFrame, int, int], Derived],
    out: str,
    checkpoint: str,
    due: Column | None = None,
    wanted: Column | None = None,
    kept: str | None = None,
    delay_ms: int = DELAY_MS,
    key: str | list[str] | None = None,
) -> None:
    """Append to ``out`` the results of ``derive(rows, since, now)``.

    ``streams`` have equal columns, with the event time in ``ts_ms``. The watermark is
    ``delay_ms`` behind the latest time of the slowest stream. A row is settled once the
    watermark has passed ``due`` (its own time, if not given), and late from then on.
    ``derive`` gets the distinct rows with ``due_ms`` from ``since`` to before ``now``, and
    those it kept before, whose additional columns are declared by ``kept`` (empty if there are
    none, null if nothing is kept). Rows that are not ``wanted`` only move the watermark.
    With ``key``, the columns within which ``derive`` orders rows, they are shuffled once, by them.
    """
    feeds = streams if isinstance(streams, list) else [streams]
    spark = feeds[0].sparkSession
    rows = reduce(DataFrame.unionByName, [s.withColumn("feed", F.lit(i)) for i, s in enumerate(feeds)])
    rows = rows.where(F.col("ts_ms").isNotNull()).withColumn("due_ms", F.col("ts_ms") if due is None else due)
    columns = [c for c in rows.columns if c != "feed"]
    more = [F.lit(None).cast(f.dataType).alias(f.name) for f in spark.createDataFrame([], kept).schema] if kept else []
    clock, waiting, known, results = (f"{checkpoint}/{part}" for part in ("clock", "waiting", "kept", "results"))

    def advance(batch: DataFrame, batch_id: int) -> None:
        for name, value in FEW_PARTS.items():
            batch.sparkSession.conf.set(name, value)
        latest, since = {}, ALWAYS
        if batch_id:
            for r in spark.read.parquet(f"{clock}/batch_id={batch_id - 1}").collect():
                latest[r.feed], since = r.latest_ms, r.now_ms
        for r in batch.groupBy("feed").agg(F.max("ts_ms").alias("ms")).collect():
            latest[r.feed] = max(r.ms, latest.get(r.feed, r.ms))
        now = max(since, min(latest.values()) - delay_ms) if len(latest) == len(feeds) else since
        new = batch.where(F.col("due_ms") >= since)
        new = (new if wanted is None else new.where(wanted)).select(columns)
        if batch_id:
            new = new.unionByName(spark.read.schema(new.schema).parquet(f"{waiting}/batch_id={batch_id - 1}"))
        settled = new.where(F.col("due_ms") < now).select("*", *more)
        settled = settled if key else settled.dropDuplicates()
        if batch_id and kept is not None:
            settled = settled.unionByName(spark.read.schema(settled.schema).parquet(f"{known}/batch_id={batch_id - 1}"))
        # What was kept before are single rows.
        settled = settled.repartition(*([key] if isinstance(key, str) else key)).dropDuplicates() if key else settled
        facts, found, keep = derive(settled, since, now)
        if keep is not None:
            facts.persist()
            write_batch(keep.select(settled.columns), batch_id, known)
        write_batch(found, batch_id, results)
        facts.unpersist()
        write_batch(new.where(F.col("due_ms") >= now), batch_id, waiting)
        state = [(feed, ms, now) for feed, ms in latest.items()]
        write_batch(spark.createDataFrame(state, "feed int, latest_ms long, now_ms long").coalesce(1), batch_id, clock)

    run_foreach_batch(rows, advance, checkpoint)
    if has_parts(spark, results):
        schema = spark.read.parquet(results).drop("batch_id").schema
        found = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(results)
        run_to_files(found, out, f"{checkpoint}/written")
