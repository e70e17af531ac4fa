"""Window counts that are reported while the window is still open."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.streaming.jobs import timed
from eventlens.streaming.runner import run_to_files

ROWS = "window_start timestamp, window_end timestamp, cnt long, is_final boolean"


def _counted(size_ms: int, every: int):
    def fn(key: tuple, rows: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        (start,) = key
        before = state.getOption[0] if state.exists else 0
        now = before + (0 if state.hasTimedOut else sum(map(len, rows)))
        closes = int(start) + size_ms - 1
        # Spark still lets in clicks of a window that this very micro-batch closes.
        final = state.hasTimedOut or closes < state.getCurrentWatermarkMs()
        if not final:
            state.update((now,))
            state.setTimeoutTimestamp(closes)
        elif state.exists:
            state.remove()
        counts = [*range((before // every + 1) * every, now + 1, every)]
        if counts or final:
            ends = pd.to_datetime([start, start + size_ms], unit="ms")
            yield pd.DataFrame({"window_start": ends[0], "window_end": ends[1], "cnt": counts + [now] * final,
                                "is_final": [False] * len(counts) + [True] * final})

    return fn


def early_window_counts(clicks: DataFrame, out: str, checkpoint: str, size_ms: int = 10_000, every: int = 100,
                        grace_ms: int = 5_000) -> None:
    """Clicks of all users per window: a row at every multiple of ``every`` as soon as the
    window's count reaches it, and the total when the window closes, ``grace_ms`` after its end.

    A window's state is one number. A click is placed at its window's last moment, so it is
    late only once the window has closed; its id is remembered as long.
    """
    start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(size_ms))
    placed = clicks.select("click_id", start.alias("start_ms"), (start + size_ms - 1).alias("last_ms"))
    # The latest window may end up to one window after the latest click.
    placed = timed(placed, "last_ms", delay=f"{grace_ms + size_ms} milliseconds").dropDuplicates(["click_id", "ts"])
    counts = placed.select("start_ms", "ts").groupBy("start_ms").applyInPandasWithState(
        _counted(size_ms, every), ROWS, "cnt long", "append", "EventTimeTimeout")
    run_to_files(counts, out, checkpoint)


def read_window_counts(spark: SparkSession, out: str) -> DataFrame:
    """One row per window and count; a total replaces an early row with the same count."""
    rows = spark.read.schema(ROWS).parquet(out)
    return rows.groupBy("window_start", "window_end", "cnt").agg(F.max("is_final").alias("is_final"))


EARLY_WINDOW_COUNTS_STREAM_SQL = """
WITH w AS (SELECT ts_ms - ts_ms % 10000 AS s, count(*) AS n FROM (SELECT DISTINCT * FROM rush_clicks) GROUP BY s),
r AS (SELECT s, n AS cnt, true AS is_final FROM w
      UNION ALL SELECT s, unnest(generate_series(100, n - 1, 100)), false FROM w)
SELECT epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end, cnt, is_final FROM r
"""
