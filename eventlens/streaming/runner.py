"""Start streaming queries against checkpointed sinks and run them to the end of the
currently available input (``availableNow``), as scheduled incremental jobs do."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _finish(q: StreamingQuery, timeout_s: float | None) -> None:
    """Wait for the query to end, however long its backlog takes; a time limit is only for tests."""
    done = True
    try:
        if timeout_s is None:
            q.awaitTermination()
        else:
            done = q.awaitTermination(timeout_s)
    finally:
        if q.isActive:
            q.stop()
    if not done:
        raise TimeoutError(f"streaming query {q.name or q.id} did not finish within {timeout_s} s")
    if q.exception() is not None:
        raise q.exception()


def run_to_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
    timeout_s: float | None = None,
) -> None:
    """Append the stream to a file sink until the available input is consumed. The file
    sink's log makes a restarted run write every batch exactly once."""
    w = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    w = w.outputMode("append").trigger(availableNow=True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    _finish(w.start(), timeout_s)


def run_foreach_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    timeout_s: float | None = None,
) -> None:
    """Hand every micro-batch with its batch id to ``fn`` until the available input is
    consumed. A batch interrupted by a failure is replayed with the same id and rows."""
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    _finish(w.trigger(availableNow=True).start(), timeout_s)
