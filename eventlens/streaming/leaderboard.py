"""A live ranking of all users by their clicks, written as a changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.streaming.runner import run_foreach_batch
from eventlens.streaming.sinks import write_batch

BOARD = "rank int, user_name string, cnt long, last_change long"
CHANGES = "change_no long, op string, rank int, user_name string, cnt long"


def changes_between(old: list[tuple[str, int]], new: list[tuple[str, int]], last: int) -> list[tuple]:
    """The rows that turn one ranking into the next, numbered from ``last`` + 1: ``+I`` for a
    rank filled for the first time, else ``-U`` with the old and ``+U`` with the new values."""
    out: list[tuple] = []
    for rank, now in enumerate(new, 1):
        before = old[rank - 1] if rank <= len(old) else None
        if before is None:
            out.append((last + len(out) + 1, "+I", rank, *now))
        elif before != now:
            out += [(last + len(out) + 1, "-U", rank, *before), (last + len(out) + 2, "+U", rank, *now)]
    return out


def top_users_changelog(clicks: DataFrame, out: str, checkpoint: str, n: int = 2) -> None:
    """Changes of the ``n`` users with the most clicks so far, appended below ``out``/changes.

    Every click counts once, however late, so ids are remembered without a time limit; Spark
    keeps them, and the count of each user, in its state store. Counts never fall: after a
    micro-batch the leaders are among the former ones and the users who clicked in it, and
    only these few rows reach the driver. The ranking itself is kept below ``out``/board
    under the batch's id, so that a repeated batch starts from the same ranking again.
    """
    totals = clicks.dropDuplicates(["click_id"]).groupBy("user_name").agg(F.count(F.lit(1)).alias("cnt"))

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        board = spark.read.schema(BOARD).parquet(f"{out}/board/batch_id={batch_id - 1}").collect() if batch_id else []
        old = [(r.user_name, r.cnt) for r in sorted(board, key=lambda r: r.rank)]
        last = max((r.last_change for r in board), default=0)
        known = dict(old)
        known.update((r.user_name, r.cnt) for r in batch.orderBy(F.desc("cnt"), "user_name").limit(n).collect())
        new = sorted(known.items(), key=lambda r: (-r[1], r[0].encode()))[:n]
        changes = changes_between(old, new, last)
        write_batch(spark.createDataFrame(changes, CHANGES), batch_id, f"{out}/changes")
        board = [(rank, *row, last + len(changes)) for rank, row in enumerate(new, 1)]
        write_batch(spark.createDataFrame(board, BOARD), batch_id, f"{out}/board")

    run_foreach_batch(totals, follow, checkpoint, mode="update")


def read_changes(spark: SparkSession, out: str) -> DataFrame:
    """All changes of a ranking so far."""
    return spark.read.schema(CHANGES).parquet(f"{out}/changes/*")
