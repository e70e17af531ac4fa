"""Settled rows reach the job in one shuffle."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.streaming import histories
from eventlens.streaming.ordered import run_ordered
from tests.test_streaming import CLICK_BATCHES, _dirs, _stage, _stream


def test_rows_are_shuffled_once_by_key(spark, tmp_path):
    src, _ = _stage(spark, tmp_path, "click_events", CLICK_BATCHES)
    out, chk = _dirs(tmp_path, "ordered")
    plans = []

    def derive(rows, since, now):
        found = rows.withColumn("n", F.row_number().over(Window.partitionBy("user_name").orderBy("ts_ms", "click_id")))
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found, found.select("user_name", "n"), None

    run_ordered(_stream(spark, src, "click_events"), derive, out, chk, key="user_name")
    assert [p.count("Exchange hashpartitioning") for p in plans] == [1] * len(CLICK_BATCHES)


def test_trimmed_windows_shuffle_clicks_once(spark, tmp_path, monkeypatch):
    src, _ = _stage(spark, tmp_path, "click_events", CLICK_BATCHES)
    out, chk = _dirs(tmp_path, "trimmed")
    plans = []

    def run(stream, derive, *args, **more):
        def planned(rows, since, now):
            derived = derive(rows, since, now)
            plans.append(derived[1]._jdf.queryExecution().executedPlan().toString())
            return derived

        run_ordered(stream, planned, *args, **more)

    monkeypatch.setattr(histories, "run_ordered", run)
    histories.trimmed_window_counts(_stream(spark, src, "click_events"), out, chk)
    assert [p.count("Exchange hashpartitioning") for p in plans] == [1] * len(CLICK_BATCHES)


def test_few_rows_make_few_files(spark, tmp_path):
    # Made-up clicks of 100 users.
    clicks = [(i, f"user{i}", "/a", 1_000 * i, 1_000 * i) for i in range(100)]
    src, _ = _stage(spark, tmp_path, "click_events", [clicks, [(100, "last", "/a", 900_000, 900_000)]])
    out, chk = _dirs(tmp_path, "few")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        histories.running_user_profile(_stream(spark, src, "click_events"), out, chk)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert spark.read.parquet(out).count() == 100
    for part in ("kept", "results"):
        assert all(len(list(batch.glob("part-*"))) <= 8 for batch in (tmp_path / "few-chk" / part).iterdir())
