"""Streaming jobs over small hand-built inputs released as files, one file per
micro-batch. All rows here are made up for the tests; they include redelivered
copies, null URLs, out-of-order event times and a far-future closing row."""

import uuid

import pytest
from pyspark.sql import functions as F

from eventlens.plans import patterns, traffic
from eventlens.streaming import jobs
from eventlens.streaming.sinks import read_batches
from eventlens.tables import SCHEMAS
from tests.oracle import spark_rows

T0 = 1_778_000_000_000  # an epoch-millisecond start time for the made-up rows
FAR = T0 + 86_400_000  # a closing row one day later ends every window and timer


def _clicks(rows):
    """(click_id, user_name, url, ts offset ms) -> click rows; a redelivered copy is the
    whole row again, arrival time included."""
    return [(cid, u, url, T0 + dt, T0 + cid) for cid, u, url, dt in rows]


CLICK_BATCHES = [
    _clicks([(1, "ann", "/a", 0), (2, "bob", "/b", 1_000), (2, "bob", "/b", 1_000), (3, "ann", "/a", 4_000)]),
    _clicks([(4, "cy", None, 6_000), (5, "bob", "/a", 12_000), (6, "ann", "/b", 11_000), (7, "ann", "/b", 3_000)]),
    _clicks([(8, "bob", "/c", 21_000), (9, "cy", "/c", 22_500), (10, "ann", "/a", 30_000)]),
]
CLOSER = [(999, "~closer~", "/z", FAR, FAR)]


def _stage(spark, tmp_path, name, batches):
    """Write each batch as its own file in a source folder; return (source, table root)."""
    src = tmp_path / f"src-{name}"
    root = tmp_path / f"root-{name}"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(src / f"b={i:03d}"))
    flat = [r for b in batches for r in b]
    spark.createDataFrame(flat, SCHEMAS[name]).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(src), str(root)


def _stream(spark, src, name):
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(src))


def _dirs(tmp_path, name):
    return str(tmp_path / f"{name}-out"), str(tmp_path / f"{name}-chk")


def test_trending_stream_equals_batch_ranking(spark, tmp_path):
    src, root = _stage(spark, tmp_path, "click_events", CLICK_BATCHES + [CLOSER])
    out, chk = _dirs(tmp_path, "trend")
    jobs.trending_urls(_stream(spark, src, "click_events"), out, chk)
    got = read_batches(spark, out).filter(F.col("url") != "/z").select("window_start", "window_end", "url", "cnt", "rank")
    want = traffic.trending_urls(spark, root).filter(F.col("url") != "/z")
    # Click 7 is 8 s behind the newest event time when it arrives: within the 10 s delay.
    assert spark_rows(got) == spark_rows(want)


def test_window_pv_uv_stream_restart_writes_each_window_once(spark, tmp_path):
    src, root = _stage(spark, tmp_path, "click_events", CLICK_BATCHES[:2])
    out, chk = _dirs(tmp_path, "pvuv")
    jobs.window_pv_uv(_stream(spark, src, "click_events"), out, chk)
    # More input arrives; the job restarts from its checkpoint.
    for i, rows in enumerate([CLICK_BATCHES[2], CLOSER], start=2):
        spark.createDataFrame(rows, SCHEMAS["click_events"]).coalesce(1).write.parquet(f"{src}/b={i:03d}")
    jobs.window_pv_uv(_stream(spark, src, "click_events"), out, chk)
    got = read_batches(spark, out).filter(F.col("window_start") < F.timestamp_millis(F.lit(FAR)))
    assert got.groupBy("window_start").count().filter("count > 1").count() == 0
    assert spark_rows(got.select("window_start", "pv", "uv")) == [
        ("2026-05-05T16:53:20", 5, 3), ("2026-05-05T16:53:30", 2, 2), ("2026-05-05T16:53:40", 2, 2),
        ("2026-05-05T16:53:50", 1, 1),
    ]


def test_login_failures_stream_in_event_order(spark, tmp_path):
    def lg(i, user, status, dt):
        return (i, user, "/login", status, T0 + dt)

    batches = [
        [lg(1, "ann", "fail", 0), lg(2, "ann", " FAIL ", 2_000), lg(5, "bob", "fail", 1_000)],
        # ann's third failure arrives after a later success: event order decides.
        [lg(4, "ann", "success", 9_000), lg(3, "ann", "fail", 5_000), lg(3, "ann", "fail", 5_000)],
        [lg(6, "bob", None, 2_000), lg(7, "bob", "fail", 3_000), lg(8, "bob", "fail", 4_000)],
        [(999, "~closer~", "/login", "success", FAR)],
    ]
    src, root = _stage(spark, tmp_path, "login_events", batches)
    out, chk = _dirs(tmp_path, "fails")
    jobs.login_failures(_stream(spark, src, "login_events"), out, chk)
    got = spark_rows(spark.read.parquet(out).select("user_name", "first_login_id"))
    assert got == spark_rows(patterns.consecutive_login_failures(spark, root).select("user_name", "first_login_id"))
    assert got == [("ann", 1)]


def test_a_click_counts_until_its_window_closes(spark, tmp_path):
    # After the first file the watermark is at 15 s: window 10-20 s is open, a session of 15 s too.
    late = [_clicks([(1, "ann", "/a", 25_000)]), _clicks([(2, "bob", "/b", 14_000), (3, "cy", "/c", 15_000)]), CLOSER]
    src, _ = _stage(spark, tmp_path, "click_events", late)
    source = lambda: _stream(spark, src, "click_events")
    jobs.trending_urls(source(), *_dirs(tmp_path, "open-trend"))
    first = F.timestamp_millis(F.lit(T0 + 10_000))
    urls = read_batches(spark, _dirs(tmp_path, "open-trend")[0]).filter(F.col("window_start") == first)
    assert {(r.url, r.cnt) for r in urls.collect()} == {("/b", 1), ("/c", 1)}
    jobs.window_pv_uv(source(), *_dirs(tmp_path, "open-pv"))
    pv = read_batches(spark, _dirs(tmp_path, "open-pv")[0]).filter(F.col("window_start") == first)
    assert [(r.pv, r.uv) for r in pv.collect()] == [(2, 2)]
    jobs.click_sessions(source(), *_dirs(tmp_path, "edge-sessions"))
    assert "cy" in {r.user_name for r in spark.read.parquet(_dirs(tmp_path, "edge-sessions")[0]).collect()}


def test_a_damaged_table_fails_and_a_missing_one_is_empty(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "bad" / "batch_id=0").mkdir(parents=True)
    (tmp_path / "bad" / "batch_id=0" / "part-0.parquet").write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        read_batches(spark, str(tmp_path / "bad"), "a int").count()
