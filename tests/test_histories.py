"""Results from each user's earlier clicks, over made-up clicks that arrive in several files."""

import pytest

from eventlens.plans import profiles, traffic
from eventlens.streaming import histories
from tests.oracle import assert_same
from tests.test_streaming import CLICK_BATCHES, CLOSER, _clicks, _dirs, _stage, _stream

# Click 11 is 9 s behind the newest click before it: late, but within the delay.
BATCHES = [*CLICK_BATCHES, _clicks([(11, "ann", None, 21_000), (12, "ann", "/c", 30_000), (12, "ann", "/c", 30_000)])]
JOBS = [
    (histories.running_user_profile, profiles.RUNNING_USER_PROFILE_SQL),
    (histories.click_features, histories.CLICK_FEATURES_SQL),
    (histories.cumulative_user_counts, traffic.CUMULATIVE_USER_COUNTS_SQL),
    (histories.trimmed_window_counts, traffic.TRIMMED_WINDOW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_restarted_stream_equals_batch(spark, tmp_path, job, sql):
    src, _ = _stage(spark, tmp_path, "click_events", BATCHES[:2])
    out, chk = _dirs(tmp_path, "history")
    job(_stream(spark, src, "click_events"), out, chk)
    _, root = _stage(spark, tmp_path / "all", "click_events", BATCHES)
    for i, rows in enumerate([*BATCHES[2:], CLOSER, [(1000, "~closer~", "/z", CLOSER[0][3] + 86_400_000, 0)]], start=2):
        spark.createDataFrame(rows, _stream(spark, src, "click_events").schema).coalesce(1).write.parquet(f"{src}/b={i:03d}")
    job(_stream(spark, src, "click_events"), out, chk)
    columns = {
        histories.running_user_profile: ["click_id", "user_name", "ts", "n_so_far", "prev_ts", "recent_urls"],
        histories.click_features: ["click_id", "user_name", "ts", "event_no", "avg_rows_ms", "avg_range_ms", "mean_gap_ms", "last_url"],
    }.get(job, ["*"])
    assert_same(spark.read.parquet(out).filter("user_name <> '~closer~'").select(*columns), sql, root)
