"""Early window counts over clicks made up for the test."""

from eventlens.streaming import early
from tests.oracle import spark_rows
from tests.test_streaming import CLOSER, _clicks, _dirs, _stage, _stream


def test_a_click_of_a_window_that_closes_at_once(spark, tmp_path):
    # The first file moves the watermark past the window of the second file's click.
    batches = [_clicks([(1, "ann", "/a", 100_000)]), _clicks([(2, "bob", "/b", 5_000), (3, "cy", "/b", 6_000)]), CLOSER]
    src, _ = _stage(spark, tmp_path, "rush_clicks", batches)
    out, chk = _dirs(tmp_path, "early")
    early.early_window_counts(_stream(spark, src, "rush_clicks"), out, chk, every=2)
    counts = early.read_window_counts(spark, out)
    assert [r[2:] for r in spark_rows(counts)][:2] == [(2, True), (1, True)]
