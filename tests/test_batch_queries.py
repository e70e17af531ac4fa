"""Every batch job that states its result as SQL matches DuckDB running that SQL over
the same Parquet tables, on a small scale and on the odd tables (nulls, repeated
rows and repeated keys)."""

import inspect

import pytest

from eventlens.plans import  profiles, text
from tests.conftest import data_root
from tests.oracle import assert_same
# Jobs whose function name differs from the name of their SQL.
RENAMED = {"word_count": "word_count_table"}
# SQL that some odd table legitimately leaves without rows.
MAY_BE_EMPTY = {"first_n_clicks", "small_then_large_alerts", "login_sequence_match", "most_active_user",
                "consecutive_login_failures", "rule_matched_clicks", "url_rule_window_join", "sql_user_filter",
                "expand_cases", "long_url_clicks", "checkout_funnel", "bucket_by_rule", "tap_crawler_clicks", "route_clicks",
                "replay_from_offsets"}


@pytest.mark.parametrize("chunk_rows", [3, 17])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_timer_chains_across_many_chunks(spark, scale, chunk_rows):
    """Tiny chunks force every user's timer chain through the chunk links and the
    pointer-doubling rounds; the reports must not change."""
    root = data_root(scale)
    assert_same(profiles.periodic_pv_report(spark, root, chunk_rows=chunk_rows), profiles.PERIODIC_PV_REPORT_SQL, root)


@pytest.mark.parametrize("job", ["running_user_profile", "moving_avg_rows"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_row_frames_across_small_chunks(spark, scale, job):
    """Chunks of five rows make nearly every frame reach into the previous chunk's halo."""
    root = data_root(scale)
    sql = getattr(profiles, job.upper() + "_SQL")
    assert_same(getattr(profiles, job)(spark, root, chunk_rows=5), sql, root)
