"""Rows are dealt over all shuffle partitions, however few bytes they have."""

import pytest
from eventlens.operators.windows import session_ids
from eventlens.plans import pages, profiles
from tests.test_streaming import _clicks, _stage
CLICKS = [(i, f"user{i % 50}", "/a", 60_000 * i) for i in range(1, 201)]  # made up for the test


@pytest.fixture(scope="module")
def clicks_root(spark, tmp_path_factory):
    return _stage(spark, tmp_path_factory.mktemp("parts"), "click_events", [_clicks(CLICKS)])[1]


def test_moving_avg_range_keeps_all_parts(spark, clicks_root):
    found = profiles.moving_avg_range(spark, clicks_root)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_page_numbers_rise_with_urls(spark, tmp_path):
    urls = ["/b", "/é", None, "/a", "/b", " /z", "/B"]  # made up for the test
    rows = spark.createDataFrame([(u,) for u in urls], "url string").repartition(3)
    found = pages.numbered_pages(rows, str(tmp_path / "pages")).orderBy("page").collect()
    assert [r.url for r in found] == [" /z", "/B", "/a", "/b", "/é"]
