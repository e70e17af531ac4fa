from pyspark.sql import functions as F

from eventlens.plans import corrections
from eventlens.tables import SCHEMAS
from tests.oracle import spark_rows

DAY = corrections.DAY_MS


def test_late_clicks_correct_an_hour_and_repeated_runs_change_nothing(spark, tmp_path):
    # Made up: the third and fourth click arrive a day late, one of them from a visitor already counted.
    rows = [(1, "ann", "/a", 10, 20), (1, "ann", "/a", 10, 20), (2, "bob", "/b", 30, 40), (3, "ann", "/a", 50, DAY),
            (4, "cy", "/a", 60, DAY + 1), (5, "cy", None, 70, DAY + 2), (6, "cy", "/c", 2 * DAY, 2 * DAY)]
    clicks, store = spark.createDataFrame(rows, SCHEMAS["click_events"]), str(tmp_path / "report")
    run = lambda day: corrections.publish_day(clicks.where(F.floor(F.col("arrival_ms") / DAY) == day), day, store)
    for day in range(3):
        run(day)
    published = spark_rows(corrections.published_changes(spark, store).select("run_date", "url", "pv", "uv", "is_correction"))
    assert [r[1:] for r in published] == [("/a", 1, 1, False), ("/b", 1, 1, False), ("/a", 3, 2, True), ("/c", 1, 1, False)]
    current = spark_rows(corrections.current_report(spark, store))
    assert [r[1:] for r in current] == [("/a", 3, 2), ("/b", 1, 1), ("/c", 1, 1)]
    run(1)
    run(2)
    assert spark_rows(corrections.current_report(spark, store)) == current
    assert spark_rows(corrections.published_changes(spark, store).select("run_date", "url", "pv", "uv", "is_correction")) == published
