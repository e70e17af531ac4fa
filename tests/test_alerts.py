"""Alerts over two streams, on rows made up for the tests, with a restart after the first files."""

import pytest

from eventlens.streaming import alerts
from tests.oracle import duck_rows, spark_rows
from tests.test_streaming import FAR, T0, _dirs, _stage, _stream

DAY = 86_400_000
LOGINS = [
    [(i, "ann", "/login", s, T0 + i * 1000) for i, s in enumerate(["fail", " FAIL", "fail", "fail"], 1)],
    # Repeated, out of order, and interrupted by an attempt without a status.
    [(5, "ann", "/login", "success", T0 + 5000), (5, "ann", "/login", "success", T0 + 5000)]
    + [(i, "bob", "/login", s, T0 + i * 100) for i, s in [(14, "success"), (10, "fail"), (11, "fail"), (12, None), (13, "fail")]],
    [(20, "~closer~", "/login", "success", T0 + 3 * DAY)], [(21, "~closer~", "/login", "success", T0 + 4 * DAY)],
]
ORDERS = [
    [("early", "ann", "x", T0 + 4999), ("same", "ann", "x", T0 + 5000), ("bob", "bob", "x", T0 + 2000)],
    [("last", "ann", "x", T0 + 5000 + DAY)], [("over", "ann", "x", T0 + 5001 + DAY)], [("z", "~closer~", "x", T0 + 4 * DAY)],
]


def _run(spark, tmp_path, job, tables):
    """Run over the first two files of each table, then over all; return the rows and the tables' folder."""
    out, chk = _dirs(tmp_path, "alerts")
    for part in (slice(0, 2), slice(2, None)):
        for name, batches in tables.items():
            for i, rows in list(enumerate(batches))[part]:
                _stage_file(spark, tmp_path, name, i, rows)
        job(*(_stream(spark, str(tmp_path / f"in-{name}"), name) for name in tables), out, chk)
    roots = [_stage(spark, tmp_path / "all", name, batches)[1] for name, batches in tables.items()]
    return spark_rows(spark.read.parquet(out)), roots


def _stage_file(spark, tmp_path, name, i, rows):
    from eventlens.tables import SCHEMAS

    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(tmp_path / f"in-{name}" / f"b={i}"))


def _views(sql, roots, names):
    """The SQL over tables that lie in different folders."""
    for root, name in zip(roots, names):
        sql = sql.replace(f"FROM {name}", f"FROM read_parquet('{root}/{name}.parquet/*.parquet')")
    return duck_rows(sql, roots[0] + "/none")


def test_orders_after_a_suspect_login(spark, tmp_path):
    tables = {"login_events": LOGINS, "user_orders": ORDERS}
    got, roots = _run(spark, tmp_path, alerts.risky_orders, tables)
    assert [(r[0], r[3], r[5]) for r in got] == [("last", 5, 4), ("same", 5, 4)]
    assert got == _views(alerts.RISKY_ORDERS_SQL, roots, tables)


@pytest.mark.parametrize("clicks_first", [True, False])
def test_thresholds_whichever_stream_is_read_first(spark, tmp_path, clicks_first):
    clicks = [(i, "ann", "/a" if i % 4 else None, T0, T0 + i * 1000) for i in range(1, 30)]
    clicks += [(40 + i, "bob", "/a", T0, T0 + 9000) for i in range(3)]  # ties
    rules = [(1, "/a", 2, T0 + 1000), (2, "/a", 99, T0 + 9000), (3, "/a", 4, T0 + 9000), (4, "/b", 1, T0), (5, "/a", 0, T0 + 20_000),
             (6, "/a", 3, T0 + 21_000)]
    closing = [[(900 + i, "~", "/z", FAR, FAR + i * 3_600_000)] for i in range(2)]
    ends = [[(900 + i, "/z", -1, FAR + i * 3_600_000)] for i in range(2)]
    tables = {"click_events": [clicks[:9], clicks[9:]] + closing if clicks_first else [clicks] + closing,
              "url_rules": [rules] + ends if clicks_first else [rules[:2], rules[2:]] + ends}
    got, roots = _run(spark, tmp_path, alerts.url_threshold_alerts, tables)
    assert [r[0] for r in got] == [1, 3, 6]
    assert got == _views(alerts.URL_THRESHOLD_ALERTS_SQL, roots, tables)
