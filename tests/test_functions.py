from eventlens.functions.text import string_hash
from eventlens.sources.log import parse_delimited


def _java_hash(s):
    h, data = 0, s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + data[i] * 256 + data[i + 1]) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_string_hash(spark):
    texts = ["", "a", "/home", "a😀中", "/item?id=7&" * 2000, "\n", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", string_hash("t").alias("h")).collect()
    assert [r.h for r in got] == [None if t is None else _java_hash(t) for t in texts]
    assert _java_hash("a😀中") == 57869609


def test_only_whole_numbers_end_a_click_line(spark):
    values = [b"u,/a,12", b"u,/a,12\n", b"u,/a,-3", b"u,/a,9223372036854775808", b"u,1", None, b"\xff,/a,1"]
    log = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], "topic string, partition int, offset long, value binary")
    parsed, bad = parse_delimited(log)
    assert {(r.offset, r.ts_ms) for r in parsed.collect()} == {(0, 12), (2, -3)}
    assert {r.offset for r in bad.collect()} == {1, 3, 4, 5, 6}
