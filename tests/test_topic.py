from pyspark.sql import functions as F

from eventlens.session import fresh_dir
from eventlens.sources.log import EARLIEST, LATEST
from eventlens.sources.topic import follow, publish
from eventlens.tables import LOG_RECORDS


def test_a_subscription_gets_every_later_record_once(spark):
    # Invented records: two partitions end at offsets 7 and 2, another topic is left alone.
    log, out, chk, whole = (fresh_dir(spark, name) for name in ("log", "out", "chk", "whole"))
    stored = [("a", 0, 7), ("a", 3, 2), ("b", 1, 90)]
    frame = spark.createDataFrame(stored, "topic string, partition int, offset long")
    frame.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in LOG_RECORDS[3:])).write.parquet(log)
    rows = lambda a, b: spark.range(a, b).selectExpr("concat('größe', id) as id", "id * 40000 as ms").repartition(5)
    read = lambda path: sorted((r.partition, r.offset, bytes(r.key).decode()) for r in spark.read.schema(LOG_RECORDS).parquet(path).collect())
    follow(spark, log, "a", out, chk, LATEST)
    assert read(out) == []
    for a, b in ((0, 30), (30, 31), (31, 31), (31, 60)):
        publish(rows(a, b), log, "a", "id", F.col("id"), "ms")
        follow(spark, log, "a", out, chk, LATEST)
        got = read(out)
        assert {key for _, _, key in got} == {f"größe{i}" for i in range(b)} and len(got) == b
    for partition, first in ((0, 8), (3, 3)):
        offsets = [offset for p, offset, _ in got if p == partition]
        assert offsets == list(range(first, first + len(offsets))) and offsets
    follow(spark, log, "a", whole, fresh_dir(spark, "chk"), EARLIEST)
    assert spark.read.parquet(whole).count() == 62
