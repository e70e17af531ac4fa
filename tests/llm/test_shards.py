from collections import Counter

from pyspark.sql import functions as F

from eventlens.llm.shards import EIGHT, NINE, assign_shards, shard_of


def test_a_new_shard_only_takes(spark):
    ids = spark.range(20000).select(shard_of(F.col("id"), EIGHT).alias("old"), shard_of(F.col("id"), NINE).alias("new"))
    moves = Counter(map(tuple, ids.collect()))
    assert all(new in (old, 8) for old, new in moves)
    assert abs(sum(n for (_, new), n in moves.items() if new == 8) / 20000 - 1 / 9) < 0.01
    assert all(abs(n / 20000 - 1 / 8) < 0.012 for n in Counter(old for old, _ in moves.elements()).values())


def test_weights_decide_the_share_and_where_rows_move(spark):
    light = {"a": {"r": {0: 1.0, 1: 1.0}}, "b": {"r": {2: 1.0}, "s": {3: 1.0}}}
    heavy = light | {"b": {"r": {2: 1.0}, "s": {3: 3.0}}}
    moves = Counter(map(tuple, spark.range(20000).select(shard_of(F.col("id"), light), shard_of(F.col("id"), heavy)).collect()))
    assert all(new in (old, 3) for old, new in moves)
    assert abs(sum(n for (_, new), n in moves.items() if new == 3) / 20000 - 0.5) < 0.02


def test_slots_have_no_gaps(spark):
    rows = [(i % 900 if i % 3 else 4, "x") for i in range(45000)] + [(None, None)] * 5
    out = assign_shards(spark.createDataFrame(rows, "doc_id long, slot string").repartition(7), EIGHT)
    by = {}
    for r in out.collect():
        by.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, by.values())) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    assert assign_shards(spark.createDataFrame([], "doc_id long"), EIGHT).count() == 0
