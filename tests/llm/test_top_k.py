import random

from eventlens.llm.top_k import top_k, whole_steps


def brute_force(vectors, queries, k):
    out = []
    for i, v in {i: v for i, v in queries if i is not None and v is not None}.items():
        scores = [(-sum(a * b for a, b in zip(v, w)), j) for j, w in vectors if j is not None and w is not None and j != i]
        out += [(i, r, j, -s) for r, (s, j) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_equals_all_scores(spark):
    rnd = random.Random(3)
    rows = [(i, [rnd.randint(-300, 300) // (1 + i % 7) for _ in range(9)]) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(300)] + [(None, [1]), (5000, None), (5001, []), (5002, [7]), (1000, rows[3][1])]
    df = spark.createDataFrame(rows, "id long, v array<long>").repartition(4)
    asked = [r for r in rows if r[0] is not None and r[0] % 50 == 0 or r[0] in (5001, None)]
    got = top_k(df, spark.createDataFrame(asked + asked[:1], df.schema), 5)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, asked, 5)


def test_few_and_large_values(spark):
    rows = [(0, [1 << 30, 3]), (1, [1 << 30, -1]), (2, [-(1 << 29), 5])]
    df = spark.createDataFrame(rows, "id long, v array<long>")
    assert sorted(map(tuple, top_k(df, df, 5).collect())) == brute_force(rows, rows, 5)
    assert top_k(df.limit(0), df.limit(0)).count() == 0


def test_whole_steps(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), (None,), ([float("nan")],), ([float("inf")],), ([],)]
    got = spark.createDataFrame(rows, "e array<float>").select(whole_steps("e").alias("v")).collect()
    assert [r.v for r in got] == [[128, -1], None, None, None, None, []]
