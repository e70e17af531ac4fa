import random

from eventlens.llm.components import connected_components


def test_chains_stars_and_loops(spark):
    ids = random.Random(1).sample(range(10**6), 700)
    edges = [(ids[i], ids[i + 1]) for i in range(150)] + [(ids[200], ids[i]) for i in range(201, 500)]
    edges += [(ids[499], ids[500]), (ids[501], ids[502]), (ids[502], ids[501]), (ids[503], ids[503]), (None, ids[1])]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    parts = [ids[:151], ids[200:501], ids[501:503]]
    assert got == {i: min(part) for part in parts for i in part}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
