import random
import re

import numpy as np
import pytest

from eventlens.llm.fm_index import FmIndex
from eventlens.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, window):
    first = {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(k for k in words if k is not None):
        for j in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][j : j + window]), i)
    out = []
    for i, _ in rows:
        w = words[i]
        gone = {j + k for j in range(len(w) - window + 1) if i is not None and first[tuple(w[j : j + window])] < i for k in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


def test_index_finds_the_least_text_of_every_window():
    rnd = np.random.default_rng(1)
    texts = [rnd.integers(0, 3, rnd.integers(0, 40)).astype(np.uint32) for _ in range(60)]
    values = rnd.permutation(60)
    first = {}
    for t, v in zip(texts, values):
        for j in range(len(t) - 4):
            key = t[j : j + 5].tobytes()
            first[key] = min(v, first.get(key, v))
    for t, found in zip(texts, FmIndex(texts, 5).least(values)):
        assert found.tolist() == [first[t[j : j + 5].tobytes()] for j in range(len(t) - 4)]


@pytest.mark.parametrize("crowded", [2000, 3])
def test_equals_all_windows(spark, crowded):
    # Invented words; passages of different length inside, at the edges and cut short, and whole copies.
    rnd = random.Random(7)
    word = lambda: rnd.choice(["the", "of", "é", "x", "Tree", "run,", "low", "b"]) if rnd.random() < 0.5 else f"w{rnd.randrange(5000)}"
    prose = lambda n: [word() for _ in range(n)]
    passages = [prose(n) for n in (49, 50, 51, 60, 130, 200)]
    texts = [None, "", " \n", "a " * 300, "a\t" * 200 + "b"]
    for i in range(60):
        p = passages[i % 6][: None if i % 4 else 55]
        texts.append(" ".join(prose(rnd.randrange(40)) + p + prose(rnd.choice([0, 0, 3, 70])) + p[: rnd.randrange(200)]))
    texts += texts[5:12]
    ids = rnd.sample(range(1000), len(texts))
    rows = [*zip(ids, texts), (None, texts[6])]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    got = remove_repeated_passages(df, 50, crowded).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 50)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
