import os
import random
import subprocess
import sys
from zlib import crc32

import pytest
from pyspark import cloudpickle

from eventlens.llm.quality_net import learn_quality
from eventlens.llm.toxicity import learn_toxicity, score_texts

WORDS = "river stone garden window letter morning paper quiet table summer bridge music".split()
MARKS = ["vile skunk", "rotten fool", "filthy liar"]


def invented(spark):
    """Invented texts: a third of them insults somebody, in capitals and with many marks."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(600):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(20, 80))]
        bad = i % 3 == 0
        if bad:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), f"YOU {rng.choice(MARKS)} !!!###")
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, int(bad)))
    docs += [(1000, None, 0.5), (1001, "", 0.5), (1002, "word " * 200_000, 0.5), (None, "river", 0.5), (1, docs[1][1], 0.5)]
    labels += [(1000, 0), (1001, None), (None, 1), (9999, 1)]
    return (spark.createDataFrame(docs, "doc_id long, text string, score double").repartition(3),
            spark.createDataFrame(labels, "doc_id long, label int"))


@pytest.mark.parametrize("learn", [learn_toxicity, learn_quality])
def test_held_out_texts_are_told_apart(spark, learn):
    docs, labels = invented(spark)
    model = learn(docs, labels, "label")
    rows = score_texts(docs, model, 0.5).collect()
    assert len(rows) == 605 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(held) > 100 and sum(r.predicted == (r.doc_id % 3 == 0) for r in held) >= 0.95 * len(held)
    assert score_texts(docs.limit(0), model, 0.5).count() == 0
    assert score_texts(docs.limit(5), learn(docs.limit(0), labels, "label"), 0.5).count() == 5  # nothing to learn from

    # A Python process that cannot import the package, like a worker without it.
    code = ("import sys, pyarrow as pa; from pyspark import cloudpickle; "
            "print(cloudpickle.loads(sys.stdin.buffer.read()).score(pa.array(['river', None, '']))); assert 'eventlens' not in sys.modules")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], input=cloudpickle.dumps(model), capture_output=True, cwd="/", env=env)
    assert done.returncode == 0, done.stderr.decode()[-500:]
