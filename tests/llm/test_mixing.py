import random

import pytest
from pyspark.sql import functions as F

from eventlens.llm.mixing import learn_domains, mix, repeat_to_targets


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(2)
    words = {"en": ["the", "of", "and", "tree"], "de": ["der", "und", "Baum", "ist"], "fr": ["le", "et", "arbre"], "es": ["el", "y", "que"]}
    rows = [(i, " ".join(rnd.choice(words[lang]) for _ in range(rnd.randrange(30, 90))), lang)
            for i in range(600) for lang in [rnd.choices(list(words), [70, 15, 10, 5])[0]]]
    return spark.createDataFrame(rows + [(900, None, "en"), (901, "", None), (None, "the of", None)], "doc_id long, text string, lang string")


@pytest.mark.parametrize("total", [None, 10000.0])
def test_expected_words_meet_the_targets(docs, total):
    targets = {"en": 0.25, "de": 0.25, "fr": 0.4, "es": 0.1}
    out = mix(docs, docs.withColumn("domain", F.col("lang")), targets, total=total)
    sums = out.agg(*(F.sum(F.expr(f"rate * n_words * p_{d}")) for d in targets), F.min("rate"), F.count("*")).first()
    assert sums[-1] == 603 and sums[-2] >= 0
    whole = sum(sums[:4])
    assert total is None or abs(whole - total) < 0.01 * total
    assert all(abs(s / whole - t) < 0.01 for s, t in zip(sums, targets.values()))


def test_repeats_keep_every_document(spark, docs):
    out = repeat_to_targets(spark, docs, "")
    assert out.columns == docs.columns
    assert docs.exceptAll(out).count() == 0 and out.count() > docs.count()
    assert repeat_to_targets(spark, docs.limit(0), "").count() == 0


def test_copies_take_one_place_in_the_sample(docs):
    texts = docs.where("lang = 'en' and text is not null").select("text", F.col("lang").alias("domain"))
    first = texts.orderBy(F.xxhash64("text")).limit(1).withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(30)))).drop("_n")
    assert (learn_domains(texts.union(first), ["en", "de"], 20) == learn_domains(texts, ["en", "de"], 20)).all()
