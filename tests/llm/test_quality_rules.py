import random
import re
from collections import Counter

from eventlens.llm.quality_rules import drop_low_quality, judge, rule_accuracies


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 50 or 100 * len(covered) > 50 * len(words))


def texts():
    rnd = random.Random(4)
    words = ["the", "of", "é", "😀x", "A|b", "**", "run", "Tree,", "low.", "a"]
    out = ["".join(rnd.choice(words) + rnd.choice([" ", " ", "\n", "\t ", "\r\n", "\x0b"]) for _ in range(n)) for n in range(0, 150, 3)]
    return out + [None, "", " \n ", "x", "a b c a b c", "a a a a", "a a a", "a b  c", "w " * 30000]


def test_counts(spark):
    rows = [(i, t, 7) for i, t in enumerate(texts())] + [(None, "x y", 7), (3, "x y", 7)]
    got = judge(spark.createDataFrame(rows, "doc_id long, text string, n_words int"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    key = lambda r: (r[0] is None, r)
    assert sorted((tuple(r) for r in got.select("doc_id", *names).collect()), key=key) == sorted(((i, *counts(t)) for i, t, _ in rows), key=key)
    assert judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_faults_go_and_prose_stays(spark):
    rnd = random.Random(9)
    prose = lambda: " ".join("".join(rnd.choice("aeinorst") for _ in range(rnd.randrange(2, 9))) for _ in range(120)) + "."
    good = [prose() for _ in range(60)]
    bad = [re.sub(" ", "*** ", prose()) for _ in range(5)] + [re.sub(" ", "!! ", prose()).upper() for _ in range(5)] + [prose().replace(" ", " | ") for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    assert {r.doc_id for r in drop_low_quality(spark, docs, "").collect()} == set(range(60))


def test_a_rule_against_the_others_loses_weight():
    right = rule_accuracies({(1, 1, -1): 80, (-1, -1, 1): 15, (1, 1, 1): 5})
    assert right[0] > 0.9 and right[1] > 0.9 and right[2] == 0.55
    assert rule_accuracies({}) == []


def test_rows_without_an_id_are_judged_too(spark):
    rnd = random.Random(6)
    good = " ".join("".join(rnd.choice("aeinorst") for _ in range(rnd.randrange(2, 9))) for _ in range(120))
    rows = [(None, good, 1), (None, "too short", 2), (None, good, 3), (4, good, 4), (5, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = drop_low_quality(spark, docs, "")
    assert got.columns == docs.columns and sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [rows[0], rows[2], rows[3]]
