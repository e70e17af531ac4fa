import itertools
import random
import re

from eventlens.llm import near_dedup
from eventlens.llm.id_filter import split_by_ids
from eventlens.llm.near_dedup import drop_near_duplicates, near_duplicates


def brute_force(rows, percent=85, size=5):
    sets = {}
    for i, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_equals_all_pairs(spark):
    # Invented words: a base text, copies with ever more edits, chains, copies and odd rows.
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(3))
    texts = [None, "", " \n\t ", "One two", "one  TWO", "one two three", "É x y z w v", "é x y z w v"]
    for _ in range(3):
        base = [word() for _ in range(120)]
        for k in range(40):
            t = list(base)
            for _ in range(k % 9):
                t[rnd.randrange(len(t))] = word()
            texts.append(" ".join(t[: len(t) - k % 4 * 6]))
            base = t if k % 13 == 0 else base
    texts += texts[20:26]
    rows = list(enumerate(texts))
    rnd.shuffle(rows)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df).collect()}
    assert got == brute_force(rows)


def test_empty_and_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    long = " ".join(f"w{i}" for i in range(30000))
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (9, long), (8, long + " end"), (3, "a b c d e f")]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(None, 2, None, True), (7, 2, 3, False), (7, 2, 3, False), (9, 29996, 8, False), (8, 29997, 8, True),
                          (3, 2, 3, True)], key=str)


def test_a_corpus_loses_copies_from_a_similarity_of_four_fifths(spark):
    # Invented words. 100 shingles each: 90 shared make a similarity of 0.82, 88 of 0.79.
    rows = []
    for i, new in enumerate([10, 12] * 5):
        words = [f"t{i}w{k}" for k in range(104)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-new] + [f"t{i}n{k}" for k in range(new)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()} == set(range(20)) - {1, 5, 9, 13, 17}
    assert near_duplicates(docs).where("kept").count() == 20


def test_different_texts_of_one_id_all_stay(spark):
    # Invented words.
    long = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(1, long("a"), "x"), (1, long("b"), "x"), (1, long("b"), "x"), (2, long("c"), "x"), (2, long("c"), "x"), (3, long("c"), "x"),
            (None, long("c"), "x"), (None, None, "x"), (4, None, "x"), (5, long("d"), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    left = drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    want = [rows[i] for i in (0, 1, 3, 6, 7, 8, 9)]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(want, key=str)


def test_rows_are_told_apart_by_id(spark):
    df = spark.range(5000).selectExpr("if(id = 0, null, id) as id", "id as place")
    ids = df.where("id % 7 = 0").selectExpr("id as other")
    among, apart = split_by_ids(df, "id", ids)
    assert among.columns == df.columns
    found, left = {r.id for r in among.collect()}, {r.id for r in apart.collect()}
    assert {i for i in range(7, 5000, 7)} <= found and len(found) < 800 and None in left
    assert len(found) + len(left) == 5000


def test_edited_copies_of_one_text_do_not_all_meet(spark, monkeypatch):
    # Invented words: every copy has three words of its own, too many for any two to be alike.
    rnd = random.Random(11)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(60):
        t = list(base)
        for at in (5, 55, 105):
            t[at + rnd.randrange(40)] = f"own{i}"
        rows.append((i, " ".join(t)))
    met = []
    likely = near_dedup._likely
    monkeypatch.setattr(near_dedup, "_likely", lambda pairs, *rest: met.append(pairs.count()) or likely(pairs, *rest))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows)
    assert met[0] < len(rows)
