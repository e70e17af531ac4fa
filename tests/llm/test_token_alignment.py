import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventlens.llm import perfect_hash, token_alignment
from eventlens.llm.prefix_bpe import byte_letters, tokenizer_file
from eventlens.llm.token_alignment import FIELDS, align, aligned_documents

MODEL = "piece_bpe_32k.model"


def brute_force(texts):
    """Every pair of tokens of every text, compared by their bytes."""
    first = Tokenizer.from_file(tokenizer_file())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(name=MODEL))
    letters = byte_letters()

    def spans(tokens):
        end, out = 0, []
        for i, data in tokens:
            out.append((end, end + len(data), i))
            end += len(data)
        return out, b"".join(data for _, data in tokens)

    aligned, counts = [], Counter()
    for text in texts:
        a = b = []
        if text:
            encoded = first.encode(" " + text, add_special_tokens=False)
            a, bytes_a = spans([(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)])
            ids = second.encode(text)
            b, bytes_b = spans([(i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
                                 else second.id_to_piece(i).replace("▁", " ").encode()) for i in ids])
            if not bytes_a == bytes_b == (" " + text).encode():
                a = b = []
        links, start = [], 0
        for x in a:
            while start < len(b) and b[start][1] <= x[0]:
                start += 1
            j = start
            while j < len(b) and b[j][0] < x[1]:
                links.append((x[2], b[j][2]))
                j += 1
        counts.update(links)
        cuts = sorted({x[1] for x in a} & {x[1] for x in b})
        groups = [[[str(i) for s, e, i in side if low <= s and e <= high] for side in (a, b)]
                  for low, high in zip([0, *cuts], cuts)] if len(cuts) < 2000 else None
        aligned.append((len(a), len(b), len(cuts), links, groups))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             None if groups is None else ";".join("|".join(",".join(side) for side in g) for g in groups))
            for n_a, n_b, n_groups, links, groups in aligned]


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " ", "  ", "a", "<|endoftext|> x", "with ▁ inside", "a\tb \r\n c\r\r d;\r\nx", "\n\nstart", "\rstart", "\r", "end \n",
             "naïve café 中文 \U0001f600!", "\0", " private x", "</s> <unk> <0x41>", "x" * 3000, "word word　 word\x85"]
    letters = "abcdeinorst  .,;\r\n\t{}é中"
    return texts + ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(400)]


@pytest.mark.parametrize("part", [token_alignment.PART, 500])
def test_equals_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(token_alignment, "PART", part)  # few pairs at a time give the same counts
    texts = made_up_texts() + ["word for word"] * 50
    df = spark.createDataFrame(list(enumerate(texts)), "n_best long, text string").withColumnRenamed("n_best", "doc_id").repartition(3)
    found = {r.doc_id: r for r in align(df, tokenizer_file(), tokenizer_file(name=MODEL)).collect()}
    assert len(found) == len(texts)
    for i, want in enumerate(brute_force(texts)):
        assert tuple(found[i][c] for c in [*FIELDS, "groups"]) == want, repr(texts[i])


def test_clashing_columns_and_empty_tables(spark):
    df = spark.createDataFrame([("a b", "x", 1), ("a b", "x", 1)], "text string, groups string, n_a long")
    out = align(df, tokenizer_file(), tokenizer_file(name=MODEL))
    assert sorted(out.columns) == sorted(["text", *FIELDS, "groups"])
    assert [(r.n_a, r.count_sum) for r in out.collect()] == [(2, 4), (2, 4)]
    assert align(df.limit(0), tokenizer_file(), tokenizer_file(name=MODEL)).count() == 0


def test_places_are_minimal_and_checked():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**60, 50_000))
    places = perfect_hash.build(keys)
    assert sorted(perfect_hash.find(places, keys)) == list(range(len(keys)))
    assert (perfect_hash.find(places, keys + 1)[~np.isin(keys + 1, keys)] == -1).all()
    assert perfect_hash.find(perfect_hash.build(keys[:0]), keys[:3]).tolist() == [-1] * 3


def test_all_documents(spark, root):
    rows = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()
    found = {r.doc_id: r for r in aligned_documents(spark, root).collect()}
    for row, want in zip(rows, brute_force([r.text for r in rows])):
        got = found[row.doc_id]
        assert tuple(got[c] for c in FIELDS) == want[:6]
        if want[6] is not None:
            assert got.groups_sha256 == (hashlib.sha256(want[6].encode()).hexdigest() if want[0] else "")
