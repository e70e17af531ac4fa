import random

import pytest
import tiktoken

from eventlens.llm.byte_pairs import PATTERN, Encoder, PairTable, decode, encode, merge_long, rank_file, read_ranks

PIECES = ["the ", " of", "  ", "\n\n ", "\t", "'s", "'ll", "é", "ß", "日本語", "😀", "123", "!!", " ", " ", "\x1c", "\x85",
          "á", "<|endoftext|>", "Überraschung", "x" * 40, "½", "_", "\r\n", "thing"]


def texts():
    rnd = random.Random(1)
    out = ["".join(rnd.choice(PIECES) for _ in range(rnd.randrange(60))) for _ in range(400)]
    out += ["".join(chr(rnd.choice((rnd.randrange(32, 0x250), rnd.randrange(0x250, 0x3000)))) for _ in range(80)) for _ in range(200)]
    return out + ["", None, "ab" * 3000, "".join(rnd.choice("etaoins") for _ in range(5000)), "word " * 20000]


@pytest.fixture(scope="module")
def own():
    ranks = {t: i for i, t in enumerate(read_ranks(rank_file()))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library_and_comes_back(spark, own):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = {r.doc_id: r for r in decode(encode(df, rank_file()), rank_file()).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        assert got[i].ids == own.encode_ordinary(text or ""), repr(text)[:200]
        assert bytes(got[i].decoded) == (text or "").encode()


def test_empty_table(spark):
    assert encode(spark.createDataFrame([], "text string"), rank_file()).count() == 0


def test_heap_and_matrix_merge_alike():
    tokens = read_ranks(rank_file())
    encoder = Encoder(tokens, PairTable.of(tokens))
    used = encoder.pairs.keys >= 0
    pairs = dict(zip(encoder.pairs.keys[used].tolist(), encoder.pairs.ids[used].tolist()))
    rnd = random.Random(2)
    pieces = [bytes(rnd.choice(b"etaoinshrdlu \xc3\xa9") for _ in range(rnd.randrange(2, 200))) for _ in range(300)]
    for piece, ids in zip(pieces, encoder.merge(pieces)):
        if piece not in encoder.whole:
            assert merge_long([int(encoder.bytes[b]) for b in piece], pairs).tolist() == ids.tolist()
