import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlens.llm.prefix_bpe import Encoder, decode, encode, packed_documents, read_vocabulary, tokenizer_file

# Texts made up for the tests.
ODD = [
    "", " ", "a", "a<|endoftext|>b", "<|endoftext|><|endoftext|>", "<|endoftext", "don't  stop \n\n now\t", "\x1cb!\x1c", "\0\0 a\0",
    "\r\n x\r\n", "café naïve 中文字符 \U0001f600", "letters new to Unicode: ᲊ1 \U00010d40a ՘a", "a" * 5000, "xy" * 3000 + "!",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def _ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_ids_equal_the_library_on_odd_and_random_texts(library):
    rng = random.Random(7)
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(50)))
                   for letters in ("theinr ", "abcdefghijklmnopqrstuvwxyz '.\n", "0123456789 ,", "äöüß中文e ") for _ in range(300)]
    ids, counts = Encoder(read_vocabulary(tokenizer_file())).encode(texts)
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_special_tokens_can_be_plain_text(spark):
    df = spark.createDataFrame([("a<|endoftext|>",)], "text string")
    plain = Tokenizer.from_file(tokenizer_file())
    plain.encode_special_tokens = True
    assert _ids(encode(df, tokenizer_file(), special=False).first()["ids"]) == plain.encode("a<|endoftext|>").ids


def test_round_trip_keeps_rows_and_columns(spark):
    rows = [(i, text, "old") for i, text in enumerate(ODD)] + [(1, " ", "old"), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = decode(encode(df, tokenizer_file()), tokenizer_file())
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    found = out.collect()
    assert len(found) == len(rows) and all(row.decoded == (row.text or "") for row in found)


def test_cut_ids_and_empty_tables(spark):
    df = encode(spark.createDataFrame([("ᲊ",)], "text string"), tokenizer_file())
    cut = df.selectExpr("substring(ids, 1, 4) as ids")
    assert "�" in decode(cut, tokenizer_file()).first()["decoded"]
    assert decode(encode(df.limit(0), tokenizer_file()), tokenizer_file()).count() == 0


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        read_vocabulary(tokenizer_file(name="word_bpe_49k.json"))


def test_digests_of_all_documents(spark, root, library):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}
    found = packed_documents(spark, root).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        text = library.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
