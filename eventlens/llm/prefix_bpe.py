"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a piece of text has one encoding, so it has one last token. That token is
a vocabulary entry that ends where the prefix ends, and it fits behind the last token of
the prefix before it. An automaton over all tokens yields the entries that end at each
byte, longest first; a test on two tokens tells whether merging would ever join them
across their border. The first entry that passes is the last token. Following these
tokens back from the end gives the exact ids in time proportional to the length of the
piece, however long it is.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.byte_pairs import PATTERN
from eventlens.llm.ragged import Numbers, gather, starts_of
from eventlens.tables import table_path

KNOWN = 500_000
"""Pieces, and token pairs, that a task remembers; beyond, it starts afresh."""
ROWS = 1000
"""Texts that are encoded together."""

Vocabulary = tuple[list[bytes], list[tuple[int, int, int]], dict[str, int]]
"""The bytes of each id; the merges by rank (left id, right id, new id); special tokens."""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a tokenizer file in JSON. Only plain byte-level BPE is read: a file
    that asks for normalization, another way of splitting or other merge rules is refused."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = spec["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
    plain = plain and not split.get("add_prefix_space") and model.get("type", "BPE") == "BPE"
    odd = [k for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges") if model.get(k)]
    odd += [k for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized") if t[k]]
    if not plain or odd:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer {odd}")
    letters, ids = byte_letters(), model["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        tokens[i] = bytes(letters[c] for c in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special


class Encoder:
    """Token ids of texts. With ``special``, the strings of special tokens become their ids."""

    def __init__(self, vocabulary: Vocabulary, special: bool = True) -> None:
        self.tokens, merges, specials = vocabulary
        self.sizes = [len(t) for t in self.tokens]
        self.joined, self.rank, self.parts = {}, [-1] * len(self.tokens), [None] * len(self.tokens)
        for rank, (a, b, new) in enumerate(merges):
            self.joined[a, b] = rank
            if self.parts[new] is None:
                self.rank[new], self.parts[new] = rank, (a, b)
                if max(self.rank[a], self.rank[b]) >= rank:
                    raise ValueError(f"merge {rank} comes before the merges of its parts")
        self.whole, self.ends = {}, ahocorasick.Automaton()
        merged = {new for _, _, new in merges}
        # A token is of use only if merging its own bytes leads to it.
        usable = {i for i, t in enumerate(self.tokens) if len(t) == 1 and i not in merged}
        for rank, (a, b, new) in enumerate(merges):
            if self.rank[new] == rank and a in usable and b in usable and self._apart(a, b, rank):
                usable.add(new)
        for i in usable:
            self.whole[self.tokens[i]] = i
            self.ends.add_word(self.tokens[i].decode("latin-1"), (i, self.sizes[i]))
        self.ends.make_automaton()
        self.split = regex.compile(PATTERN)
        self.special = specials if special else {}
        longest = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(longest)})") if longest else None
        self.familiar: set[str] = set()
        self.fit: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.known, self.flat, self.counts = Numbers(), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _apart(self, a: int, b: int, until: int | None = None) -> bool:
        """Whether merging keeps a border between these two neighbours (before the merge ``until``).

        Goes back in time: of the two tokens at the border, the one made last is undone.
        A merge across the border happens if its rank comes before those of the merges
        that take up its left and right part; of equal ranks, the leftmost comes first.
        """
        left_used = right_used = len(self.joined) if until is None else until
        while True:
            across = self.joined.get((a, b))
            if across is not None and across < left_used and across <= right_used:
                return False
            if self.rank[a] > self.rank[b]:
                left_used, a = self.rank[a], self.parts[a][1]
            elif self.rank[b] >= 0:
                right_used, b = self.rank[b], self.parts[b][0]
            else:
                return True

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece of text."""
        last, done, fit = [0] * len(piece), -1, self.fit
        for end, (token, size) in self.ends.iter(piece.decode("latin-1")):
            if end == done:
                continue
            if end >= size:
                pair = last[end - size], token
                apart = fit.get(pair)
                if apart is None:
                    apart = fit[pair] = self._apart(*pair)
                if not apart:
                    continue
            last[end], done = token, end
        ids, at = [], len(piece) - 1
        while at >= 0:
            ids.append(last[at])
            at -= self.sizes[last[at]]
        return ids[::-1]

    def pieces(self, text: str) -> list[str]:
        """Where merges cannot cross. Tables of characters differ between versions of Unicode;
        a text with characters too new for Python's own is split by the tokenizers library."""
        if not text.isascii() and (new := set(text) - self.familiar):
            unknown = {c for c in new if unicodedata.category(c) == "Cn"}
            self.familiar |= new - unknown
            if unknown:
                from tokenizers.pre_tokenizers import ByteLevel

                return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
        return self.split.findall(text)

    def _keys(self, text: str) -> list:
        if self.cut is None or not any(token in text for token in self.special):
            return self.pieces(text)
        return [key for i, part in enumerate(self.cut.split(text)) for key in ([(part,)] if i % 2 else self.pieces(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        if len(self.known) > KNOWN:
            self._forget()
        if len(self.fit) > KNOWN:
            self.fit.clear()
        number = self.known.__getitem__
        numbers = [np.fromiter(map(number, self._keys(text)), np.int64) for text in texts]
        merged = []
        for key in list(self.known)[len(self.counts) :]:
            if isinstance(key, tuple):
                merged.append([self.special[key[0]]])
            else:
                piece = key.encode()
                token = self.whole.get(piece)
                merged.append(self.merge(piece) if token is None else [token])
        if merged:
            self.flat = np.concatenate([self.flat, np.array([i for ids in merged for i in ids], np.int32)])
            self.counts = np.append(self.counts, [len(ids) for ids in merged])
        every = np.concatenate([*numbers, np.zeros(0, np.int64)])
        counts = self.counts[every]
        ids = gather(self.flat, starts_of(self.counts)[every], counts)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, numbers)])]
        return ids, np.diff(ends)


def _with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])


def encode(docs: DataFrame, tokenizer: str, column: str = "text", special: bool = True) -> DataFrame:
    """Add ``ids``: the token ids of ``column`` as unsigned 32-bit integers, lowest byte first,
    the form of token files for training.

    ``tokenizer`` is the path of a byte-level BPE tokenizer in JSON, read once. Null and
    empty texts have no ids. With ``special``, special tokens written out in a text are
    encoded as such. A column already named ``ids`` is replaced; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, special)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids, counts = encoder.encode([text or "" for text in part.column(column).to_pylist()])
                data, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum([0, *counts])
                packed = pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
                yield pa.record_batch([*part.columns, packed], [*part.schema.names, "ids"])

    return docs.mapInArrow(run, _with(docs, "ids", T.BinaryType()))


def decode(encoded: DataFrame, tokenizer: str, column: str = "ids") -> DataFrame:
    """Add ``decoded``: the text that the packed ids of ``column`` stand for, special tokens
    included. A null has the empty text; bytes that are not UTF-8, as cut ids may leave,
    become U+FFFD. An id outside the vocabulary fails."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer)[0])
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = np.frombuffer(b"".join(shared.value), np.uint8)
        sizes = np.array([len(t) for t in shared.value])
        starts = starts_of(sizes)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part, texts = batch.slice(at, ROWS), []
                for ids in part.column(column):
                    n = np.frombuffer(ids.as_py() or b"", "<u4")
                    texts.append(gather(flat, starts[n], sizes[n]).tobytes().decode(errors="replace"))
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, _with(encoded, "decoded", T.StringType()))


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their packed ids and of the decoded text."""
    docs = spark.read.parquet(table_path(root, "documents")).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    both = decode(encode(docs, tokenizer_file()).select("doc_id", "ids"), tokenizer_file())
    return both.select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
