"""Alignment of two tokenizers over the same texts, with corpus-wide counts of linked tokens.

Both tokenizers cut a text at the same places before its blanks, so a text is a row of
short sections, each of which is encoded and aligned once per task. Two tokens are linked
where their bytes overlap. A first pass over all texts counts the links of every pair of
ids. The distinct pairs get places in a vector by minimal perfect hashing; counts are
added up in dense vectors, first in each task, then block by block. A second pass aligns
the texts again and looks the counts up, checking each pair's key.

Pairs are handled in parts that hold all pairs of their second ids, with a bounded number
of pairs each, so memory does not depend on the corpus. Common vocabularies need one part.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm import perfect_hash
from eventlens.llm.prefix_bpe import Encoder, Vocabulary, read_vocabulary, tokenizer_file
from eventlens.llm.ragged import Numbers, gather, starts_of, sums
from eventlens.llm.staging import stage
from eventlens.tables import table_path

PART = 1 << 22
"""Pairs whose counts a task holds at a time, on average over the parts."""
BLOCK = 1 << 14
"""Places of a count vector that are added up together."""
KNOWN = 800_000
"""Sections a task remembers; beyond, it starts afresh."""
ROWS = 1000
JOINED = 20_000
GUARD = "\ue000"
"""A character for private use, which no vocabulary merges with its neighbours."""
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
"""White space as Unicode has it; Python's own class holds four control characters more."""
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
"""How byte-level tokenizers split texts, without steps back inside a word."""


def ids_by_rank(vocabulary: Vocabulary) -> dict[bytes, int] | None:
    """The id of each token's bytes, if the merge list can be left out: joining the neighbours
    that make the token of the lowest id gives the same ids. That holds if ids rise with the
    merges, each makes another token, and merging any token's own bytes leads to it."""
    tokens, merges, special = vocabulary
    ids = {token: i for i, token in enumerate(tokens) if token and i not in special.values()}
    made = [new for _, _, new in merges]
    reached = Encoder(vocabulary, special=False).whole
    return ids if made == sorted(set(made)) and reached == ids and all(bytes([b]) in ids for b in range(256)) else None


class Pieces:
    """A sentencepiece model that adds one blank before a text and changes nothing else."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        names = self.model.id_to_piece(list(ids))
        self.bytes = [bytes([int(n[3:-1], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode()
                      for i, n in zip(ids, names)]
        shown = [n.replace("▁", " ") for i, n in zip(ids, names) if not self.model.is_byte(i)]
        # White space that some piece joins to the word before it.
        self.joins = sorted({c for n in shown for c in re.findall(f"(?<=[^{BLANK}])[{BLANK}]", n)})
        if " " in self.joins or any(GUARD in n for n in shown):
            raise ValueError("the model has pieces across words")
        self.guard = len(self.model.encode(GUARD))

    def encode(self, sections: list[str]) -> list[list[int]]:
        """Ids of sections as they stand in a text, without an added blank."""
        guarded = [s[0] != " " or len(s) == 1 for s in sections]
        found = self.model.encode([GUARD + s if g else s[1:] for s, g in zip(sections, guarded)], num_threads=1)
        return [ids[self.guard :] if g else ids for ids, g in zip(found, guarded)]


class Aligner:
    """Sections of texts with their ids and links; ``first`` and ``second`` are the two tokenizers."""

    def __init__(self, tokenizer: str, tokens: list[bytes], ranks: dict[bytes, int] | None, model: bytes, write: bool = True) -> None:
        self.first, self.second, self.write = tokenizers.Tokenizer.from_str(tokenizer), Pieces(model), write
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.ranked = ranks and tiktoken.Encoding("first", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.familiar: set[str] = set()
        self.flat = [np.frombuffer(b"".join(known), np.uint8) for known in (tokens, self.second.bytes)]
        self.sizes = [np.array([len(t) for t in known]) for known in (tokens, self.second.bytes)]
        joins = "".join(map(re.escape, self.second.joins))
        more = f"(?:[{joins}][{BLANK}]*[^{BLANK}]*)*" if joins else ""
        self.cut = re.compile(f"[{BLANK}]*[^{BLANK}]+{more}|[{BLANK}]+")
        self.forget()

    def forget(self) -> None:
        self.known, self.groups, self.exact = Numbers(), [], np.zeros(0, bool)
        self.counts = np.zeros((0, 4), np.int64)  # tokens of either kind, groups and links of each section
        self.pairs = np.zeros(0, np.int64)

    def sections(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' sections, one after the other, and how many each text has.
        A text that a tokenizer does not give back byte for byte has none."""
        if len(self.known) > KNOWN:
            self.forget()
        number = self.known.__getitem__
        found = [np.fromiter(map(number, self.cut.findall(" " + text)), np.int64) if text else np.zeros(0, np.int64) for text in texts]
        self._align(list(self.known)[len(self.exact) :])
        sizes = np.array([len(f) for f in found], np.int64)
        every = np.concatenate([*found, np.zeros(0, np.int64)])
        whole = sums((~self.exact[every]).astype(np.int64), sizes) == 0
        return every[np.repeat(whole, sizes)], np.where(whole, sizes, 0)

    def _align(self, sections: list[str]) -> None:
        if not sections:
            return
        a, n_a = self._first(sections)
        b_lists = self.second.encode(sections)
        n_b = np.array([len(ids) for ids in b_lists])
        b = np.array([i for ids in b_lists for i in ids], np.int64)
        length = np.array([len(s.encode()) for s in sections])
        text, starts = np.frombuffer("".join(sections).encode(), np.uint8), starts_of(length)
        exact = np.ones(len(sections), bool)
        for k, (ids, counts) in enumerate(((a, n_a), (b, n_b))):
            sizes = self.sizes[k][ids]
            exact &= sums(sizes, counts) == length
            same = np.repeat(exact, counts)
            data = gather(self.flat[k], starts_of(self.sizes[k])[ids[same]], sizes[same])
            wrong = data != gather(text, starts[exact], length[exact])
            exact[np.repeat(np.flatnonzero(exact), length[exact])[wrong]] = False
        keep_a, keep_b = np.repeat(exact, n_a), np.repeat(exact, n_b)
        a, b, n_a, n_b = a[keep_a].astype(np.int64), b[keep_b], n_a * exact, n_b * exact
        # Ends of tokens in the bytes of all sections: a link for each stretch between two ends, a group for each common one.
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        bytes_ = np.cumsum(length * exact)
        has = np.zeros((2, bytes_[-1] + 1), bool)
        has[0, end_a] = has[1, end_b] = True
        ends, common = np.flatnonzero(has[0] | has[1]), np.flatnonzero(has[0] & has[1])
        links = np.diff(np.searchsorted(ends, bytes_, "right"), prepend=0)
        groups = np.diff(np.searchsorted(common, bytes_, "right"), prepend=0)
        pairs = a[np.searchsorted(end_a, ends)] << 32 | b[np.searchsorted(end_b, ends)]
        self.pairs = np.concatenate([self.pairs, pairs])
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, groups, links], axis=1)])
        self.exact = np.concatenate([self.exact, exact])
        if self.write:
            self.groups += self._written(a, b, end_a, end_b, common, n_a + n_b)

    def _first(self, sections: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The first tokenizer's ids of all sections, and how many each has. It cuts a text before
        each section, so sections that end in a word are encoded many at a time, as one text."""
        apart = np.array([s[-1].isspace() for s in sections])
        words = [s for s, own in zip(sections, apart) if not own]
        joined = np.array([i for at in range(0, len(words), JOINED) for i in self._ids("".join(words[at : at + JOINED]))], np.int64)
        single = [self._ids(s) for s, own in zip(sections, apart) if own]
        ends = np.cumsum([len(s.encode()) for s in words])
        counts = np.zeros(len(sections), np.int64)
        counts[~apart] = np.diff(np.searchsorted(np.cumsum(self.sizes[0][joined]), ends, "right"), prepend=0)
        counts[apart] = [len(ids) for ids in single]
        out, own = np.empty(int(counts.sum()), np.int64), np.repeat(apart, counts)
        out[~own], out[own] = joined, [i for ids in single for i in ids]
        return out, counts

    def _ids(self, text: str) -> list[int]:
        """The first tokenizer's ids. Libraries differ in the characters that they know as letters;
        texts with any too new for Python's tables go to the tokenizer itself."""
        if self.ranked:
            new = set() if text.isascii() else set(text) - self.familiar
            unknown = {c for c in new if unicodedata.category(c) == "Cn"}
            self.familiar |= new - unknown
            if not unknown:
                return self.ranked.encode_ordinary(text)
        return self.first.encode(text, add_special_tokens=False).ids

    def _written(self, a, b, end_a, end_b, common, sizes) -> list[str]:
        """Each section's groups as ``a1,a2|b1;a3|b2``."""
        ids = np.concatenate([a, b])
        side = np.repeat([0, 1], [len(a), len(b)])
        group = np.concatenate([np.searchsorted(common, end_a), np.searchsorted(common, end_b)])
        order = np.lexsort((side, group))  # stable: tokens keep their order
        place = 2 * group[order] + side[order]
        last = np.append(place[1:] != place[:-1], True)[: len(place)]
        mark = np.where(last, 1 + side[order], 0)
        parts = [f"{i}{',|;'[m]}" for i, m in zip(ids[order].tolist(), mark.tolist())]
        ends = np.cumsum(sizes).tolist()
        return ["".join(parts[end - n : end])[:-1] for n, end in zip(sizes.tolist(), ends)]

    def links(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs among the links of these sections, and how often each is linked."""
        used, times = np.unique(numbers, return_counts=True)
        sizes = self.counts[used, 3]
        pairs, where = np.unique(gather(self.pairs, starts_of(self.counts[:, 3])[used], sizes), return_inverse=True)
        return pairs, np.bincount(where, np.repeat(times, sizes), len(pairs)).astype(np.int64)


def _count_links(docs: DataFrame, shared, column: str) -> DataFrame:
    """``pair`` and ``links`` of each task: how often its texts link the two ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value, write=False)
        pairs, links = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                numbers, _ = aligner.sections(batch.column(0).slice(at, ROWS).to_pylist())
                new, times = aligner.links(numbers)
                pairs, where = np.unique(np.concatenate([pairs, new]), return_inverse=True)
                links = np.bincount(where, np.concatenate([links, times]), len(pairs)).astype(np.int64)
                if len(pairs) > PART:
                    yield pa.record_batch([pa.array(pairs), pa.array(links)], ["pair", "links"])
                    pairs, links = pairs[:0], links[:0]
        yield pa.record_batch([pa.array(pairs), pa.array(links)], ["pair", "links"])

    return docs.select(F.col(column).cast("string")).mapInArrow(run, "pair long, links long")


def _total(counted: DataFrame, places: perfect_hash.Places) -> np.ndarray:
    """All links of each place. Tasks fill dense vectors, whose blocks are then added up apart from each other."""
    shared, n = counted.sparkSession.sparkContext.broadcast(places), len(places[3])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(n, np.int64)
        for batch in batches:
            np.add.at(vector, perfect_hash.find(shared.value, batch.column(0).to_numpy()), batch.column(1).to_numpy())
        blocks = [i for i in range(0, n, BLOCK) if vector[i : i + BLOCK].any()]
        yield pa.record_batch([pa.array(blocks, pa.int64()), pa.array([vector[i : i + BLOCK].tobytes() for i in blocks], pa.binary())],
                              ["first", "block"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, block in zip(batch.column(0).to_pylist(), batch.column(1)):
                blocks[first] = blocks.get(first, 0) + np.frombuffer(block.as_buffer(), np.int64)
        yield pa.record_batch([pa.array(blocks, pa.int64()), pa.array([b.tobytes() for b in blocks.values()], pa.binary())],
                              ["first", "block"])

    kind = "first long, block binary"
    out = np.zeros(n, np.int64)
    for first, block in counted.mapInArrow(fill, kind).repartition("first").mapInArrow(add, kind).collect():
        out[first : first + BLOCK] = np.frombuffer(block, np.int64)
    return out


FIELDS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _look_up(docs: DataFrame, shared, column: str, places: perfect_hash.Places, totals: np.ndarray) -> DataFrame:
    """Add what the pairs of one part contribute to ``n_best`` and ``count_sum``."""
    second = places[3] & 0xFFFFFFFF
    highest = np.zeros(int(second.max(initial=-1)) + 1, np.int64)
    np.maximum.at(highest, second, totals)
    part = docs.sparkSession.sparkContext.broadcast((places, totals, totals == highest[second]))
    rest = [c for c in docs.columns if c not in (*FIELDS, "groups")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (places, totals, best) = Aligner(*shared.value), part.value
        known, values = None, np.zeros((0, 2), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                numbers, sizes = aligner.sections(rows.column(column).to_pylist())
                if known is not aligner.known:
                    known, values = aligner.known, values[:0]
                links = aligner.counts[:, 3]
                new = perfect_hash.find(places, aligner.pairs[int(links[: len(values)].sum()) :])
                found = np.where(new >= 0, [best[new], totals[new]], 0) if len(totals) else np.zeros((2, len(new)), np.int64)
                values = np.concatenate([values, np.stack([sums(f, links[len(values) :]) for f in found], axis=1)])
                per_text = [sums(column_, sizes) for column_ in (*aligner.counts[numbers].T, *values[numbers].T)]
                for i, name in enumerate(FIELDS[4:], 4):
                    per_text[i] = per_text[i] + rows.column(name).to_numpy()
                written, ends = [aligner.groups[i] for i in numbers.tolist()], np.cumsum(sizes).tolist()
                groups = [";".join(written[end - size : end]) for size, end in zip(sizes.tolist(), ends)]
                yield pa.record_batch([*(rows.column(c) for c in rest), *map(pa.array, per_text), pa.array(groups, pa.string())],
                                      [*rest, *FIELDS, "groups"])

    kinds = [T.StructField(name, T.LongType()) for name in FIELDS] + [T.StructField("groups", T.StringType())]
    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in rest), *kinds]))


def align(docs: DataFrame, first: str, second: str, column: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers over every text.

    ``first`` is a byte-level BPE tokenizer in JSON, which reads a blank and the text;
    ``second`` is a sentencepiece BPE model, which adds that blank itself. Adds to each row:
    ``n_a``, ``n_b`` (tokens), ``n_groups`` (shortest stretches at whose ends both have a
    token's end), ``n_links`` (pairs of tokens that share bytes), ``n_best`` (links whose
    pair of ids is linked most often in the corpus among those with its second id, ties
    included), ``count_sum`` (corpus-wide links of each link's pair, summed) and ``groups``,
    written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer changes, have no tokens: zeros and an
    empty string. Special tokens written in a text are plain text. Repeated rows each
    count. Columns with the added names are replaced; an empty table stays empty.
    """
    with open(first, encoding="utf-8") as tokenizer, open(second, "rb") as model:
        vocabulary = read_vocabulary(first)
        shared = docs.sparkSession.sparkContext.broadcast((tokenizer.read(), vocabulary[0], ids_by_rank(vocabulary), model.read()))
    counted = stage(_count_links(docs, shared, column), "links")
    pairs = stage(counted.select("pair").distinct(), "pairs")
    parts = -(-pairs.count() // PART) or 1
    of_part = lambda df, k: df.where(F.pmod(F.xxhash64(F.col("pair").bitwiseAND(0xFFFFFFFF)), F.lit(parts)) == k)
    out = docs.drop(*FIELDS, "groups").select("*", *(F.lit(0).cast("long").alias(name) for name in FIELDS[4:]))
    for k in range(parts):
        keys = of_part(pairs, k).toArrow().column(0).to_numpy()
        places = perfect_hash.build(keys)
        out = _look_up(stage(out, "looked-up") if k else out, shared, column, places, _total(of_part(counted, k), places))
    return out


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts, links and a digest of the groups of all documents, for a byte-level and a sentencepiece vocabulary."""
    docs = spark.read.parquet(table_path(root, "documents")).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    out = align(docs, tokenizer_file(), tokenizer_file(name="piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return out.select("doc_id", *FIELDS, digest.alias("groups_sha256"))
