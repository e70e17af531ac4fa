"""Quality filtering by weak supervision.

Simple rules over counts of each text vote for good or bad, or abstain. Expectation
maximisation over all documents estimates how often each rule is right, and a text is kept
by the probability that its votes give it together, not by passing every single rule.
Counting, voting and scoring are column expressions; only the number of documents for
each pattern of votes reaches the driver, whose size the number of rules bounds.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.staging import stage
from eventlens.tables import table_path

WORD, SYMBOL = r"[^\x20\x09-\x0D]+", r"[#*$%&|<>]"

RULES: dict[str, str] = {
    "symbols": "case when n_symbols > 0.3 * n_words then -1 end",
    "capitals": "case when n_capitals > 0.5 * word_chars then -1 end",
    "repeats": "case when n_repeat_words > 0.4 * n_words and n_distinct_words < 0.3 * n_words then -1 end",
    "lines": "case when 2 * n_dup_lines > n_lines and n_lines > 3 then -1 end",
    "marks": "case when n_calls > 0.3 * n_words then -1 end",
    "word_length": "case when word_chars < 2 * n_words or word_chars > 15 * n_words then -1 end",
    "prose": "case when 20 * (n_symbols + n_calls) < n_words and 4 * n_capitals < word_chars then 1 end",
    "variety": "case when 4 * n_repeat_words < n_words and 20 * n_symbols < n_words and 4 * n_capitals < word_chars then 1 end",
}
"""Each rule's vote: 1 for good, -1 for bad, null to abstain."""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body's functions read it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a run of three that occurs more than once, from the words' hashes."""

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            same = lambda j, x: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            again = F.filter(s, lambda x, j: F.when(j > 0, same(j - 1, x)).otherwise(False) | same(j + 1, x))
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        new = lambda p: F.transform(p, lambda at, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - at, F.lit(3))))
        return F.aggregate(let(let(placed, places), new), F.lit(0), lambda total, n: total + n)

    runs = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                       lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))


def text_counts(docs: DataFrame, *carried: Column) -> DataFrame:
    """Counts of every whole text, and the ``carried`` columns; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = lambda h: F.struct(
        F.size(h).alias("n_words"), F.size(F.array_distinct(h)).alias("n_distinct_words"), repeated_words(h).alias("n_repeat_words"))
    words = lambda w: F.struct(
        let(F.transform(w, lambda x: F.xxhash64(x)), hashed).alias("h"), F.length(F.array_join(w, "")).alias("word_chars"))
    lines = lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    counts = docs.select(
        F.col("doc_id").cast("long"),
        let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), words).alias("w"),
        let(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lines).alias("l"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
        F.regexp_count(text, F.lit("[!?]")).alias("n_calls"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        *carried,
    )
    return counts.select("doc_id", *counts.columns[6:], *(F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
        "w.h.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.h.n_repeat_words", "w.h.n_distinct_words", "l.n_lines",
        "n_calls", "n_capitals")))


def rule_accuracies(patterns: dict[tuple[int | None, ...], int], passes: int = 50) -> list[float]:
    """Each rule's accuracy, by expectation maximisation.

    ``patterns`` counts the texts for each combination of votes. Rules start as right in
    eight of ten votes, and ten such votes are added to what each rule casts, so that one
    that hardly votes stays near its start. A rule counts as better than chance. Before
    any vote, good and bad are equally likely: most texts are good, and a prior learned
    from them would outweigh the one rule that finds a rare fault.
    """
    width = len(next(iter(patterns), ()))
    right = [0.8] * width
    for _ in range(passes):
        hits, votes = [8.0] * width, [10.0] * width
        for pattern, n in patterns.items():
            p = 1 / (1 + math.exp(-sum((v or 0) * math.log(a / (1 - a)) for v, a in zip(pattern, right))))
            for j, vote in enumerate(pattern):
                if vote is not None:
                    hits[j] += n * (p if vote > 0 else 1 - p)
                    votes[j] += n
        right = [min(0.99, max(0.55, h / v)) for h, v in zip(hits, votes)]
    return right


def judge(docs: DataFrame, rules: dict[str, str] = RULES, *carried: Column) -> DataFrame:
    """Counts, ``base_failed``, ``kept`` and ``good`` (the probability of good quality) of every document,
    and the ``carried`` columns.

    Texts of fewer than 50 words, or with more than half of their words in repeated runs
    of three, fail whatever the votes; null and empty texts are among them. Rows are
    judged one by one: repeated rows and null ids get their own result.
    """
    counts = stage(text_counts(docs, *carried), "counts")
    votes = counts.select("*", *(F.expr(rule).alias(f"vote_{name}") for name, rule in rules.items()))
    names = [f"vote_{name}" for name in rules]
    patterns = {tuple(row[:-1]): row[-1] for row in votes.where("n_words > 0").groupBy(*names).count().collect()}
    odds = F.lit(0.0)
    for name, accuracy in zip(names, rule_accuracies(patterns)):
        odds += F.coalesce(F.col(name), F.lit(0)) * math.log(accuracy / (1 - accuracy))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    out = votes.withColumn("base_failed", failed).withColumn("good", 1 / (1 + F.exp(-odds)))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document, with the counts behind it."""
    return judge(spark.read.parquet(table_path(root, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the rules keep, with all their columns. Rows without a ``doc_id``
    cannot be found again by it, so they travel with their counts."""
    whole = F.when(F.col("doc_id").isNull(), F.struct(*(F.col(f"`{c}`") for c in docs.columns))).alias("_row")
    kept = judge(docs, RULES, whole).where("kept")
    named = docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)
    return named.union(kept.where("doc_id is null").select("_row.*"))
