"""Quality rules as a short-circuit cascade of native expressions.

Each rule rejects a document on one measure of its text. On a sample, every rule is timed and its
rejections counted; the cascade then asks the rules in order of rejections per second, and leaves
the rest out once one has rejected. The order changes the time taken, never the verdict.

Words are runs of characters other than the six ASCII white-space characters. A null text is empty.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.tables import read_table, store

#: Rows on which the rules are timed. Only their order depends on the sample.
SAMPLE_ROWS = 500
REPEATS = 2
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.array_remove(F.split(spaced, " "), "")


def _covered(windows: Column) -> Column:
    """Words in the windows that occur at least twice; ``windows`` holds one hash per start."""

    def count(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, k:
                        x["hash"].eqNullSafe(F.get(ordered, k - 1)["hash"])
                        | x["hash"].eqNullSafe(F.get(ordered, k + 1)["hash"]))
        starts = F.array_sort(F.transform(same, lambda x: x["start"]))
        return _let(starts, lambda at: F.aggregate(
            F.transform(at, lambda start, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - start, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"),
                                                                      i.alias("start"))))
    return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0)
            .otherwise(_let(ordered, count)))


def repeated_words(words_: Column) -> Column:
    """Words that lie in an eight-word window found twice or more in the text."""

    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1)
        return _let(F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))), _covered)

    return (F.when(F.size(words_) <= WINDOW, 0)
            .otherwise(_let(F.transform(words_, lambda w: F.xxhash64(w)), of_hashes)))


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                    lambda line: line.rlike("[^ \\t\\x0B\\f\\r]"))


def measures(text: Column, words_: Column) -> dict[str, Column]:
    """The measures that rules use, as expressions of a text and its words."""
    symbols = F.regexp_replace(F.coalesce(text, F.lit("")), "[^#*$%&|<>]+", "")
    return {
        "n_words": F.size(words_).cast("long"),
        "word_chars": F.length(F.array_join(words_, "")).cast("long"),
        "n_symbols": F.length(symbols).cast("long"),
        "n_lines": F.size(_lines(text)).cast("long"),
        "n_dup_lines": _let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
        .cast("long"),
        "n_repeat_words": repeated_words(words_).cast("long"),
    }


@dataclass(frozen=True)
class Rule:
    """Rejects a document where ``fails`` of its measures is true."""

    name: str
    fails: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    # One line said twice is no fault in a short text.
    Rule("repeated_lines", lambda m: (m["n_dup_lines"] > 2)
         & (100 * m["n_dup_lines"] > 30 * m["n_lines"])),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"])
         | (m["word_chars"] > 20 * m["n_words"])),
)


def ordered_rules(docs: DataFrame, rules: Sequence[Rule] = RULES,
                  text_col: str = "text") -> list[Rule]:
    """The rules by rejections per second on about ``SAMPLE_ROWS`` documents, best first.

    The sample comes from all parts of the table. Every rule runs ``REPEATS`` times, the first of which
    also compiles it; its cost is the shortest time, less that of reading the words alone.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    text = F.col(text_col).cast("string")
    sample = store(docs.select(text.alias("text"), words(text).alias("words"))
                   .sample(share, seed=5).coalesce(1), "quality-sample")

    def run(value: Column) -> tuple[float, float]:
        times = []
        for _ in range(REPEATS):
            began = time.perf_counter()
            share = sample.agg(F.avg(value.cast("int")), F.sum(F.size("words"))).first()[0] or 0.0
            times.append(time.perf_counter() - began)
        return share, min(times)

    own = measures(F.col("text"), F.col("words"))
    _, reading = run(F.length("text") < 0)
    rate = {}
    for rule in rules:
        share, seconds = run(rule.fails(own))
        rate[rule] = share / max(1e-3, seconds - reading)
    return sorted(rules, key=lambda r: -rate[r])


def rejected_by(rules: Sequence[Rule], own: Mapping[str, Column]) -> Column:
    """Name of the first rule that rejects; null for a document that passes all of them."""
    first, *rest = rules
    verdict = F.when(first.fails(own), first.name)
    for rule in rest:
        verdict = verdict.when(rule.fails(own), rule.name)
    return verdict


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns; repeated rows stay."""
    ordered = ordered_rules(docs, rules)
    return docs.where(_let(words(F.col("text")), lambda own: rejected_by(
        ordered, measures(F.col("text"), own))).isNull())


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measures, the base verdict and the verdict of all rules."""
    docs = read_table(spark, folder, "documents")
    rules = ordered_rules(docs)
    split = docs.select("doc_id", "text", words(F.col("text")).alias("words"))
    measured = split.select("doc_id", *[c.alias(n) for n, c in
                                        measures(F.col("text"), F.col("words")).items()])
    own = {n: F.col(n) for n in measured.columns}
    base_failed = F.lit(False)
    for rule in BASE_RULES:
        base_failed = base_failed | rule.fails(own)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                           "n_repeat_words", base_failed.alias("base_failed"),
                           rejected_by(rules, own).isNull().alias("kept"),
                           rejected_by(RULES, own).alias("rejected_by"))
