"""Runs in made-up texts against a search of every period."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shelfstar.llm import periodic_runs


def plain_runs(words):
    """Every stretch of equal words ``period`` apart that no smaller period explains."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                run = words[start:i + period]
                smaller = any(run[q:] == run[:-q] for q in range(1, period))
                if len(run) >= max(6, 4 * period) and not smaller:
                    found.append((start, len(run), period))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_every_period():
    random_ = random.Random(3)
    several = 0
    for _ in range(1500):
        words = [random_.randrange(random_.choice((1, 2, 5))) for _ in range(random_.randrange(50))]
        if words and random_.random() < 0.7:
            start, period = random_.randrange(len(words)), random_.randrange(1, 9)
            for i in range(start, len(words)):
                words[i] = words[start + (i - start) % period]
            words += [random_.randrange(3) for _ in range(random_.randrange(12))]
        want = plain_runs(words)
        several += len(want) > 1
        assert periodic_runs.runs(np.array(words, dtype=np.int64)) == want
    assert several > 50


def test_long_repetitive_texts():
    one_word = np.zeros(30_000, dtype=np.int64)
    assert periodic_runs.runs(one_word) == [(0, 30_000, 1)]
    passage = np.random.default_rng(1).integers(0, 3000, 5000)
    assert periodic_runs.runs(np.concatenate([[9999], np.tile(passage, 6), [9998]])) == [
        (1, 30_000, 5000)]


def test_documents(spark):
    rows = [(1, "so  it said a b\na b a b\ta b end"), (1, None), (None, ""), (2, "x " * 6),
            (2, "x " * 6), (3, "é é é é é"), (4, "k k k k k k z z z z z z z")]
    docs = spark.createDataFrame([(*r, "n") for r in rows],
                                 "doc_id long, text string, runs string").repartition(3)
    found = periodic_runs.find_runs(docs)
    got = [(r["doc_id"], r["collapsed"], [tuple(x) for x in r["runs"]]) for r in found.collect()]
    assert sorted(got, key=str) == sorted([
        (1, "so it said a b end", [(3, 8, 2)]), (1, "", []), (None, "", []),
        (2, "x", [(0, 6, 1)]), (2, "x", [(0, 6, 1)]), (3, "é é é é é", []),
        (4, "k z", [(0, 6, 1), (6, 7, 1)])], key=str)
    best = found.where("doc_id IN (3, 4)").select(
        periodic_runs.most_repeated(F.col("runs")).alias("best")).collect()
    assert {r["best"] and tuple(r["best"]) for r in best} == {None, (6, 7, 1)}
    assert periodic_runs.run_digests(docs.where("doc_id > 9")).count() == 0
