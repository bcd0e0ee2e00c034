"""Operators on pairs, vectors and conversations against brute force; all rows are made up."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfstar.llm import chat_format, near_duplicates, vector_search
from shelfstar.llm.chat_format import Turn


def made_up_documents() -> list[str | None]:
    random_ = random.Random(5)
    word = lambda: "".join(random_.choice("abcdefgh") for _ in range(6))
    texts: list[str | None] = [None, "", " \n", "two words", "Two  words", "other words here"]
    passage = [word() for _ in range(60)]
    for size in (1, 2, 3, 40):
        base = [word() for _ in range(150)]
        for _ in range(size):
            copy = base[:]
            for _ in range(random_.randrange(5)):
                copy[random_.randrange(len(copy))] = word()
            texts += [" ".join(copy)] * random_.choice((1, 1, 3))
    # Documents that share a long passage, some of them little else.
    texts += [" ".join(passage + [word() for _ in range(n)]) for n in (2, 3, 4, 20, 60, 200)]
    return texts


def plain_components(texts, percent):
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()
            for w in ((t or "").lower().split() for t in texts)]
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = [low if x == high else x for x in name]
    return [(i, len(s), name[i], name[i] == i) for i, s in enumerate(sets)]


@pytest.mark.parametrize("percent", [85, 95])
def test_groups_match_all_pairs(spark, percent, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    texts = made_up_documents()
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)],
                                 "doc_id long, text string, component string").repartition(5)
    found = near_duplicates.near_duplicates(docs, percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == plain_components(texts, percent)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(3, text), (3, text), (5, text + " more"), (7, "other"), (7, "another"), (8, None),
            (8, None), (None, text), (None, text)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string")
    left = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in left), key=str) == sorted(
        [(3, text), (7, "other"), (7, "another"), (8, None), (None, text), (None, text)], key=str)


def test_texts_that_share_an_id_are_told_apart(spark):
    one, two, three = (" ".join(f"{k}{i}" for i in range(80)) for k in ("one", "two", "three"))
    rows = [(3, one), (7, one + " more"), (7, "a text without any copy"), (5, two), (5, three),
            (6, two + " more"), (8, three + " more"), (9, one + " again"), (9, one + " and again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, left)) == sorted([rows[0], rows[2], rows[3], rows[4]])
    same_id = docs.where("doc_id = 9")
    assert near_duplicates.drop_near_duplicates(same_id).count() == 1


def test_few_similar_pairs_are_missed():
    missed = sum(math.comb(64, k) * 0.8**k * 0.2**(64 - k) for k in range(near_duplicates.MATCHES))
    assert near_duplicates.COORDINATES == 64 and missed < 1e-5


def test_groups_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).count() == 0


def test_components_of_a_long_chain(spark):
    ids = list(range(60))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(100, 101), (7, 7)], "a long, b long")
    found = {tuple(r) for r in near_duplicates.components(links).collect()}
    assert found == {(i, 0) for i in range(1, 60)} | {(101, 100)}


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(2)
    table = random_.normal(size=(3000, 12)) * random_.uniform(0.5, 2, size=(3000, 1))
    table[500:900] = table[500]  # many equal vectors: ties go to smaller ids
    odd = [(5000, None), (5020, [0.0] * 12), (5040, [float("nan")] * 12), (5060, [1.0]),
           (5080, [None] + [1.0] * 11)]
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found: dict[int, list] = {}
    for r in vector_search.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy(
            "query_id", "rank").collect():
        assert r["score"] == pytest.approx(float(table[r["query_id"]] @ table[r["vec_id"]]), abs=1e-9)
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 3000, 20):
        scores = (table * table[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20].tolist()
        hits += len(set(best) & set(found[q]))
        assert len(found[q]) == 20
    assert set(found) == set(range(0, 3000, 20)) and hits >= 0.9 * 20 * 150


def test_few_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 0.0])],
                                "vec_id long, embedding array<double>")
    rows = vector_search.nearest(few, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert vector_search.nearest(few.where("vec_id > 9"), F.lit(True)).count() == 0


TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\n<\\|x"),
         (1, 2, "user", None), (1, 3, "assistant", "b\n"), (1, 3, "assistant", "b\n"),
         (2, None, None, ""), (None, 0, "assistant", "é😀")]


def test_formatted_turns_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat_format.formatted_digests(turns).collect()}
    digest = lambda text: __import__("hashlib").sha256(text.encode()).hexdigest()
    assert {k: r["n_turns"] for k, r in rows.items()} == {1: 5, 2: 1, None: 1}
    texts = [(r, t or "") for c, _, r, t in TURNS if c == 1]
    assert rows[1]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for r, t in texts))
    loss = "".join(t for r, t in texts if r == "assistant")
    assert (rows[1]["loss_chars"], rows[1]["loss_sha256"]) == (len(loss), digest(loss))
    assert rows[2]["loss_sha256"] == digest("") and rows[None]["loss_chars"] == 2


def test_rewriting_templates_are_found():
    turns = [Turn("user", "a"), Turn("assistant", "b"), Turn("user", "c"), Turn("assistant", "d")]
    whole = list(chat_format.place_turns(chat_format.marked_turns, iter(turns)))
    assert "".join(p.added for p in whole) == chat_format.marked_turns(turns)
    assert [p.added[p.text_start:p.text_end] for p in whole] == ["a", "b", "c", "d"]
    counted = lambda turns: f"{len(turns)}:" + "".join(t.text for t in turns)
    assert [p.rewrites for p in chat_format.place_turns(counted, iter(turns))][1:] == [True] * 3


def test_templates_see_the_whole_conversation():
    turns = [Turn("assistant" if i % 2 else "user", f"text {i}") for i in range(9)]  # made up

    def numbered(turns):
        assert turns[0].role == "user"
        return "".join(f"{i}. {t.text}\n" for i, t in enumerate(turns))

    places = list(chat_format.place_turns(numbered, iter(turns)))
    assert "".join(p.added for p in places) == numbered(turns)
    assert not any(p.rewrites for p in places)
    last_six = lambda turns: "".join(f"{t.text}\n" for t in turns[-6:])
    assert [p.rewrites for p in chat_format.place_turns(last_six, iter(turns))] == [False] * 6 + [
        True] * 3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_pipeline_stages(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny)
        assert docs.columns == columns
        now = docs.count()
        assert 0 < now <= before
        before = now
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.where("size(ids) != length OR length + offset > 2048").isEmpty()
