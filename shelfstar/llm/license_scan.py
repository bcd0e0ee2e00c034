"""License notices found by an exact set-similarity join of text blocks with templates.

A template is a short word sequence; a block is any stretch of a document with as many words. A block
matches when it contains at least the template's share of distinct words. Words are ordered by how
many documents hold them, rarest first. A matching block must hold a word of the template's short
prefix in that order, so most documents are passed over after one look at their words. The length
filter skips documents with too few words, the positional filter blocks whose rarest shared word
leaves too few words to share. What remains is counted exactly.

Templates are a fixed, short list and travel to the tasks; documents are not shuffled. Fixed phrases
are templates that must match whole and in order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.tables import read_table, text_slices

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # after ASCII lower-casing
SHARE = 0.8


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    share: float = SHARE
    in_order: bool = False

    @property
    def words(self) -> list[bytes]:
        return WORD.findall(self.text.encode())


#: Phrases that name a license outright.
PHRASES = (
    Template("mit", "under the mit license", 1.0, True),
    Template("apache-2", "apache license version 2", 1.0, True),
    Template("cc-by-nc", "cc by nc", 1.0, True),
)
#: Opening sentences of common license notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
             "this software and associated documentation files"),
    Template("apache-2", "you may not use this file except in compliance with the license you may "
             "obtain a copy of the license at http www apache org licenses license 2 0"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification "
             "are permitted provided that the following conditions are met"),
    Template("gpl", "licensed under the gnu general public license version"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general "
             "public license as published by the free software foundation"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    Template("cc-by", "this work is licensed under a creative commons attribution international "
             "license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)
TEMPLATES = (*PHRASES, *NOTICES)


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def word_frequencies(docs: DataFrame, templates: tuple[Template, ...]) -> dict[bytes, int]:
    """In how many of all documents each template word occurs; a row per template word."""
    vocabulary = {w for t in templates for w in t.words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for rows in text_slices(batches):
            for text in rows.column("text").to_pylist():
                found.update(vocabulary.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.decode() for w in found], pa.string()),
             pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counted = (docs.select(F.col("text").cast("string").alias("text"))
               .mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    return {r["word"].encode(): r["n"] for r in counted.collect()}


class Matcher:
    """One template against the words of a document."""

    def __init__(self, template: Template, frequencies: Mapping[bytes, int]):
        self.template, self.words = template, template.words
        ordered = sorted(set(self.words), key=lambda w: (frequencies.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(ordered)}
        self.needed = -int(-template.share * len(ordered) // 1)
        self.prefix = set(ordered[:len(ordered) - self.needed + 1])

    def blocks(self, words: list[bytes]) -> Iterator[tuple[int, float]]:
        """First word and containment of every matching block."""
        size, rank = len(self.words), self.rank
        if len(words) < self.needed:
            return
        hits = [i for i, w in enumerate(words) if w in self.prefix]
        done = 0  # starts below this one have been looked at
        last = max(0, len(words) - size)
        for hit in hits:
            for start in range(max(done, hit - size + 1), min(hit, last) + 1):
                held = {rank[w] for w in words[start:start + size] if w in rank}
                if len(rank) - min(held) < self.needed or len(held) < self.needed:
                    continue
                if not self.template.in_order or words[start:start + size] == self.words:
                    yield start, len(held) / len(rank)
            done = max(done, min(hit, last) + 1)


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``blocks``: label, first word, containment, whether in order.

    Every block that meets a template's share is listed, overlapping ones too. Null, empty and very
    short texts have none; repeated rows each get theirs. Words count from 0.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    frequencies = word_frequencies(texts, templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = [Matcher(t, frequencies) for t in templates]
        rare = {w for m in matchers for w in m.prefix}
        kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                   ("containment", pa.float64()), ("in_order", pa.bool_())]))
        for rows in text_slices(batches):
            counts, found = [], []
            for text in rows.column("text").to_pylist():
                words = words_of(text)
                held = rare.intersection(words)
                counts.append(len(words))
                found.append([
                    {"label": m.template.label, "first_word": at, "containment": share,
                     "in_order": m.template.in_order}
                    for m in matchers if held and not held.isdisjoint(m.prefix)
                    for at, share in m.blocks(words)])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, type=kind)],
                ["doc_id", "n_words", "blocks"])

    return texts.mapInArrow(
        scan, "doc_id long, n_words long, blocks array<struct<label:string,first_word:bigint,"
              "containment:double,in_order:boolean>>")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licenses that it names or quotes."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    base = F.filter("blocks", lambda b: b["in_order"])

    def labels(blocks):
        return F.array_join(F.array_sort(F.array_distinct(blocks["label"])), ",")

    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["first_word"]).alias("first_word"),
        F.array_max(F.col("base")["first_word"]).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.col("blocks")["containment"]), F.lit(0.0)).alias("score"))
