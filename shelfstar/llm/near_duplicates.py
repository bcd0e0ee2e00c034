"""Near-duplicate documents from an inverted join on MinHash coordinates.

Texts are told apart by their shingle sets, not by ``doc_id``, which may be repeated. Every distinct
shingle set is posted under each pair of coordinate and value of its signature. Sets that are similar
enough share at least ``MATCHES`` coordinates, so they share one of the few rarest postings of each
(the prefix); frequent postings, such as those of a passage that thousands of documents quote, are
skipped unless a set consists of little else.

The remaining lists can still hold large groups of near copies. They are not expanded into pairs:

1. every set is compared with the first set of its lists, which links most of a group;
2. components that still meet in a list are compared with each other, in blocks of bounded size.

All links are confirmed on the full shingle sets. Groups are then the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.shingles import COORDINATES, shingle_set, signature, similar
from shelfstar.llm.tables import read_table, store, text_slices

#: Coordinates that a pair must share to be compared. At a similarity of 0.8, 51 of 64 are
#: expected, and fewer than 36 occur in 4 of a million pairs.
MATCHES = 36
PREFIX = COORDINATES - MATCHES + 1
#: Text bytes in one block of an area whose components are compared.
BLOCK_BYTES = 16 << 20


def text_hash():
    """Tells apart the texts of rows that repeat an id."""
    return F.xxhash64(F.col("text").cast("string"))


def signed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, a 128-bit ``print`` of the shingle set, and its
    ``signature``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            sets = [shingle_set(t) for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_hash"),
                 pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                          pa.binary()),
                 pa.array([signature(s).view(np.int32) if len(s) else None for s in sets],
                          pa.list_(pa.int32()))],
                ["doc_id", "text_hash", "n_shingles", "print", "signature"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"), text_hash().alias("text_hash"))
    return texts.mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, print binary, "
                                  "signature array<int>")


def prefix_lists(sets: DataFrame) -> DataFrame:
    """``token`` and ``id``: each set under the rarest postings that it must share with its like."""
    postings = (sets.select("id", F.posexplode("signature").alias("place", "value"))
                .select("id", (F.shiftleft(F.col("place").cast("long"), 32)
                               + F.col("value")).alias("token")))
    frequent = postings.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    # Postings held by one set alone come first in the order and lead nowhere.
    own = (postings.join(frequent, "token").groupBy("id")
           .agg(F.array_sort(F.collect_list(F.struct("n", "token"))).alias("shared")))
    length = F.greatest(F.lit(0), F.lit(PREFIX - COORDINATES) + F.size("shared"))
    return own.select("id", F.explode(F.slice("shared", F.lit(1), length)).alias("posting")).select(
        "posting.token", "id")


def _matches(a: str, b: str):
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0),
                       lambda total, x: total + x)


def first_pairs(lists: DataFrame, signatures: DataFrame) -> DataFrame:
    """Each set with the first set of the list that matches it best."""
    first = lists.groupBy("token").agg(F.min("id").alias("b"))
    pairs = (lists.join(first, "token").where("id > b")
             .select(F.col("id").alias("a"), "b").distinct())
    left = signatures.select(F.col("id").alias("a"), F.col("signature").alias("sa"))
    right = signatures.select(F.col("id").alias("b"), F.col("signature").alias("sb"))
    counted = (pairs.join(left, "a").join(right, "b")
               .select("a", "b", _matches("sa", "sb").alias("n")).where(F.col("n") >= MATCHES))
    return (counted.groupBy("a").agg(F.max(F.struct("n", (-F.col("b")).alias("b"))).alias("best"))
            .select("a", (-F.col("best.b")).alias("b")))


def open_groups(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """``id``, ``component`` and ``area`` of all sets that may still link two components.

    Components that meet in a list belong to one area. ``main`` marks the members of an area's
    largest component, which need not be compared with each other.
    """
    labelled = (lists.join(groups, "id", "left")
                .select("token", "id", F.coalesce("component", "id").alias("component")))
    mixed = (labelled.groupBy("token").agg(F.min("component").alias("low"),
                                           F.max("component").alias("high"))
             .where("low < high").select("token", "low"))
    meeting = store(labelled.join(mixed, "token"), "mixed-postings")
    areas = components(meeting.select(F.col("component").alias("a"), F.col("low").alias("b")))
    placed = (meeting.select("id", "component").distinct()
              .join(areas.toDF("component", "area"), "component", "left")
              .select("id", "component", F.coalesce("area", "component").alias("area")))
    largest = (placed.groupBy("area", "component").agg(F.count("*").alias("n")).groupBy("area")
               .agg(F.max(F.struct("n", "component"))["component"].alias("largest")))
    return placed.join(largest, "area").select(
        "id", "component", "area", (F.col("component") == F.col("largest")).alias("main"))


def remaining_links(rows: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each area, as few as join what belongs together.

    A large area is dealt in blocks of bounded size; every block outside the main component meets all
    blocks. Each text is sent once per block it meets, never once per pair.
    """
    rows = store(rows.join(texts, "id"), "open-texts")
    blocks = (rows.groupBy("area").agg(*[
        F.ceil((1 + F.sum(F.when(own, F.octet_length("text")).otherwise(0))) / BLOCK_BYTES)
        .cast("int").alias(name) for own, name in ((F.col("main"), "mains"),
                                                   (~F.col("main"), "others"))]))

    def cells(kind: str, count: str, low, high):
        return F.transform(F.sequence(F.lit(0), F.col(count) - 1), lambda k: F.struct(
            F.lit(kind).alias("kind"), low(k).alias("i"), high(k).alias("j")))

    own = F.pmod(F.xxhash64("id"), F.when(F.col("main"), F.col("mains"))
                 .otherwise(F.col("others"))).cast("int")
    met = F.when(F.col("main"), cells("main", "others", lambda k: k, lambda k: F.col("own"))) \
        .otherwise(F.concat(
            cells("main", "mains", lambda k: F.col("own"), lambda k: k),
            cells("other", "others", lambda k: F.least(k, "own"), lambda k: F.greatest(k, "own"))))
    dealt = (rows.join(blocks, "area").withColumn("own", own).withColumn("cell", F.explode(met))
             .select("area", "cell.kind", "cell.i", "cell.j", "id", "component", "main", "text"))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        ids, label = cell["id"].to_numpy(), cell["component"].to_numpy().copy()
        sets = [shingle_set(t) for t in cell["text"]]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        known, shingles = np.unique(np.concatenate(sets), return_inverse=True)
        found = []
        for k in np.flatnonzero(~cell["main"].to_numpy(dtype=bool)):
            if (label == label[k]).all():
                continue
            held = np.zeros(len(known), dtype=bool)
            held[shingles[starts[k]:starts[k] + sizes[k]]] = True
            shared = np.add.reduceat(held[shingles], starts, dtype=np.int64)
            alike = 100 * shared >= percent * (sizes + sizes[k] - shared)
            for i in np.flatnonzero(alike & (label != label[k])):
                if label[i] != label[k]:
                    found.append((ids[k], ids[i]))
                    label[label == label[i]] = label[k]
        return pd.DataFrame(found, columns=["a", "b"])

    # Else the blocks of an area would stay where the join on it has put them, in one task.
    cell = ["area", "kind", "i", "j"]
    return dealt.repartition(*cell).groupBy(*cell).applyInPandas(link, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets share ``percent`` hundredths of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, of_last = None, None
        for batch in batches:
            keep = []
            for b, left, right in zip(*(batch.column(c).to_pylist() for c in ("b", "ta", "tb"))):
                if last != b:
                    last, of_last = b, shingle_set(right)
                keep.append(similar(shingle_set(left), of_last, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("id").alias("a"), F.col("text").alias("ta"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("tb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "ta", "tb").mapInArrow(
        confirm, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that can be reached, for every linked id.

    Links are redirected to ever smaller neighbours, first those of larger ids, then those of
    smaller ones, until nothing changes. The number of rounds grows with the logarithm of the
    longest chain.
    """
    links = store(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                             F.col("least").alias("b"))
        # Ids without larger neighbours keep their link to the smallest one.
        larger = larger.union(least.where("least < a")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = store(smaller.where("a != b").union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now


def grouped_texts(docs: DataFrame, percent: int) -> DataFrame:
    """``near_duplicates`` with the ``text_hash`` of every row."""
    signed = store(signed_documents(docs), "signatures")
    own = F.struct("doc_id", "text_hash")
    sets = store(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("print")
                 .agg(F.min(own).alias("first"), F.count("*").alias("n"),
                      F.first("signature").alias("signature"))
                 .withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    lists = store(prefix_lists(sets), "postings")
    compared = lists.select("id").distinct()
    signatures = store(sets.join(compared, "id").select("id", "first", "signature"),
                       "compared-signatures")
    texts = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                              text_hash().alias("text_hash"))
                  .join(signatures.select("id", "first.*"), ["doc_id", "text_hash"])
                  .select("id", "text").dropDuplicates(["id"]), "compared-texts")

    links = store(confirmed(first_pairs(lists, signatures), texts, percent), "first-links")
    groups = components(links)
    more = remaining_links(open_groups(lists, groups), texts, percent)
    groups = components(groups.toDF("a", "b").union(more))

    # A group is named by the first of its documents; its smallest set number says nothing of them.
    members = (groups.union(groups.select("component", "component").distinct())
               .join(signatures.select("id", "first"), "id"))
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    led = members.join(leaders, "component").select("id", "leader")
    shared = store(sets.join(led, "id", "left").where("n > 1 OR leader IS NOT NULL")
                   .select("print", F.coalesce("leader", "first").alias("leader")), "leaders")
    leader = F.coalesce("leader", own)
    return signed.drop("signature").join(shared, "print", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), leader["doc_id"]).alias("component_id"),
        (F.col("doc_id").isNull() | (leader == own)).alias("kept"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when their sets of five-word shingles share at least ``percent`` hundredths
    of their union. A component is named by its smallest ``doc_id``, and that document is kept.
    Documents without words, and rows without id, are linked with nothing and kept. Where an id is
    repeated with different texts, each text is a document of its own.
    """
    return grouped_texts(docs, percent).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays.

    Of rows that repeat an id and its text, one stays. Rows without id all stay. Where an id is
    repeated with different texts, only those that copy another text go.
    """
    dropped = store(grouped_texts(docs, percent).where("NOT kept")
                    .select("doc_id", F.col("text_hash").alias("_text_hash")).distinct(), "dropped")
    repeated = (docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n"))
                .where("n > 1").select("doc_id"))
    single = (docs.join(repeated, "doc_id", "left_anti")
              .join(dropped.select("doc_id"), "doc_id", "left_anti"))
    several = (docs.join(repeated, "doc_id", "left_semi").withColumn("_text_hash", text_hash())
               .join(dropped, ["doc_id", "_text_hash"], "left_anti"))
    return single.select(*docs.columns).unionByName(
        several.select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies at a similarity of 0.85."""
    return near_duplicates(read_table(spark, folder, "documents"))
