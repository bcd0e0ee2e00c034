"""Exact search for the largest inner products of whole-number vectors.

Vectors lie in blocks by descending length, so a query needs only the first blocks: where its own
length times the longest vector of a block is below its ``k``-th best score so far, that block and all
later ones are out. Inside a block, coordinates are turned into the singular directions of the table,
strongest first. The sum over the first few of them, plus the product of the lengths that remain
(Cauchy-Schwarz), bounds every score from above; only pairs whose bound reaches the query's ``k``-th
best are scored in full.

All queries meet the block of the longest vectors first, which gives each a score to beat. Blocks of
vectors then meet blocks of queries, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.tables import read_table, store
from shelfstar.llm.vector_search import best_of, few_of_equal, merged
from shelfstar.llm.whole_vectors import fixed_point, rows_of, total, usual_vectors

#: Vectors, and queries, that one task compares at once.
BLOCK = 20_000
#: Vectors of a block that are compared before the scores to beat are raised.
STEP = 2048
#: Share of the squared lengths of all vectors that the partial sums cover.
HEAD_SHARE = 0.6
#: Doubles hold all whole numbers up to this one.
EXACT = 2.0 ** 53

_FOUND = "query_id long, vec_id long, score double"


def directions(vectors: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """The right singular vectors of the table, strongest first, and how many the partial sums use."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            rows = rows_of(batch).astype(float)
            products += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([products.ravel()])], ["products"])

    products = total(vectors.select("vector").mapInArrow(multiply, "products array<double>"))
    strength, turned = np.linalg.eigh(products.reshape(size, size))
    covered = np.cumsum(strength[::-1])
    return turned[:, ::-1], int(np.searchsorted(covered, HEAD_SHARE * covered[-1])) + 1


def best_scores(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, rows: np.ndarray,
                ids: np.ndarray, turn: np.ndarray, head: int, k: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids and scores that hold the ``k`` best of each query, ties to smaller ids.

    ``least`` is the score that each query has to reach; ``rows`` come by descending length. Own rows
    are left out. Each query may get more than ``k`` results, but no result below its ``least``.
    """
    lengths, asked = (np.sqrt((x ** 2).sum(axis=1)) for x in (rows, queries))
    turned, turned_queries = rows @ turn, queries @ turn
    rest, rest_queries = (np.sqrt((x[:, head:] ** 2).sum(axis=1)) for x in (turned, turned_queries))
    turned, turned_queries = turned[:, :head].copy(), turned_queries[:, :head].copy()
    least, found = least.copy(), []
    slack = 1e-9 * asked * lengths.max(initial=0)  # what rounding may take from a bound
    for start in range(0, len(rows), STEP):
        part = slice(start, start + STEP)
        open_ = np.flatnonzero(asked * lengths[start] >= least - slack)
        if not len(open_):
            break
        for at in range(0, len(open_), 256):
            own = open_[at:at + 256]
            bound = turned_queries[own] @ turned[part].T
            bound += rest_queries[own, None] * rest[part]
            q, i = np.nonzero((bound >= (least - slack)[own, None])
                              & (query_ids[own, None] != ids[part]))
            if len(q) * 8 > bound.size:  # many pairs are left: one matrix product is faster
                score = (queries[own] @ rows[part].T)[q, i]
            else:
                score = np.einsum("ij,ij->i", queries[own[q]], rows[start + i])
            good = score >= least[own[q]]
            q, i, score = q[good], i[good], score[good]
            order = np.lexsort((ids[start + i], -score, q))
            q, i, score = q[order], i[order], score[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            last = place == k - 1
            least[own[q[last]]] = score[last]
            best = place < k
            found.append((query_ids[own[q[best]]], ids[start + i[best]], score[best]))
    if not found:
        return np.array([], dtype=int), np.array([], dtype=int), np.array([])
    return tuple(np.concatenate(column) for column in zip(*found))


def compared(asked: DataFrame, rows: DataFrame, turn: np.ndarray, head: int, k: int,
             parts: int) -> DataFrame:
    """Each query against the blocks that its ``blocks`` names; queries are dealt in ``parts``."""
    names = ["query_id", "vec_id", "score"]

    def search(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or held.empty:
            return pd.DataFrame([], columns=names)
        held = held.sort_values(["length", "vec_id"], ascending=[False, True])
        own, table = (np.array([np.frombuffer(v) for v in x["vector"]]) for x in (queries, held))
        found = best_scores(own, queries["vec_id"].to_numpy(), queries["least"].to_numpy(), table,
                            held["vec_id"].to_numpy(), turn, head, k)
        return best_of(pd.DataFrame(dict(zip(names, found))), k)

    asked = asked.select("vec_id", "vector", "least", F.explode("blocks").alias("block"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    return (asked.groupBy("block", "part").cogroup(
        rows.select("vec_id", "vector", "length", "block", "part").groupBy("block", "part"))
        .applyInPandas(search, _FOUND))


def largest_products(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id",
                     vector_col: str = "vector") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best rows.

    The score is the inner product of two vectors of whole numbers, exactly. ``queries`` is a condition
    on the columns of ``vectors``. Rows with the query's own id are no candidates; ties go to smaller
    ids. Null ids and vectors, vectors with a null component and those of another length than most take
    no part. Of repeated queries, one is searched; repeated rows are each a candidate. Fewer than ``k``
    candidates are all returned, and an empty table gives none. Vectors so long that a score may not
    fit the whole numbers of a double raise an error.
    """
    spark = vectors.sparkSession
    vectors = vectors.withColumn("_asked", F.coalesce(queries, F.lit(False)))
    good, size, count = usual_vectors(vectors, id_col, vector_col, "_asked")
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    blocks = -(-count // BLOCK)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, ids = rows_of(batch) + 0.0, batch.column("vec_id").to_numpy()
                kept = np.zeros(len(ids), dtype=bool)
                kept[few_of_equal(ids, rows, k + 1)] = True
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array([r.tobytes() for r in rows], pa.binary()),
                     pa.array(np.sqrt((rows ** 2).sum(axis=1))), pa.array(kept),
                     batch.column("_asked")], ["vec_id", "vector", "length", "candidate", "query"])

    measured = good.mapInArrow(measure, "vec_id long, vector binary, length double, "
                                        "candidate boolean, query boolean")
    # Rows of one length are told apart by their ids, so equally long ones fill several blocks.
    placed = store(measured.repartitionByRange(blocks, F.desc("length"), "vec_id")
                   .withColumn("block", F.spark_partition_id()), "by-length")
    rows = placed.where("candidate")
    # One row for each block of BLOCK vectors.
    longest = rows.groupBy("block").agg(F.max("length").alias("length")).orderBy("block").collect()
    if longest[0]["length"] ** 2 >= EXACT:
        raise ValueError("vectors are too long for exact scores")
    numbers = [r["block"] for r in longest]
    lengths = -np.array([r["length"] for r in longest])
    turn, head = directions(good, size)

    wanted = placed.where("query").dropDuplicates(["vec_id"]).select("vec_id", "vector", "length")
    parts = -(-wanted.count() // BLOCK) or 1
    none = F.lit(float("-inf"))
    first = store(compared(wanted.select("*", none.alias("least"), F.array(F.lit(numbers[0]))
                                         .alias("blocks")), rows, turn, head, k, parts), "first-block")
    if len(numbers) > 1:
        reached = (merged(first, k).where(F.col("rank") == k)
                   .select(F.col("query_id").alias("vec_id"), F.col("score").alias("least")))

        @F.pandas_udf("array<int>")
        def in_reach(length: pd.Series, least: pd.Series) -> pd.Series:
            """The later blocks whose longest vector can still reach the score."""
            with np.errstate(divide="ignore", invalid="ignore"):
                needed = np.where(least > 0, least / length * (1 - 1e-9), 0)
            return pd.Series([numbers[1:n] for n in np.searchsorted(lengths, -needed, "right")])

        asked = store(wanted.join(reached, "vec_id", "left")
                      .withColumn("least", F.coalesce("least", none))
                      .withColumn("blocks", in_reach("length", "least")), "reached")
        first = first.unionByName(compared(asked, rows, turn, head, k, parts))
    return merged(first, k).select("query_id", F.col("rank").cast("int"), "vec_id",
                                   F.col("score").cast("long").alias("score"))


def best_of_every_fiftieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best partners, in steps of 1/256, of every embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", fixed_point(F.col("embedding"), 256).alias("vector"))
    return largest_products(vectors, F.col("vec_id") % 50 == 0)
