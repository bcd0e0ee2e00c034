"""Approximate nearest neighbours by largest inner product, with a tree of k-means clusters.

Vectors get one more component that makes their lengths equal, so that the nearest vector is the one
with the largest inner product. A tree is fitted on a bounded sample, and every vector goes to one
leaf. A query visits leaves best bin first: a priority queue always opens the nearest
branch. How many leaves a query visits is calibrated: for some queries the true neighbours are found
among all vectors, and visits are widened until the wanted share of them is reached.

Leaves are searched in blocks of rows and blocks of queries, so a leaf that holds a large part of the
table is shared by many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.tables import read_table, store

#: Vectors, give or take a few hundredths, on which the tree is fitted; all vectors are indexed.
SAMPLE_VECTORS = 30_000
#: Queries whose true neighbours calibrate the number of visits.
CALIBRATION_QUERIES = 200
RECALL = 0.95
BRANCHES = 12
LEAF_ROWS = 1500
#: Rows, and queries, that one task compares at once.
BLOCK = 20_000
#: Neighbouring leaves searched together, so that a query has one partial result for all of them.
BUNDLE = BLOCK // LEAF_ROWS


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null, infinite or not-a-number components."""
    finite = F.filter(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vector.isNotNull() & (F.size(finite) == F.size(vector))
            & F.exists(vector, lambda x: x != 0))


class Tree:
    """Clusters of clusters; ``leaf`` numbers the ends."""

    def __init__(self, sample: np.ndarray, leaves: int, length: float):
        self.length = length
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []  # numbers of nodes, or -1 - leaf
        self.leaves = 0
        self._grow(self.lifted(sample), max(2, len(sample) // max(1, leaves)),
                   np.random.default_rng(7))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.length ** 2 - (vectors ** 2).sum(axis=1)))
        return np.column_stack([vectors, rest])

    def _grow(self, points: np.ndarray, size: int, random: np.random.Generator) -> int:
        node = len(self.centres)
        centres = points[random.permutation(len(points))[:BRANCHES]]
        for _ in range(8):
            near = _nearest(points, centres)
            centres = np.array([points[near == k].mean(axis=0) if (near == k).any() else c
                                for k, c in enumerate(centres)])
        near = _nearest(points, centres)
        self.centres.append(centres)
        self.children.append([])
        for k in range(len(centres)):
            own = points[near == k]
            if len(own) > size and len(own) < len(points):
                self.children[node].append(self._grow(own, size, random))
            else:
                self.children[node].append(-1 - self.leaves)
                self.leaves += 1
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        points, out = self.lifted(vectors), np.empty(len(vectors), dtype=np.int32)
        open_ = [(0, np.arange(len(points)))]
        while open_:
            node, rows = open_.pop()
            near = _nearest(points[rows], self.centres[node])
            for k, child in enumerate(self.children[node]):
                own = rows[near == k]
                if child < 0:
                    out[own] = -1 - child
                elif len(own):
                    open_.append((child, own))
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves for a query, best bin first."""
        point = np.append(query / np.sqrt(query @ query) * self.length, 0)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            far = ((self.centres[node] - point) ** 2).sum(axis=1)
            for distance, child in zip(far.tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _matrix(column) -> np.ndarray:
    return np.array([np.frombuffer(v) for v in column])


def top(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
        k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids and scores of the ``k`` largest inner products, ties to smaller ids."""
    found = []
    for start in range(0, len(queries), 256):
        own, names = queries[start:start + 256], query_ids[start:start + 256]
        scores = own @ rows.T
        scores[names[:, None] == ids] = -np.inf
        cut = (np.partition(scores, -k, axis=1)[:, -k] if len(rows) > k
               else np.full(len(own), -np.inf))
        cut = np.where(cut > -np.inf, cut - 1e-9 * np.abs(cut), np.finfo(float).min)
        # Matrix products round differently by place, so what is near the cut is scored anew.
        q, i = np.nonzero(scores >= cut[:, None])
        exact = np.einsum("ij,ij->i", own[q], rows[i])
        order = np.lexsort((ids[i], -exact, q))
        q, i, exact = q[order], i[order], exact[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((names[q[best]], ids[i[best]], exact[best]))
    return tuple(np.concatenate(c) for c in zip(*found))


def best_of(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` largest scores of each query, ties to smaller ids."""
    return (found.sort_values(["score", "vec_id"], ascending=[False, True])
            .groupby("query_id").head(k))


def few_of_equal(ids: np.ndarray, vectors: np.ndarray, keep: int) -> np.ndarray:
    """Rows left when only the ``keep`` smallest ids of equal vectors stay.

    More than that never appear among a query's nearest, so no result changes.
    """
    order = np.argsort(ids, kind="stable")
    keys = np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel()[order]
    _, group = np.unique(keys, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    first = np.searchsorted(group[by_group], group[by_group])
    return order[by_group[np.arange(len(ids)) - first < keep]]


_TOP = "query_id long, vec_id long, score double"


def merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's partial results."""
    best = F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("order"), F.col("vec_id"), F.col("score")))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "row"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "row.vec_id", "row.score"))


def sampled(vectors: DataFrame, total: int) -> DataFrame:
    """About ``SAMPLE_VECTORS`` rows from everywhere in the table, chosen by a hash of their ids."""
    share = int(min(1.0, SAMPLE_VECTORS / total) * (1 << 32))
    return vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 32)) < share)


def nearest_to_few(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray,
                   k: int) -> DataFrame:
    """Exact neighbours of a bounded number of queries among all vectors."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = pd.DataFrame(columns=["query_id", "vec_id", "score"])
        for batch in batches:
            if batch.num_rows:
                found = top(queries, query_ids, _matrix(batch.column("vector").to_pylist()),
                            batch.column("vec_id").to_numpy(), k)
                found = pd.DataFrame(dict(zip(best.columns, found)))
                best = best_of(pd.concat([found, best]) if len(best) else found, k)
        if len(best):
            yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    return merged(vectors.select("vec_id", "vector").mapInArrow(compare, _TOP), k)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest rows.

    ``queries`` is a condition on the id. Unusable vectors, and those of another length than most,
    take no part. Rows with the query's own id are no candidates. Ties go to smaller ids; of repeated
    queries, one is searched. Fewer than ``k`` candidates are all returned, an empty table gives none.
    """
    vector = F.col(vector_col)
    good = (vectors.where(F.col(id_col).isNotNull() & usable(vector))
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    vector.cast("array<double>").alias("vector")))
    lengths = (good.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.sqrt(F.aggregate(
            "vector", F.lit(0.0), lambda a, x: a + x * x))).alias("length"))
        .orderBy(F.desc("n"), "size").first())
    spark = vectors.sparkSession
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total, length = lengths
    good = good.where(F.size("vector") == size)

    sample = np.array([r[0] for r in sampled(good, total).select("vector").collect()]
                      or [good.first()["vector"]])
    tree = Tree(sample, max(1, total // LEAF_ROWS), length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("vec_id").to_numpy()
            rows = (batch.column("vector").flatten().to_numpy(zero_copy_only=False)
                    .reshape(len(ids), size) + 0.0)  # no negative zeros: equal means equal bytes
            asked = batch.column("query").to_numpy(zero_copy_only=False)
            kept = np.zeros(len(ids), dtype=bool)
            kept[few_of_equal(ids, rows, k + 1)] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([r.tobytes() for r in rows], pa.binary()),
                 pa.array(tree.leaf_of(rows)), pa.array(kept), pa.array(asked)],
                ["vec_id", "vector", "leaf", "candidate", "query"])

    asked = F.coalesce(queries, F.lit(False)).alias("query")
    placed = store(good.select("vec_id", "vector", asked).mapInArrow(
        place, "vec_id long, vector binary, leaf int, candidate boolean, query boolean"), "leaves")
    rows = placed.where("candidate").select("vec_id", "vector", "leaf")
    wanted = placed.where("query").dropDuplicates(["vec_id"]).select("vec_id", "vector")

    visits = _calibrated(tree, wanted, rows, k)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("bundle", pa.int32()), ("leaves", pa.list_(pa.int32()))]))
        for batch in batches:
            found = []
            for vector in batch.column("vector").to_pylist():
                bundles: dict[int, list[int]] = {}
                for leaf in islice(tree.visits(np.frombuffer(vector)), visits):
                    bundles.setdefault(leaf // BUNDLE, []).append(leaf)
                found.append([{"bundle": b, "leaves": own} for b, own in bundles.items()])
            yield batch.append_column("visits", pa.array(found, kind))

    visited = (wanted.mapInArrow(visit, "vec_id long, vector binary, "
                                 "visits array<struct<bundle:int,leaves:array<int>>>")
               .select("vec_id", "vector", F.explode("visits").alias("visit"))
               .select("vec_id", "vector", "visit.*"))
    rows = rows.select("vec_id", "vector", F.floor(F.col("leaf") / BUNDLE).cast("int")
                       .alias("bundle"), F.array("leaf").alias("leaves"))
    # A row per bundle at most, and the tree's size is bounded by its sample.
    blocks = F.broadcast(
        rows.groupBy("bundle").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("row_blocks"))
        .join(visited.groupBy("bundle").agg(F.ceil(F.count("*") / BLOCK).cast("int")
                                            .alias("query_blocks")), "bundle"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """One block of its own side for each row, met with every block of the other side."""
        return (side.join(blocks, "bundle")
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("bundle", "row_block", "query_block", "vec_id", "vector", "leaves"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if asked.empty or held.empty:
            return pd.DataFrame([], columns=names)
        queries, table = _matrix(asked["vector"]), _matrix(held["vector"])
        query_ids, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        leaf_of = held["leaves"].str[0].to_numpy()
        visitors = asked["leaves"].explode().reset_index(drop=True)
        who = np.repeat(np.arange(len(asked)), asked["leaves"].str.len())
        found = []
        for leaf in np.unique(leaf_of):
            own, here = who[(visitors == leaf).to_numpy()], leaf_of == leaf
            if len(own):
                found.append(pd.DataFrame(dict(zip(
                    names, top(queries[own], query_ids[own], table[here], ids[here], k)))))
        return best_of(pd.concat(found), k) if found else pd.DataFrame([], columns=names)

    key = ["bundle", "row_block", "query_block"]
    found = (dealt(visited, "query_block", "row_block").groupBy(key)
             .cogroup(dealt(rows, "row_block", "query_block").groupBy(key))
             .applyInPandas(search, _TOP))
    return merged(found, k).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _calibrated(tree: Tree, wanted: DataFrame, rows: DataFrame, k: int) -> int:
    """Leaves to visit so that the calibration queries find ``RECALL`` of their true neighbours."""
    some = wanted.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).collect()
    if not some:
        return 1
    ids, queries = np.array([r["vec_id"] for r in some]), _matrix([r["vector"] for r in some])
    true = (nearest_to_few(rows, ids, queries, k).select("query_id", "vec_id")
            .join(rows.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect())
    place = {int(i): {leaf: n for n, leaf in enumerate(tree.visits(q))}
             for i, q in zip(ids, queries)}
    needed = np.sort([place[r["query_id"]][r["leaf"]] + 1 for r in true])
    return int(needed[min(len(needed) - 1, int(RECALL * len(needed)))]) if len(needed) else 1


def nearest_of_every_twentieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
