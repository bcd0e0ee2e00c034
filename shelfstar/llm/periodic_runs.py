"""Runs in texts: stretches of words that repeat one passage over and over.

The words of a text are read into a suffix automaton, whose suffix links form a tree. Each word then
walks from the place of the text up to it to the root and leaves its own number on the way. What it
finds there is when each ending of the text last occurred: where the ending of ``n`` words last
occurred ``d`` <= ``n`` words ago, two copies of a passage of ``d`` words stand side by side. Squares
with the same start and the same period belong to one run, which ends with the last of them.

Walks of one number are kept as a splay tree (link-cut access), so a text of ``n`` words takes about
``n log n`` steps however repetitive it is. Every five words in a run occur once more in it; texts are
cut where five words occur only once, and the automaton reads what is left.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.tables import text_slices

#: A run repeats its passage at least so many times, and has at least so many words.
COPIES, WORDS = 4, 6
#: Consecutive words that occur twice wherever a run passes.
WINDOW = 5

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def repeated_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the stretches in which every window of ``WINDOW`` words occurs twice in ``words``."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return []
    mixed = np.zeros(count, dtype=np.uint64)
    for k in range(WINDOW):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _FACTOR + words[k:k + count].astype(np.uint64)
    _, group, size = np.unique(mixed, return_inverse=True, return_counts=True)
    twice = np.concatenate([[False], size[group] > 1, [False]])
    bounds = np.flatnonzero(twice[1:] != twice[:-1]).reshape(-1, 2)
    return [(a, b + WINDOW - 1) for a, b in bounds.tolist()]


def suffix_links(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: the link and the longest length of every state, and the
    state that each word's prefix leads to. State 1 is the empty word; 0 stands for none."""
    moves: list[dict[int, int]] = [{}, {}]
    link, length, places = [0, 0], [0, 0], []
    last = 1
    for word in words:
        new = len(link)
        moves.append({})
        length.append(length[last] + 1)
        link.append(1)
        at = last
        while at and word not in moves[at]:
            moves[at][word] = new
            at = link[at]
        if at:
            held = moves[at][word]
            if length[held] != length[at] + 1:  # only its shorter words end here too: part them
                parted = len(link)
                moves.append(moves[held].copy())
                length.append(length[at] + 1)
                link.append(link[held])
                link[held] = parted
                while at and moves[at].get(word) == held:
                    moves[at][word] = parted
                    at = link[at]
                held = parted
            link[new] = held
        places.append(new)
        last = new
    return link, length, places


class LastWalks:
    """A rooted tree whose nodes remember the last walk to the root that passed them.

    All nodes with the same last walk lie on one path and form a splay tree, ordered by depth. Its
    root holds the number of the walk.
    """

    def __init__(self, parents: list[int]):
        self.up = parents
        self.above, self.below = [0] * len(parents), [0] * len(parents)
        self.walk = [-1] * len(parents)

    def raise_(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, above, below = self.up, self.above, self.below
        top = x
        while True:
            p = up[x]
            if above[p] != x and below[p] != x or not p:
                break
            g = up[p]
            inner = g and (above[g] == p or below[g] == p)
            if inner and (above[g] == p) == (above[p] == x):
                self.turn(p)
            elif inner:
                self.turn(x)
            top = g if inner else p
            self.turn(x)
        if top != x:
            self.walk[x] = self.walk[top]

    def turn(self, x: int) -> None:
        """Exchange ``x`` with its parent in the splay tree."""
        up, above, below = self.up, self.above, self.below
        p = up[x]
        g = up[p]
        if above[p] == x:
            moved = above[p] = below[x]
            below[x] = p
        else:
            moved = below[p] = above[x]
            above[x] = p
        if moved:
            up[moved] = p
        up[p], up[x] = x, g
        if above[g] == p:
            above[g] = x
        elif below[g] == p:
            below[g] = x

    def pass_up(self, node: int, number: int) -> Iterator[tuple[int, int]]:
        """Walk from ``node`` to the root. Gives the lowest node of each earlier walk on the way and
        that walk's number (-1: none)."""
        at, passed = node, 0
        while at:
            self.raise_(at)
            yield at, self.walk[at]
            left = self.below[at]
            if left:
                self.walk[left] = self.walk[at]
            self.below[at] = passed
            passed, at = at, self.up[at]
        self.raise_(node)
        self.walk[node] = number


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in an array of word numbers, in this order."""
    found = []
    for first, end in repeated_stretches(words):
        if end - first < WORDS:
            continue
        link, length, places = suffix_links(words[first:end].tolist())
        link = [0 if parent == 1 else parent for parent in link]  # the empty word says nothing
        walks, squares = LastWalks(link), {}
        for i, place in enumerate(places):
            for node, last in walks.pass_up(place, i):
                period = i - last
                if last >= 0 and period <= length[node]:
                    squares[last - length[node] + 1, period] = i
        found += [(first + start, last - start + 1, period)
                  for (start, period), last in squares.items()
                  if last - start + 1 >= max(WORDS, COPIES * period)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the ``collapsed`` text and ``runs`` (start, length and period in words, by start).

    A run is a stretch of at least ``WORDS`` words that repeats its first ``period`` words, the fewest
    possible, ``COPIES`` times or more, and that no word beside it continues. Words are what ASCII
    white space separates. The collapsed text holds every word but those that a run says again, joined
    by single spaces. A null text is an empty one, without runs. Rows are independent of each other:
    repeated rows and ids, and null ids, give one row each. Other columns are not read.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found, collapsed = [], []
            for text in rows.column("text").to_pylist():
                words, numbers = (text or "").encode().split(), {}
                own = runs(np.array([numbers.setdefault(w, len(numbers)) for w in words],
                                    dtype=np.int64))
                if own:
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    for start, length, period in own:
                        edges[start + period] += 1
                        edges[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                found.append([dict(zip(("start", "length", "period"), run)) for run in own])
                collapsed.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(collapsed, pa.string()), pa.array(found, kind)],
                ["doc_id", "collapsed", "runs"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(read, "doc_id long, collapsed string, "
                            "runs array<struct<start:long,length:long,period:long>>")


def most_repeated(runs_: Column) -> Column:
    """The run with the most copies of its period, the earliest among equals; null without runs."""
    return F.aggregate(runs_, F.get(runs_, F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its most repeated run, and digests of all its runs and of its
    collapsed text."""
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs).withColumn("best", most_repeated(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
