"""Best-fit packing of tokenised documents into training sequences by bin completion.

Only lengths decide a packing, and there are no more lengths than a sequence has tokens. The counts
by length, a table of bounded size, are therefore packed once; a filling found for the
longest open document is used for as many sequences as the counts allow. Documents then take
their places by their rank within their length, so the work on the corpus stays distributed.

A filling is searched by branch and bound: items are tried from the longest down, so fillings that
another one dominates are not built, and a branch ends when it can't waste less than the best
filling so far. The first descent is the best-fit choice and serves as incumbent.

The plan made of these fillings is in turn the incumbent of a search over whole plans. While it has more
sequences than its tokens need, ever more of its last sequences are opened again, and other fillings are
tried for them until their documents fit one sequence less.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.llm.byte_tokens import tokenizer
from shelfstar.llm.tables import read_table, store, text_slices
from shelfstar.session import shuffle_partitions

CAPACITY = 2048
END_ID = 0
#: Branches looked at for one filling. Fewer waste more room; every document is packed anyway.
BRANCHES = 300
#: Branches looked at each time that sequences are opened again, and for a whole plan.
REOPENED_BRANCHES, PLAN_BRANCHES = 5_000, 100_000


def best_filling(counts: np.ndarray, room: int) -> list[tuple[int, int]]:
    """Lengths, and how many of each, that fill ``room`` with the least waste found."""
    best: list[tuple[int, int]] = []
    waste, left = room, BRANCHES
    lengths = np.arange(room + 1)
    open_ = counts[:room + 1]
    fits = np.maximum.accumulate(np.where(open_ > 0, lengths, 0)).tolist()
    reach = np.cumsum(open_ * lengths).tolist()  # tokens of all documents up to a length

    def search(room: int, longest: int, chosen: list[tuple[int, int]]) -> None:
        nonlocal best, waste, left
        if room < waste:
            best, waste = chosen[:], room
        length = fits[min(room, longest)]
        while length and waste and left and room - reach[length] < waste:
            for n in range(min(int(counts[length]), room // length), 0, -1):
                left -= 1
                search(room - n * length, length - 1, [*chosen, (length, n)])
                if not (waste and left):
                    return
            length = fits[length - 1]

    search(room, room, [])
    return best


def fillings(counts: np.ndarray, room: int, waste: int,
             steps: Iterator[int]) -> Iterator[dict[int, int]]:
    """All fillings of ``room`` that waste at most ``waste`` and leave out no document that still fits.

    Those with longer documents come first. Ends early when ``steps`` does.
    """
    lengths = [n for n in np.flatnonzero(counts[:room + 1]).tolist()[::-1] if n]
    held = [int(counts[n]) for n in lengths]
    reach = np.cumsum([n * k for n, k in zip(lengths[::-1], held[::-1])])[::-1].tolist()
    chosen: dict[int, int] = {}

    def search(room: int, start: int) -> Iterator[dict[int, int]]:
        for i in range(start, len(lengths)):
            if room - reach[i] > waste:
                break
            for n in range(min(held[i], room // lengths[i]), 0, -1):
                if next(steps, None) is None:
                    return
                chosen[lengths[i]] = n
                yield from search(room - n * lengths[i], i + 1)
                del chosen[lengths[i]]
        if room <= waste:
            left = (n for n, k in zip(lengths[::-1], held[::-1]) if k > chosen.get(n, 0))
            if next(left, room + 1) > room:
                yield dict(chosen)

    return search(room, 0)


def refill(counts: np.ndarray, sequences: int,
           steps: Iterator[int]) -> list[dict[int, int]] | None:
    """Fillings that place all documents in ``sequences`` sequences, if the search finds some."""
    capacity = len(counts) - 1
    waste = sequences * capacity - int(counts @ np.arange(capacity + 1))
    if waste < 0:
        return None

    def place(filling: dict[int, int], sign: int) -> None:
        nonlocal waste
        for length, n in filling.items():
            counts[length] -= sign * n
        waste -= sign * (capacity - sum(length * n for length, n in filling.items()))

    def choices() -> Iterator[dict[int, int]]:
        """Fillings for the longest open document, which some sequence must hold."""
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        others = fillings(counts, capacity - longest, waste, steps)
        counts[longest] += 1
        return ({**other, longest: other.get(longest, 0) + 1} for other in others)

    plan: list[dict[int, int]] = []
    open_, failed = [choices()], set()
    while open_:
        filling = next(open_[-1], None) if next(steps, None) is not None else None
        if filling is None:
            failed.add(hash((waste, counts.tobytes())))
            open_.pop()
            if plan:
                place(plan.pop(), -1)
            continue
        place(filling, 1)
        if not counts.any():
            return [*plan, filling]
        if hash((waste, counts.tobytes())) in failed:
            place(filling, -1)
        else:
            plan.append(filling)
            open_.append(choices())
    return None


def fewer_sequences(plan: list[tuple[dict[int, int], int]],
                    capacity: int) -> list[tuple[dict[int, int], int]]:
    """The plan (fillings, and how often each is used), with fewer sequences where that is found."""
    used = sum(times for _, times in plan)
    tokens = sum(length * n * times for filling, times in plan for length, n in filling.items())
    steps, reopened = iter(range(PLAN_BRANCHES)), 2
    while used > -(-tokens // capacity) and reopened < 2 * used:
        kept, counts = plan[:], np.zeros(capacity + 1, dtype=np.int64)
        missing = last = min(reopened, used)
        while missing:
            filling, times = kept.pop()
            taken = min(times, missing)
            for length, n in filling.items():
                counts[length] += n * taken
            if times > taken:
                kept.append((filling, times - taken))
            missing -= taken
        found = refill(counts, last - 1, islice(steps, REOPENED_BRANCHES))
        if found is None:
            reopened *= 2
        else:
            plan, used = kept + [(filling, 1) for filling in found], used - last + len(found)
    return plan


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Fill sequences of ``len(counts) - 1`` tokens; ``counts[n]`` documents have n tokens.

    Each row places documents of one length: those with rank ``first`` and on, ``each`` of them in
    every one of ``times`` sequences from ``sequence`` on, from ``offset`` on.
    """
    counts, taken = counts.copy(), np.zeros_like(counts)
    capacity, sequence, plan, rows = len(counts) - 1, 0, [], []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            filling = dict(best_filling(counts, capacity - longest))
            counts[longest] += 1
            filling[longest] = filling.get(longest, 0) + 1
            times = min(int(counts[length]) // n for length, n in filling.items())
            for length, n in filling.items():
                counts[length] -= n * times
            plan.append((filling, times))
    for filling, times in fewer_sequences(plan, capacity):
        offset = 0
        for length, n in sorted(filling.items()):
            rows.append((length, int(taken[length]), n, times, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "times", "sequence", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Lengths lie between 1 and ``capacity``. Each row, repeated ones too, gets its own place;
    within a sequence, places follow each other without gaps. Other columns are kept.
    """
    groups = max(32, shuffle_partitions(pieces.sparkSession))
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    # Ranks within a length, counted by group first, so that a frequent length is no single task.
    totals = pieces.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = totals.select("length", "_group",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("_row", F.row_number().over(within) - 1)
              .join(starts, ["length", "_group"])
              .withColumn("_rank", F.col("_before") + F.col("_row")))

    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in totals.groupBy("length").agg(F.sum("_n").alias("n")).collect():  # <= capacity rows
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts).sort_values(["length", "first"])
    keys = (plan["length"].to_numpy() << 48) + plan["first"].to_numpy()
    first, each, sequence, offset = (plan[c].to_numpy()
                                     for c in ("first", "each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        row = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
        turn = rank - first[row]
        return pd.DataFrame({"sequence_id": sequence[row] + turn // each[row],
                             "offset": offset[row] + turn % each[row] * length})

    placed = ranked.withColumn("_place", place(F.col("length").cast("long"), "_rank"))
    own = [c for c in pieces.columns if c != "_group"]
    return placed.select(*own, "_place.sequence_id", "_place.offset")


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                  with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than a sequence into pieces.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of little-endian 32-bit ids) and, if asked for, ``ids``. Each
    document ends with ``END_ID``. All pieces of a cut document are full but the first. A null text
    is empty and gives one piece that holds the end id.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(tokenizer_file)
        for rows in text_slices(batches):
            found = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(),
                                    rows.column("text").to_pylist()):
                ids = np.append(own.encode(text or ""), np.uint32(END_ID)).astype("<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    found.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()),
                                  ids[a:b].astype(np.int32))[:len(names)])
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                     pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(zip(*found), types)], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
                            + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece with its place."""
    return pack(store(cut_documents(docs, tokenizer_file, capacity, with_ids), "pieces"), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
