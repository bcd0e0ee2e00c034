"""A compressed archive of token ids that can be decoded in parallel.

Ids are coded with a range asymmetric numeral system whose frequency table is counted once over the
whole corpus and shared by all blocks. A block holds whole consecutive documents and is coded in many
interleaved lanes, all advanced together by array operations. Blocks are independent: each
carries the checkpoint from which its lanes start, its place among all tokens, and a checksum.

An archive is a folder with two Parquet tables, ``frequencies`` and ``blocks``. Blocks lie in
numbered parts in ascending order of documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.llm.byte_tokens import tokenizer
from shelfstar.llm.tables import read_table, store, text_slices
from shelfstar.session import work_dir

END_ID = 0
SCALE_BITS = 22
LOW = 1 << 31  # a lane's state stays in [LOW, LOW << 32)
BLOCK_TOKENS = 1 << 19
#: Tokens that a lane codes one after another.
LANE_TOKENS = 256


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``1 << SCALE_BITS``; every counted id gets one at least."""
    counted = counts > 0
    room = (1 << SCALE_BITS) - int(counted.sum())
    scaled = np.where(counted, 1 + (counts * (room / max(1, counts.sum()))).astype(np.int64), 0)
    scaled[int(np.argmax(counts))] += (1 << SCALE_BITS) - int(scaled.sum())
    return scaled


class Coder:
    """Codes and decodes arrays of ids under a shared table of scaled frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.size = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.size, dtype=np.uint64) - self.size
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        self.filler = int(np.argmax(frequencies))

    def encode(self, ids: np.ndarray) -> tuple[int, bytes]:
        """Number of lanes, then final states and words."""
        lanes = max(1, -(-len(ids) // LANE_TOKENS))
        steps = -(-len(ids) // lanes)
        table = np.full(steps * lanes, self.filler, dtype=np.uint32)
        table[:len(ids)] = ids
        state = np.full(lanes, LOW, dtype=np.uint64)
        words = []
        bits, half = np.uint64(SCALE_BITS), np.uint64(32)
        limit = np.uint64(31 + 32 - SCALE_BITS)
        for row in table.reshape(steps, lanes)[::-1]:
            size = self.size[row]
            full = state >= size << limit
            if full.any():
                words.append(state[full].astype(np.uint32))
                state[full] >>= half
            times = state // size
            state = (times << bits) + (state - times * size) + self.start[row]
        return lanes, state.astype("<u8").tobytes() + b"".join(
            w.astype("<u4").tobytes() for w in reversed(words))

    def decode(self, lanes: int, n: int, payload: bytes) -> np.ndarray:
        steps = -(-n // lanes)
        state = np.frombuffer(payload, dtype="<u8", count=lanes).astype(np.uint64)
        words = np.frombuffer(payload, dtype="<u4", offset=8 * lanes).astype(np.uint64)
        table = np.empty((steps, lanes), dtype=np.uint32)
        bits, half = np.uint64(SCALE_BITS), np.uint64(32)
        mask, low, at = np.uint64((1 << SCALE_BITS) - 1), np.uint64(LOW), 0
        for row in table:
            slot = state & mask
            row[:] = self.symbols[slot]
            state = self.size[row] * (state >> bits) + slot - self.start[row]
            empty = state < low
            k = int(np.count_nonzero(empty))
            if k:
                state[empty] = state[empty] << half | words[at:at + k]
                at += k
        return table.reshape(-1)[:n]


def ordered_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of whole documents, in ranges of ascending ``doc_id``.

    ``part`` numbers the ranges and ``start`` counts the tokens before a document in its part. Ids are
    packed as 16-bit integers where the vocabulary allows it, else as 32-bit ones.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizer(tokenizer_file)
        part, start = TaskContext.get().partitionId(), 0
        for rows in text_slices(batches):
            ids = [np.append(own.encode(t or ""), np.uint32(END_ID))
                   for t in rows.column("text").to_pylist()]
            *starts, start = accumulate(map(len, ids), initial=start)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                 rows.column("doc_id"), pa.array(map(len, ids), pa.int64()),
                 pa.array([narrow(i).tobytes() for i in ids], pa.binary())],
                ["part", "start", "doc_id", "n_tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    return (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
            .mapInArrow(encode, "part int, start long, doc_id long, n_tokens long, ids binary"))


def narrow(ids: np.ndarray) -> np.ndarray:
    return ids.astype("<u2") if ids.max(initial=0) < 1 << 16 else ids.astype("<u4")


def widen(ids: bytes, n: int) -> np.ndarray:
    return np.frombuffer(ids, dtype="<u2" if len(ids) == 2 * n else "<u4")


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in the whole corpus; a row per id of the vocabulary at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for n, ids in zip(batch.column("n_tokens").to_pylist(), batch.column("ids").to_pylist()):
                found = np.bincount(widen(ids, n))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(total[ids])],
                                         ["id", "n"])

    return (tokens.select("n_tokens", "ids").mapInArrow(count, "id int, n long")
            .groupBy("id").agg(F.sum("n").alias("n")))


def write_archive(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write all documents, by ascending ``doc_id`` (nulls first), to a new archive at ``path``.

    A null text is empty; each document ends with ``END_ID``. Repeated rows are kept side by side. An
    empty table gives an archive without blocks.
    """
    spark = docs.sparkSession
    tokens = store(ordered_tokens(docs, tokenizer_file), "tokens", compression="zstd")
    count_ids(tokens).coalesce(1).write.parquet(f"{path}/frequencies")
    coder_table = frequency_table(spark, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(coder_table)
        held: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                follows = not held or (held[-1]["part"] == row["part"] and row["start"]
                                       == held[-1]["start"] + held[-1]["n_tokens"])
                if held and (size >= BLOCK_TOKENS or not follows):
                    yield _block(coder, held)
                    held, size = [], 0
                held.append(row)
                size += row["n_tokens"]
        if held:
            yield _block(coder, held)

    (tokens.mapInArrow(encode, "part int, start long, doc_ids array<long>, lengths array<long>, "
                       "lanes int, payload binary, crc32 long")
     .write.partitionBy("part").option("compression", "none").parquet(f"{path}/blocks"))


def _block(coder: Coder, rows: list[dict]) -> pa.RecordBatch:
    ids = np.concatenate([widen(r["ids"], r["n_tokens"]) for r in rows])
    lanes, payload = coder.encode(ids)
    return pa.RecordBatch.from_pylist([{
        "part": rows[0]["part"], "start": rows[0]["start"], "doc_ids": [r["doc_id"] for r in rows],
        "lengths": [r["n_tokens"] for r in rows], "lanes": lanes, "payload": payload,
        "crc32": zlib.crc32(payload)}], schema=pa.schema([
            ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())), ("lanes", pa.int32()), ("payload", pa.binary()),
            ("crc32", pa.int64())]))


def frequency_table(spark: SparkSession, path: str) -> np.ndarray:
    """The shared frequencies of an archive; a row per id of the vocabulary at most."""
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, dtype=np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    return scaled_frequencies(counts)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Documents of an archive: ``doc_id``, ``start`` among all tokens, ``ids`` as 32-bit bytes.

    A block whose checksum does not match its content fails the job.
    """
    schema = ("start long, doc_ids array<long>, lengths array<long>, lanes int, payload binary, "
              "crc32 long, part int")
    blocks = spark.read.schema(schema).parquet(f"{path}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = (blocks.select("part", tokens.alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    coder_table = frequency_table(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(coder_table)
        for batch in batches:
            for k in range(batch.num_rows):
                block = batch.slice(k, 1).to_pylist()[0]
                if zlib.crc32(block["payload"]) != block["crc32"]:
                    raise ValueError(f"damaged block at {block['part']}:{block['start']}")
                ends = list(accumulate(block["lengths"], initial=0))
                ids = coder.decode(block["lanes"], ends[-1], block["payload"]).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()),
                     pa.array([block["before"] + block["start"] + e for e in ends[:-1]], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["doc_id", "start", "ids"])

    return blocks.join(F.broadcast(parts), "part").mapInArrow(
        decode, "doc_id long, start long, ids binary")


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all documents and list them as read back from the archive."""
    path = work_dir(spark, "token-archive")
    write_archive(read_table(spark, folder, "documents"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_archive(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
