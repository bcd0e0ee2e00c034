"""Exact encoding with merge-type SentencePiece vocabularies, by backtracking.

A sequence of pieces is the encoding of a text exactly when each piece, and each pair of adjacent
pieces, merges back to itself. The encoder therefore walks a text from left to right, always trying
the longest piece that starts there (found by an Aho-Corasick automaton), then the shorter ones with
the same beginning; it checks each against the piece before, and steps back when none fits. Every
prefix has a single valid encoding, so a position that failed once never needs another visit; a
bitfield remembers those positions.

Where no piece holds a space after another character, nothing merges across words. Texts are cut
there, so words repeat and each distinct one is encoded once per worker.
"""

from __future__ import annotations

import functools
import hashlib
import math
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.tables import read_table, text_slices

SPACE = "▁"
#: Words, and checked pairs, that a worker remembers: about 60 MB.
REMEMBERED = 200_000


class PieceEncoder:
    """Encodes normalised text with the pieces of a SentencePiece BPE model file."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes = array("i", [0] * 256)
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (self.model.is_control(i) or self.model.is_unknown(i)):
                self.ids[piece], self.scores[piece] = i, self.model.get_score(i)
        self.has_bytes = any(self.bytes)
        self.size = self.model.get_piece_size()
        self.matcher = ahocorasick.Automaton()
        self.lengths = [1] * self.size
        for piece, i in self.ids.items():
            self.matcher.add_word(piece, i)
            self.lengths[i] = len(piece)
        self.matcher.make_automaton()
        self.spans_words = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.prefixes: dict[int, int] = {}
        self.words: dict[str, bytes] = {}
        self.edges: dict[str, tuple[list, list] | None] = {}
        self.pairs: dict[int, bool] = {}

    def merged_edges(self, piece: str) -> tuple[list, list] | None:
        """How the last and the first part of ``piece`` grow while its characters are merged, best
        score first and leftmost among equals; None if they don't end as one piece.

        Every part comes with the lowest score that must merge before it grows on.
        """
        parts = list(piece)
        last, first, low_last, low_first = [], [], math.inf, math.inf
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return None
            low_last, low_first = min(low_last, best), min(low_first, best)
            if at == len(parts) - 2:
                last.append((parts[-1], low_last))
                low_last = math.inf
            if at == 0:
                first.append((parts[0], low_first))
                low_first = math.inf
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*last, (piece, -math.inf)], [*first, (piece, -math.inf)]

    def edges_of(self, piece: str) -> tuple[list, list] | None:
        try:
            return self.edges[piece]
        except KeyError:
            found = self.merged_edges(piece)
            if piece in self.ids:
                self.edges[piece] = found
            return found

    def fits(self, before: str, piece: str) -> bool:
        """Whether the two pieces stay as they are when their characters are merged anew.

        They do unless a part at the end of the one and a part at the start of the other merge before
        either of them grows. Of equal scores, the leftmost merges first.
        """
        right = self.edges_of(piece)
        if not before or right is None:
            return right is not None
        left, right = self.edges_of(before)[0], right[1]
        i = j = 0
        (a, low_a), (b, low_b) = left[0], right[0]
        while True:
            score = self.scores.get(a + b)
            if score is not None and score > low_a and score >= low_b:
                return False
            if low_a >= low_b:
                i += 1
                if i == len(left):
                    return True
                a, low_a = left[i]
            else:
                j += 1
                b, low_b = right[j]

    def name(self, code: int) -> str:
        """The piece with this id; codes from ``size`` on are characters in no piece, -1 is no piece."""
        return "" if code < 0 else (self.model.id_to_piece(code) if code < self.size else chr(code - self.size))

    def shorter(self, code: int) -> int:
        """Code of the next shorter piece with the same beginning; -1 after one character."""
        known = self.prefixes.get(code)
        if known is None:
            piece = self.name(code)
            begins = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            known = next((self.ids.get(x, self.size + ord(x[0])) for x in begins
                          if len(x) == 1 or x in self.ids), -1)
            self.prefixes[code] = known
        return known

    def checked(self, before: int, code: int) -> bool:
        """``fits`` for codes, remembered."""
        fits = self.fits(self.name(before), self.name(code))
        if len(self.pairs) < REMEMBERED:
            self.pairs[(before << 21) + code] = fits
        return fits

    def split(self, text: str) -> list[int]:
        """Codes of the pieces of ``text``, in which spaces are already marked."""
        n, size, lengths, known = len(text), self.size, self.lengths, self.pairs
        failed = None  # few texts need it
        codes: list[int] = []
        before, at = -1, 0
        matches, reached = self.matcher.iter_long(text), 0  # goes on by itself behind each longest piece
        while at < n:
            if reached != at:
                matches = self.matcher.iter_long(text, at)
            last, code = next(matches, (n, 0))
            reached = last + 1
            if reached - lengths[code] != at:  # no piece starts here: the character stands alone
                code, reached = size + ord(text[at]), -1
            while True:
                while code >= 0:
                    end = at + (lengths[code] if code < size else 1)
                    if failed is None or not failed[end >> 3] >> (end & 7) & 1:
                        fits = known.get((before << 21) + code)
                        if fits or fits is None and self.checked(before, code):
                            break
                    code = self.shorter(code)
                if code >= 0:
                    break
                # No piece continues a valid encoding here: shorten the piece before.
                if failed is None:
                    failed = bytearray(n // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                code = codes.pop()
                at -= lengths[code] if code < size else 1
                code = self.shorter(code)
                before = codes[-1] if codes else -1
            codes.append(code)
            before, at = code, end
        return codes

    def piece_ids(self, code: int) -> list[int]:
        if code < self.size:
            return [code]
        return ([self.bytes[b] for b in self.name(code).encode()] if self.has_bytes
                else [self.model.unk_id()])

    def stretch(self, text: str) -> bytes:
        """Ids, as 32-bit integers, of a marked text that merges with nothing around it."""
        codes = self.split(text)
        if codes and max(codes) >= self.size:
            codes = [i for code in codes for i in self.piece_ids(code)]
        return array("i", codes).tobytes()

    def word(self, word: str) -> bytes:
        """Ids of a space and the word after it; more spaces may lead the word."""
        ids = self.stretch(SPACE + word.replace(" ", SPACE))
        if len(self.words) < REMEMBERED and len(word) < 100:
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a raw text as 32-bit integers."""
        text = self.model.normalize(text)
        if self.spans_words:
            return self.stretch(text)
        # A space after a space may merge with it; every other space starts a new stretch.
        first, *words = text.replace(SPACE, " ").split(" ")
        if "" in words:
            kept, spaces = [], ""
            for word in words[:-1]:
                if word:
                    kept.append(spaces + word)
                    spaces = ""
                else:
                    spaces += " "
            words = [*kept, spaces + words[-1]]
        found = list(map(self.words.get, words))
        if None in found:
            found = [self.word(w) if x is None else x for w, x in zip(words, found)]
        return (self.stretch(first) if first else b"") + b"".join(found)


@functools.lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encoded(batches: Iterator[pa.RecordBatch],
            model_file: str) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Document ids, and the token ids of their texts, a few megabytes of text at a time."""
    own = encoder(model_file)
    for rows in text_slices(batches):
        yield rows.column("doc_id"), [own.encode(t) if t else b""
                                      for t in rows.column("text").to_pylist()]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).cast("string").alias("text"))


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (all ids of the whole text; a null or empty text has none).

    Rows are independent: repeated rows and repeated or null ids give one row each. Other columns
    are not read. ``model_file`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, found in encoded(batches, model_file):
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(
                np.frombuffer(b"".join(found), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([doc_ids, ids], ["doc_id", "ids"])

    return _texts(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>")


@functools.lru_cache(maxsize=2)
def decoder(model_file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def decode_ids(ids: Column, model_file: str) -> Column:
    """The text of an array of ids, as the model's own decoder gives it."""

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        model = decoder(model_file)
        return pd.Series([None if x is None else model.decode(x.tolist()) for x in column],
                         dtype=object)

    return decode(ids)


def round_trips(docs: DataFrame, model_file: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document.

    Each text is encoded and decoded in one pass, so its ids never leave the task.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = decoder(model_file)
        written = list(map(str, range(model.get_piece_size())))
        for doc_ids, found in encoded(batches, model_file):
            columns = [[], [], []]
            for own in found:
                ids = array("i", own).tolist()
                columns[0].append(len(ids))
                for column, text in ((columns[1], ",".join(map(written.__getitem__, ids))),
                                     (columns[2], model.decode(ids))):
                    column.append(hashlib.sha256(text.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string())
                                                              for c in columns[1:])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs, "doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``round_trips`` of the ``documents`` table."""
    return round_trips(read_table(spark, folder, "documents"),
                       os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
