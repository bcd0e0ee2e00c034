"""Secret scans through a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over trigrams that every match must
contain. Runs of documents are indexed by those trigrams; a rule's postings are intersected and
united as its query says, and its expression is run only on the documents that remain. Rules without
mandatory trigrams, such as a long run of hexadecimal digits, scan every text.

An index covers one run of documents inside one task, like a segment of a search engine: nothing is
shuffled, and a trigram found in most documents makes no task larger than another.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.tables import read_table, text_slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has at least ``length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1
    flags: int = re.ASCII


#: Assigned credentials, access keys, and long hexadecimal strings; then well-known token formats.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    # With the key itself, where its end mark follows.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                        r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

#: Strings followed at once while a query is derived; beyond this, they are cut to their trigrams.
MAX_STRINGS = 24
#: Characters of a class that are followed one by one; a larger class ends the strings before it.
MAX_CHOICES = 8

# A query is a set of alternatives, each a set of trigrams that must all occur.
Query = frozenset[frozenset[str]]
ANY: Query = frozenset([frozenset()])


def _trigrams(text: str) -> frozenset[str]:
    """The trigrams that an index can hold: those of ASCII characters."""
    return frozenset(t for i in range(len(text) - 2) if (t := text[i:i + 3]).isascii())


def _weakest(query: Iterable[frozenset[str]]) -> list[frozenset[str]]:
    """The alternatives without those that ask for more than another one does."""
    distinct = set(query)
    return [q for q in distinct if not any(other < q for other in distinct)]


def _strings(item) -> list[str] | None:
    """All strings that a part of an expression can match, if they are few."""
    kind, value = item
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.IN:
        found = set()
        for inner, v in value:
            if inner is op.LITERAL:
                found.add(chr(v).lower())
            elif inner is op.RANGE and v[1] - v[0] < 4:
                found.update(chr(c).lower() for c in range(v[0], v[1] + 1))
            else:
                return None
        return sorted(found) if len(found) <= MAX_CHOICES else None
    if kind is op.MAX_REPEAT and value[1] <= 2:
        low, high, inner = value
        once = _sequence_strings(inner)
        if once is None:
            return None
        out, now = [], [""]
        for n in range(high + 1):
            out += now if n >= low else []
            now = [a + b for a in now for b in once]
        return out
    if kind is op.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is op.BRANCH:
        branches = [_sequence_strings(b) for b in value[1]]
        return None if None in branches else [s for b in branches for s in b]
    return None


def _sequence_strings(items) -> list[str] | None:
    out = [""]
    for item in items:
        found = _strings(item)
        if found is None or len(out) * len(found) > MAX_STRINGS:
            return None
        out = [a + b for a in out for b in found]
    return out


def trigram_query(pattern: str) -> Query:
    """Alternatives of lower-case trigrams; any match contains all trigrams of one of them.

    ``ANY`` (one alternative without trigrams) means that the pattern has no mandatory trigram.
    """
    query, open_strings = [frozenset()], [""]

    def close() -> None:
        nonlocal query, open_strings
        query = _weakest(q | _trigrams(s) for q in query for s in open_strings)
        open_strings = [""]

    for item in regex_parser.parse(pattern):
        found = _strings(item)
        if found is None:
            close()
            continue
        if len(open_strings) * len(found) > MAX_STRINGS:
            close()
        open_strings = [a + b for a in open_strings for b in found]
        if len(query) > MAX_STRINGS:
            return ANY
    close()
    return ANY if frozenset() in query else frozenset(query)


@functools.lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]) -> tuple[list[re.Pattern], list[Query], np.ndarray]:
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = np.zeros(1 << 24, dtype=bool)
    for trigram in {t for q in queries for every in q for t in every}:
        wanted[int.from_bytes(trigram.encode())] = True
    return [re.compile(r.pattern, r.flags) for r in rules], queries, wanted


def postings(texts: pa.Array, wanted: np.ndarray) -> dict[str, np.ndarray]:
    """For each wanted trigram, the sorted positions of the texts that contain it."""
    parts = [t.lower() for t in texts.cast(pa.binary()).to_pylist()]
    joined = b"\n\n\n".join(parts)
    data = np.frombuffer(joined, dtype=np.uint8).astype(np.uint32)
    if len(data) < 3:
        return {}
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    at = np.flatnonzero(wanted[codes])
    lengths = np.array([len(t) for t in parts], dtype=np.int64)
    starts = np.cumsum(lengths + 3) - lengths - 3
    rows = np.searchsorted(starts, at, side="right") - 1
    pairs = np.unique(codes[at].astype(np.int64) << 32 | rows)
    split = np.flatnonzero(np.diff(pairs >> 32)) + 1
    return {int(p[0] >> 32).to_bytes(3).decode("latin-1"): p & 0xFFFFFFFF
            for p in np.split(pairs, split) if len(p)}


def candidates(query: Query, index: dict[str, np.ndarray], n: int) -> np.ndarray:
    """Positions of the texts that satisfy a query; all of them where it asks for nothing."""
    none = np.empty(0, dtype=np.int64)
    found = []
    for every in query:
        if not every:
            return np.arange(n)
        lists = sorted((index.get(t, none) for t in every), key=len)
        found.append(functools.reduce(
            lambda a, b: np.intersect1d(a, b, assume_unique=True), lists))
    return functools.reduce(np.union1d, found, none)


def find_spans(column: pa.Array, rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """For each text, its secrets as (start, number of the rule, end), sorted."""
    patterns, queries, wanted = _compiled(rules)
    column = column.fill_null("")
    texts, index = column.to_pylist(), postings(column, wanted)
    spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for k, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
        for i in candidates(query, index, len(texts)).tolist():
            spans[i] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[i])
                         if m.end(rule.group) - m.start(rule.group) >= rule.length]
    return [sorted(s) for s in spans]


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``: every secret of the whole text, by start, then order of the rules.

    Offsets count code points and ends are exclusive. Matches of one kind do not overlap; those of
    different kinds may. A null or empty text has no spans; repeated rows each get theirs.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans]
                     for spans in find_spans(rows.column("text"), rules)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(found, type=pa.list_(pa.struct(
                    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "spans"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string,start:bigint,end:bigint>>")


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its secrets: counts by base kind, a digest of those, and all spans."""
    found = scan_secrets(read_table(spark, folder, "documents"))
    base = [r.kind for r in BASE_RULES]

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in base],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256)
        .alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents, each with its secrets replaced by ``[kind]``; every document is kept.

    Where spans overlap, one mark stands for their union. ``n_chars`` follows the new text.
    All other columns and rows stay as they are, repeated ones too.
    """

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            column = rows.column("text")
            texts = column.to_pylist()
            for i, spans in enumerate(find_spans(column, rules)):
                out, end = [], 0
                for a, k, b in spans:
                    if a >= end:
                        out += [texts[i][end:a], f"[{rules[k].kind}]"]
                    end = max(end, b)
                if spans:
                    texts[i] = "".join(out) + texts[i][end:]
            yield rows.set_column(rows.schema.get_field_index("text"), "text",
                                  pa.array(texts, type=column.type))

    cleaned = docs.mapInArrow(redact, docs.schema)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned
