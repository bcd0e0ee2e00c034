"""Chat formatting through any template, with the place of every turn found from outside.

A template is a function from a list of turns to one text. Rendering successive prefixes of a
conversation and comparing neighbouring outputs shows what each turn adds. A template that changes
what it wrote before, when a turn is added, is found the same way and reported, because no stable
span exists then.

Whole prefixes take memory for the conversation and time that grows with its square. A template whose
output for a turn does not depend on the turns before can be declared ``turn_local``: its prefixes are
rendered over the last ``WINDOW`` turns only, so conversations can be longer than memory, and at every
step it is checked that one turn less gives the same.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 4
#: Stands for a text while its place is looked up; a private-use character.
MARK = "\ue000"
START, END = "<|im_start|>", "<|im_end|>"


class Turn(NamedTuple):
    role: str
    text: str


class Placed(NamedTuple):
    """What a turn added, where its own text lies in that, and whether history changed."""

    added: str
    text_start: int
    text_end: int
    rewrites: bool


Template = Callable[[list[Turn]], str]


def turn_local(template: Template) -> Template:
    """Declare that what a turn adds to the output does not depend on the turns before it."""
    template.turn_local = True
    return template


def escape(text: str) -> str:
    """Make control strings harmless: ``<|`` gets a backslash, ``<\\|`` one more, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@turn_local
def marked_turns(turns: list[Turn]) -> str:
    """The default template: role and text of every turn between start and end marks."""
    return "".join(f"{START}{escape(role).replace(chr(10), ' ')}\n{escape(text)}{END}\n"
                   for role, text in turns)


def place_turn(template: Template, before: list[Turn], turn: Turn) -> Placed:
    """What ``turn`` adds to the turns before it, by comparing renderings."""
    old, new = template(before) if before else "", template([*before, turn])
    marked = template([*before, Turn(turn.role, MARK)])
    if not new.startswith(old) or not marked.startswith(old) or marked.count(
            MARK, len(old)) != 1:
        return Placed(new, 0, 0, True)
    at = marked.index(MARK, len(old))
    return Placed(new[len(old):], at - len(old), len(new) - len(old) - (len(marked) - at - 1), False)


def place_turns(template: Template, turns: Iterator[Turn]) -> Iterator[Placed]:
    local = getattr(template, "turn_local", False)
    before: deque[Turn] = deque(maxlen=WINDOW if local else None)
    for turn in turns:
        found = place_turn(template, list(before), turn)
        if local and len(before) > 1 and place_turn(template, list(before)[1:], turn) != found:
            found = found._replace(rewrites=True)
        yield found
        before.append(turn)


def _grouped(rows: Iterator[dict]) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby(rows, key=lambda r: r["conv_id"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield from batch.slice(start, 500).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 500:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema=schema)


FORMATTED = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()),
                       ("formatted", pa.string()), ("text_start", pa.int64()),
                       ("text_end", pa.int64()), ("loss", pa.bool_()), ("rewrites", pa.bool_())])


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per turn, in order within each conversation: the text it adds to the output.

    ``text_start`` and ``text_end`` are the place of the turn's own text in ``formatted``; ``loss``
    is true for assistant turns. Turns are ordered by ``turn`` (nulls first), then role and
    text; repeated rows are repeated turns. Null roles and texts are empty. Rows of one conversation
    stream through one task in order; they are held together only for templates that are not declared
    ``turn_local``.
    """

    def rows(found: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in _grouped(found):
            kept: deque[dict] = deque()

            def texts() -> Iterator[Turn]:
                for row in own:
                    kept.append(row)
                    yield Turn(row["role"], row["text"])

            for place in place_turns(template, texts()):
                row = kept.popleft()
                yield {"conv_id": conv_id, "turn": row["turn"], "role": row["role"],
                       "formatted": place.added, "text_start": place.text_start,
                       "text_end": place.text_end, "rewrites": place.rewrites,
                       "loss": row["role"] == "assistant" and not place.rewrites}

    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"),
               *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]]
    return (turns.select(*columns).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(lambda batches: _batches(rows(_rows(batches)), FORMATTED),
                        "conv_id long, turn long, role string, formatted string, text_start long, "
                        "text_end long, loss boolean, rewrites boolean"))


TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                     ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the default template, read the output back and digest it.

    Roles and texts come from the formatted text alone; the loss digest covers what lies under the
    loss mask. One row per conversation.
    """

    def rows(found: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in _grouped(found):
            turns_seen, loss_seen = hashlib.sha256(), hashlib.sha256()
            n = loss = formatted = 0
            for row in own:
                output = row["formatted"]
                formatted += len(output)
                for role, text in TURN.findall(output):
                    n += 1
                    turns_seen.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                if row["loss"]:
                    text = unescape(output[row["text_start"]:row["text_end"]])
                    loss += len(text)
                    loss_seen.update(text.encode())
            yield {"conv_id": conv_id, "n_turns": n, "turns_sha256": turns_seen.hexdigest(),
                   "loss_chars": loss, "loss_sha256": loss_seen.hexdigest(),
                   "formatted_chars": formatted}

    # Same partitions and order as the formatted rows, so conversations arrive whole.
    return format_conversations(turns).mapInArrow(
        lambda batches: _batches(rows(_rows(batches)), DIGESTS),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long")
