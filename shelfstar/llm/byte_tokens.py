"""Token ids of byte-level BPE vocabularies, read from a tokenizer's JSON file."""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken

#: How this family of vocabularies splits texts before merging. The second form leaves out the
#: look-ahead, which only matters where white space repeats, and takes a third less time.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PLAIN_SPLIT = SPLIT.replace(r"|\s+(?!\S)", "")
REPEATED_SPACE = re.compile(r"\s\s")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Gives the ids that the tokenizer file defines; special strings in a text are their tokens."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in piece): i
                 for piece, i in spec["model"]["vocab"].items() if piece not in special}
        self.exact, self.plain = (
            tiktoken.Encoding("vocabulary", pat_str=p, mergeable_ranks=ranks, special_tokens=special)
            for p in (SPLIT, PLAIN_SPLIT))
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def encode(self, text: str) -> np.ndarray:
        if self.special.search(text):
            ids = self.exact.encode(text, allowed_special="all")
        else:
            split = self.exact if REPEATED_SPACE.search(text) else self.plain
            ids = split.encode_ordinary(text)
        return np.array(ids, dtype=np.uint32)


@functools.lru_cache(maxsize=2)
def tokenizer(tokenizer_file: str) -> ByteTokenizer:
    return ByteTokenizer(tokenizer_file)
