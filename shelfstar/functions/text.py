"""Text standardisation of product and promotion attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known abbreviations and misspellings in product descriptions, as (wrong, right), applied in
# this order to every occurrence, case-sensitively and also inside words.
DESCRIPTION_FIXES: list[tuple[str, str]] = [
    ("SCE", "SAUCE"),
    ("CHAMAPNOLA", "CHAMPAGNOLA"),
    ("PMODORO", "POMODORO"),
]

# The product categories the warehouse reports on; anything else is 'Unknown'.
KNOWN_COMMODITIES = ["pasta", "pasta sauce", "syrups", "pancake mixes"]
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_pattern(s: str) -> str:
    """A regex matching ``s`` literally."""
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def replace_all(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply literal replacements in order, each to every occurrence."""
    out = _col(c)
    for wrong, right in rules:
        out = F.regexp_replace(out, F.lit(_literal_pattern(wrong)), F.lit(right.replace("$", "\\$")))
    return out


def fix_description(c: Column | str) -> Column:
    return replace_all(c, DESCRIPTION_FIXES)


def normalize_label(c: Column | str) -> Column:
    """Lower-case (Unicode rules) and strip leading and trailing spaces; inner spaces stay."""
    return F.trim(F.lower(_col(c)))


def whitelist(c: Column | str, allowed: Sequence[str] = KNOWN_COMMODITIES,
              other: str = UNKNOWN) -> Column:
    """Keep values exactly in ``allowed`` (case and spaces count); anything else, NULL
    included, becomes ``other``."""
    v = _col(c)
    return F.when(v.isin(list(allowed)), v).otherwise(F.lit(other))
