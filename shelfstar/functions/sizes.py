"""Package size standardisation: raw size labels to ounces.

Two stages, each a first-match-wins rule list evaluated as one CASE expression inside the
generated code of the scan stage:

1. ``size_label`` strips store prefixes, blanks out junk and unifies unit spellings.
2. ``size_in_ounces`` turns the cleaned label into '<ounces> OZ' where the label allows and
   otherwise only tidies whitespace and dots.

Rules are case-sensitive. A number is digits with an optional decimal part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"

# Store prefixes removed once from the start of a label.
SIZE_PREFIXES = ["N ", "P ", "CR ", "SO "]
# Markers of labels that carry no size at all.
JUNK_MARKERS = ["KH#", "CUST REQST", "NO TAG"]
# Whole labels that carry no size.
BLANK_LABELS = ["##########", "", " "]

_N = r"(\d+(?:\.\d+)?)"
OUNCES_ONLY = rf"^\s*{_N}\s*OZ\s*$"
POUNDS_ONLY = rf"^\s*{_N}\s*LB\s*$"
POUNDS_AND_OUNCES = rf"^\s*{_N}\s*LB\s*{_N}\s*OZ\s*$"
OUNCES_AND_WORD = rf"^\s*{_N}\s*OZ\s+[A-Za-z]+$"
DIGITS_ONLY = r"^(\d+)$"
DIGITS_Z = r"^(\d+)\s*Z$"
FRACTION_OZ = r"^(.*?)(\d+)\s+(\d+)/(\d+)\s*OZ(.*)$"
DIGITS_OZ_DOT = r"\d\s*OZ\."
DIGITS_SPACE_OZ = r"\d\s+OZ"

_EXACT = "decimal(30,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any_contains(v: Column, needles: list[str]) -> Column:
    cond = F.lit(False)
    for n in needles:
        cond = cond | v.contains(n)
    return cond


def size_label(c: Column | str) -> Column:
    """Stage one. NULL is first read as 'N/A'."""
    v = F.coalesce(_col(c), F.lit(NOT_AVAILABLE))
    prefix_pattern = "^(" + "|".join(SIZE_PREFIXES) + ")"
    return (
        F.when(v.contains("OUNCE"), F.replace(v, F.lit("OUNCE"), F.lit("OZ")))
        .when(v.rlike(prefix_pattern), F.regexp_replace(v, prefix_pattern, ""))
        .when(_any_contains(v, JUNK_MARKERS), F.lit(NOT_AVAILABLE))
        .when(v == "GAL", F.lit("128 OZ"))
        .when(v.contains("FL OZ"), F.replace(v, F.lit("FL OZ"), F.lit("OZ")))
        .when(v.isin(BLANK_LABELS), F.lit(NOT_AVAILABLE))
        .otherwise(v)
    )


def _print_ounces(amount: Column) -> Column:
    """Ounces printed as a double with at least one decimal, then ' OZ' ('16.0 OZ')."""
    return F.concat(amount.cast("double").cast("string"), F.lit(" OZ"))


def _number(label: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract(label, pattern, group).try_cast(_EXACT)


def size_in_ounces(label: Column | str) -> Column:
    """Stage two, over a stage-one label."""
    L = _col(label)
    sixteen = F.lit(16).cast(_EXACT)
    whole, numerator, denominator = (F.regexp_extract(L, FRACTION_OZ, group).try_cast("double")
                                     for group in (2, 3, 4))
    fraction = F.concat(
        F.regexp_extract(L, FRACTION_OZ, 1),
        _print_ounces(whole + F.try_divide(numerator, denominator)),
        F.regexp_extract(L, FRACTION_OZ, 5),
    )
    collapsed = F.regexp_replace(L, r"\s+", " ")
    return (
        F.when(L.rlike(OUNCES_ONLY), _print_ounces(_number(L, OUNCES_ONLY)))
        .when(L.rlike(POUNDS_ONLY), _print_ounces(_number(L, POUNDS_ONLY) * sixteen))
        .when(
            L.rlike(POUNDS_AND_OUNCES),
            _print_ounces(_number(L, POUNDS_AND_OUNCES, 1) * sixteen
                          + _number(L, POUNDS_AND_OUNCES, 2)),
        )
        .when(L.rlike(OUNCES_AND_WORD), _print_ounces(_number(L, OUNCES_AND_WORD)))
        .when(L.rlike(DIGITS_ONLY), _print_ounces(_number(L, DIGITS_ONLY)))
        .when(L.rlike(DIGITS_Z), _print_ounces(_number(L, DIGITS_Z)))
        .when(L.rlike(FRACTION_OZ), fraction)
        .when(L.rlike(DIGITS_OZ_DOT), F.replace(L, F.lit("OZ."), F.lit("OZ")))
        .when(L.rlike(DIGITS_SPACE_OZ), collapsed)
        .otherwise(F.replace(collapsed, F.lit("OZ."), F.lit("OZ")))
    )


def standardized_size(c: Column | str) -> Column:
    """Both stages over a raw label."""
    return size_in_ounces(size_label(c))


# Ounces per unit where a standardised size is exactly '<number> OZ' with a positive number.
def ounces_per_unit(standardized: Column | str) -> Column:
    v = _col(standardized)
    amount = F.regexp_extract(v, r"^(\d+(?:\.\d+)?) OZ$", 1).try_cast("double")
    return F.when(v.rlike(r"^\d+(\.\d+)? OZ$") & (amount > 0), amount)
