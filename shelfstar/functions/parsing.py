"""Column expressions that read the loose text of the source system into typed values.

Every parser returns NULL for text it cannot read instead of raising, whatever the session's
ANSI setting, so one bad source value never fails a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as the source writes product codes: optional sign, digits, optional decimal part,
# optional exponent ("1e3" counts as a number).
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
CLOCK_PATTERN = r"^[0-9]{1,4}$"

UPC_WIDTH = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: Column | str) -> Column:
    """True when the space-trimmed text reads as a number; False for NULL or anything else."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMBER_PATTERN), F.lit(False))


def parse_integer(c: Column | str, dtype: str = "bigint") -> Column:
    """Space-trimmed integer text as an integer of ``dtype``; NULL when unreadable or too large."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(dtype))


def parse_money(c: Column | str) -> Column:
    """Space-trimmed decimal text rounded half-up to cents; NULL for text such as '$4.61' or ''."""
    return F.trim(_col(c)).try_cast("decimal(12,2)")


def parse_hhmm(c: Column | str) -> Column:
    """Clock text of one to four digits, left-padded to HHmm, as a time on 1970-01-01.

    '5' is 00:05 and '905' is 09:05. Hours must be 00-23 and minutes 00-59; any other text
    ('2400', '2460', '12:30', '7pm', '', five digits) gives NULL.
    """
    raw = _col(c)
    padded = F.lpad(raw, 4, "0")
    hours = F.substring(padded, 1, 2).try_cast("int")
    minutes = F.substring(padded, 3, 2).try_cast("int")
    valid = raw.rlike(CLOCK_PATTERN) & (hours < 24) & (minutes < 60)
    return F.when(
        valid,
        F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), hours, minutes, F.lit(0)),
    ).cast("timestamp_ntz")


def pad_upc(c: Column | str, width: int = UPC_WIDTH) -> Column:
    """Restore lost leading zeros: left-pad with '0' to ``width``; longer codes are kept whole."""
    v = _col(c)
    return F.when(F.length(v) < width, F.lpad(v, width, "0")).otherwise(v)


def coupon_flag(c: Column | str) -> Column:
    """Boolean coupon as 1/0, NULL kept."""
    return _col(c).cast("int")
