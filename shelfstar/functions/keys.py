"""Hash keys computed inside the JVM (no Python in the hot path)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from shelfstar.schemas import TRANSACTION_KEY_COLUMNS

TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _field_text(c: Column, is_time: bool) -> Column:
    text = F.date_format(c, TIME_TEXT_FORMAT) if is_time else c.cast("string")
    return F.coalesce(text, F.lit(""))


def transaction_key(df_schema, columns: Sequence[str] = TRANSACTION_KEY_COLUMNS) -> Column:
    """Lower-case hex SHA-256 of the identifying columns joined by '-'.

    Times are written 'yyyy-MM-dd HH:mm:ss', integers in plain decimal, and NULL as empty text,
    so the key always has len(columns) - 1 separators and equal values give equal keys.
    """
    parts = []
    for name in columns:
        dtype = df_schema[name].dataType
        parts.append(_field_text(F.col(name), isinstance(dtype, (TimestampNTZType, TimestampType))))
    return F.sha2(F.concat_ws("-", *parts), 256)


def line_fingerprint(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, NULL-aware and unambiguous: equal rows (NULL equal to NULL)
    give equal fingerprints. Used to keep small per-line state in streams."""
    return F.sha2(
        F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), 256
    )
