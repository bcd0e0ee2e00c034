"""Vectors of whole numbers, whose sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Not null, and without null, infinite or not-a-number components."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def fixed_point(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down; null where the vector is not ``finite``."""
    return F.when(finite(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def usual_vectors(table: DataFrame, id_col: str, vector_col: str,
                  *more: str) -> tuple[DataFrame, int, int]:
    """``vec_id``, ``vector`` (array of long) and ``more`` of the rows that can be compared.

    Leaves out null ids, null and empty vectors, those with a null component, and those of another
    length than most. Also returns that length and the number of rows, both 0 for an empty table.
    """
    vector = F.col(vector_col)
    good = table.where(F.col(id_col).isNotNull() & vector.isNotNull() & (F.size(vector) > 0)
                       & F.forall(vector, lambda x: x.isNotNull())).select(
        F.col(id_col).cast("long").alias("vec_id"), vector.cast("array<long>").alias("vector"), *more)
    usual = (good.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
             .orderBy(F.desc("n"), "size").first())
    size, count = usual or (0, 0)
    return good.where(F.size("vector") == size), size, count


def rows_of(batch: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """The equally long vectors of a batch as the rows of one array."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def total(parts: DataFrame) -> np.ndarray:
    """The sum of the arrays in the only column of ``parts``, one per task and of a bounded length."""
    added = (parts.select(F.posexplode(parts.columns[0]).alias("place", "value"))
             .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect())
    return np.array([r["value"] for r in added])
