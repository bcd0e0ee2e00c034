"""Reading input tables and keeping intermediate ones where every executor can reach them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfstar.session import work_dir

#: Text bytes handled at once inside a task; longer texts are handled alone, never cut.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and return the written table.

    Cuts the lineage: what is read later does not depend on executors that computed it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``SLICE_BYTES`` of text each."""
    for batch in batches:
        rows = max(1, batch.num_rows)
        step = max(1, rows * SLICE_BYTES // max(1, batch.column(column).nbytes))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
