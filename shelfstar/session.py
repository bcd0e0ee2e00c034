"""Session helpers: where jobs keep intermediate data, and settings that suit the workload.

Intermediate folders (checkpoints, staged table versions, stream checkpoints) live under the
shared checkpoint folder the cluster names in ``spark.checkpoint.dir``. When a session has none
(a laptop or a test), one is set under the session's warehouse folder. On a cluster that folder may be
local to one machine, so a missing setting is an error there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

# Settings that suit the warehouse jobs. AQE picks join strategies from runtime sizes (so a
# dimension is only broadcast once its measured size is known to be small), splits skewed join
# partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def _spark_context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set under the warehouse folder if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = _spark_context(spark)
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not configured and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/shelfstar/{name}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as columns and read back, for rows that are read more than once. A checkpoint
    of as many rows takes several times the disk, since it keeps them row by row and uncompressed."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def catalog_prefix(folder: str) -> str:
    """A catalog schema prefix unique to a run's folder, so runs never share table names."""
    base = folder.rstrip("/").rsplit("/", 1)[-1]
    return "".join(ch if ch.isalnum() else "_" for ch in base) + "_"


ROWS_PER_TASK = 500_000


def dealt(df: DataFrame, keys: Sequence[str | Column], rows: int) -> DataFrame:
    """``df`` brought together by ``keys`` in tasks of about ``ROWS_PER_TASK``, for steps that sort or hash
    wide rows. Left to itself, Spark sizes such tasks by compressed bytes, or by a fixed number of
    partitions, and their memory grows with the table. ``rows`` tells how many there are; few stay as they are.
    """
    if rows <= ROWS_PER_TASK:
        return df
    return df.repartition(max(-(-rows // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism), *keys)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
